-- A pattern for the Unicode white space at both ends of a text.
'\A[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+\z'
