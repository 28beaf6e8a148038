-- The CRC-32 of each id as text, bit by bit.
SELECT doc_id, xor(4294967295, list_reduce(
    flatten([[(ascii(digit)::BIGINT >> i) & 1 FOR i IN range(8)]
             FOR digit IN string_split(doc_id::VARCHAR, '')]),
    lambda crc, b: xor(crc >> 1, 3988292384 * (xor(crc, b) & 1)), 4294967295)) AS checksum
FROM documents
