WITH matched AS (
    SELECT line_no, regexp_extract(
        line_text,
        '\A(?:"((?:[^"\r\n]|"")*)"|([^,"\r\n]*)),(?:"((?:[^"\r\n]|"")*)"|([^,"\r\n]*))\r?\z',
        ['quoted_code', 'code', 'quoted_name', 'name']) AS field
    FROM country_file_lines
    WHERE NOT regexp_full_match(line_text, 'country_code,country_name\r?')
)
SELECT DISTINCT ON (country_code)
       replace(field.quoted_code, '""', '"') || field.code AS country_code,
       nullif(replace(field.quoted_name, '""', '"') || field.name, '') AS country_name
FROM matched
WHERE country_code != ''
ORDER BY country_code, line_no DESC
