-- Character 2-grams then 3-grams of each distinct cleaned labelled text, after
-- collapsing runs of two or more Unicode white-space characters to one space.
WITH C AS (SELECT DISTINCT CASE WHEN content IS NULL OR content IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN',
            '-nan', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')
            THEN '' ELSE content END AS content FROM train_posts),
     S AS (SELECT content, regexp_replace(content, '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]{2,}', ' ', 'g') AS s FROM C)
SELECT content,
       list_concat([substring(s, i, 2) FOR i IN range(1, length(s))],
                   [substring(s, i, 3) FOR i IN range(1, length(s) - 1)]) AS ngrams
FROM S
