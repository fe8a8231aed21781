-- Per author: posts, and those whose non-empty text another post of the author has too.
WITH R AS (SELECT uid, coalesce(mid, '#' || row_number() OVER ()) AS post,
                  CASE WHEN content IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>', '#N/A',
                                        '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE content END AS text
           FROM train_posts WHERE uid IS NOT NULL),
     T AS (SELECT uid, text FROM R WHERE text IS NOT NULL GROUP BY uid, text HAVING count(DISTINCT post) > 1),
     P AS (SELECT R.uid, R.post, bool_or(T.text IS NOT NULL) AS repeats FROM R LEFT JOIN T ON T.uid = R.uid AND T.text = R.text GROUP BY ALL)
SELECT uid, count(*) AS posts, count(*) FILTER (repeats) AS template_posts, template_posts / posts AS template_share FROM P GROUP BY uid
