-- Typed labelled posts: parsed time, cleaned content, calendar columns.
SELECT uid, mid, CAST(time AS TIMESTAMP) AS time, forward_count, comment_count, like_count,
       CASE WHEN content IS NULL OR content IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN',
            '-nan', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')
            THEN '' ELSE content END AS content,
       CAST(CAST(time AS TIMESTAMP) AS DATE) AS date,
       CAST(hour(CAST(time AS TIMESTAMP)) AS TINYINT) AS hour,
       CAST(day(CAST(time AS TIMESTAMP)) AS TINYINT) AS day,
       CAST(month(CAST(time AS TIMESTAMP)) AS TINYINT) AS month,
       CAST(isodow(CAST(time AS TIMESTAMP)) - 1 AS TINYINT) AS dayofweek,
       CAST(CASE WHEN isodow(CAST(time AS TIMESTAMP)) >= 6 THEN 1 ELSE 0 END AS TINYINT) AS is_weekend
FROM train_posts
