-- Mean counts and zero share of labelled posts per weekday (Monday 0) and hour.
WITH L AS (SELECT uid, mid, CAST(time AS TIMESTAMP) AS time, forward_count, comment_count, like_count,
                  CASE WHEN content IS NULL OR content IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN',
            '-nan', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')
            THEN '' ELSE content END AS content, CAST(forward_count AS BIGINT) + comment_count + like_count AS t FROM train_posts),
     F AS (SELECT * FROM L WHERE time < TIMESTAMP '2015-07-01 00:00:00'),
     V AS (SELECT * FROM L WHERE time >= TIMESTAMP '2015-07-01 00:00:00')
SELECT CAST(isodow(time) - 1 AS TINYINT) AS dayofweek, CAST(hour(time) AS TINYINT) AS hour, count(*) AS posts,
       avg(forward_count) AS mean_forward, avg(comment_count) AS mean_comment, avg(like_count) AS mean_like,
       avg(t) AS mean_total, avg(CASE WHEN t = 0 THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END) AS zero_share
FROM L GROUP BY ALL
