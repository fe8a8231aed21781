-- The 100 fit-fold authors with the most interactions and their share of all interactions.
WITH L AS (SELECT uid, mid, CAST(time AS TIMESTAMP) AS time, forward_count, comment_count, like_count,
                  CASE WHEN content IS NULL OR content IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN',
            '-nan', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')
            THEN '' ELSE content END AS content, CAST(forward_count AS BIGINT) + comment_count + like_count AS t FROM train_posts),
     F AS (SELECT * FROM L WHERE time < TIMESTAMP '2015-07-01 00:00:00'),
     V AS (SELECT * FROM L WHERE time >= TIMESTAMP '2015-07-01 00:00:00'),
     G AS (SELECT uid, count(*) AS posts, sum(t) AS interactions FROM F WHERE uid IS NOT NULL GROUP BY uid)
SELECT CAST(row_number() OVER (ORDER BY interactions DESC, uid ASC) AS INTEGER) AS rank, uid, posts,
       CAST(interactions AS BIGINT) AS interactions, CAST(interactions AS DOUBLE) / CAST((SELECT sum(t) FROM F) AS DOUBLE) AS share
FROM G ORDER BY interactions DESC, uid ASC LIMIT 100
