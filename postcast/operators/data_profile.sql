-- Rows, authors, zero and heavy posts, empty texts, text volume and cold starts per set.
WITH L AS (SELECT uid, mid, CAST(time AS TIMESTAMP) AS time, forward_count, comment_count, like_count,
                  CASE WHEN content IS NULL OR content IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN',
            '-nan', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')
            THEN '' ELSE content END AS content, CAST(forward_count AS BIGINT) + comment_count + like_count AS t FROM train_posts),
     F AS (SELECT * FROM L WHERE time < TIMESTAMP '2015-07-01 00:00:00'),
     V AS (SELECT * FROM L WHERE time >= TIMESTAMP '2015-07-01 00:00:00'),
     U AS (SELECT uid, CASE WHEN content IS NULL OR content IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN',
            '-nan', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')
            THEN '' ELSE content END AS content, CAST(NULL AS BIGINT) AS t FROM predict_posts),
     K AS (SELECT DISTINCT uid FROM F WHERE uid IS NOT NULL),
     S AS (SELECT 'fit' AS set, uid, content, t FROM F UNION ALL SELECT 'validation', uid, content, t FROM V
           UNION ALL SELECT 'unlabelled', uid, content, t FROM U)
SELECT set, count(*) AS rows, count(DISTINCT uid) AS authors,
       CASE WHEN set = 'unlabelled' THEN NULL ELSE count(*) FILTER (WHERE t = 0) END AS zero_posts,
       CASE WHEN set = 'unlabelled' THEN NULL ELSE count(*) FILTER (WHERE t > 100) END AS heavy_posts,
       count(*) FILTER (WHERE content = '') AS empty_content, CAST(sum(length(content)) AS BIGINT) AS content_chars,
       CASE WHEN set = 'fit' THEN 0 ELSE count(*) FILTER (WHERE uid IS NULL OR uid NOT IN (SELECT uid FROM K)) END AS cold_start_posts
FROM S GROUP BY set
