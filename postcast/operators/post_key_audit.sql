-- Labelled post ids on two or more rows: rows, distinct versions, exact repeat flag, largest total.
WITH G AS (SELECT uid, mid, time, forward_count, comment_count, like_count, content, count(*) AS n
           FROM train_posts WHERE mid IS NOT NULL GROUP BY ALL)
SELECT mid, CAST(sum(n) AS BIGINT) AS rows, count(*) AS versions, count(*) = 1 AS exact_repeat,
       max(CAST(forward_count AS BIGINT) + comment_count + like_count) AS max_total
FROM G GROUP BY mid HAVING sum(n) >= 2
