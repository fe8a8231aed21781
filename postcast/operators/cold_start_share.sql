-- Per set: rows and engagement weight from authors with no fit-fold post.
WITH L AS (SELECT uid, CAST(time AS TIMESTAMP) AS time, forward_count, comment_count, like_count FROM train_posts),
     K AS (SELECT DISTINCT uid FROM L WHERE time < TIMESTAMP '2015-07-01 00:00:00' AND uid IS NOT NULL),
     S AS (SELECT 'validation' AS set, uid, least(CAST(forward_count AS BIGINT) + comment_count + like_count, 100) + 1 AS w
           FROM L WHERE time >= TIMESTAMP '2015-07-01 00:00:00'
           UNION ALL SELECT 'unlabelled', uid, CAST(NULL AS BIGINT) FROM predict_posts),
     C AS (SELECT set, w, uid IS NULL OR uid NOT IN (SELECT uid FROM K) AS cold FROM S)
SELECT set, count(*) AS rows, count(*) FILTER (WHERE cold) AS cold_rows,
       CAST(count(*) FILTER (WHERE cold) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS cold_share,
       CAST(sum(w) AS BIGINT) AS weight,
       CASE WHEN sum(w) IS NULL THEN NULL ELSE CAST(coalesce(sum(w) FILTER (WHERE cold), 0) AS BIGINT) END AS cold_weight,
       CAST(sum(w) FILTER (WHERE cold) AS DOUBLE) / CAST(sum(w) AS DOUBLE) AS cold_weight_share
FROM C GROUP BY set
