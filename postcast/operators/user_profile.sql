-- Per-author statistics over the fit fold.
WITH F AS (SELECT uid, forward_count AS f, comment_count AS c, like_count AS l,
                  CAST(forward_count AS BIGINT) + comment_count + like_count AS t
           FROM train_posts
           WHERE CAST(time AS TIMESTAMP) < TIMESTAMP '2015-07-01 00:00:00' AND uid IS NOT NULL)
SELECT uid, count(*) AS uid_post_count,
       avg(f) AS uid_forward_mean, avg(c) AS uid_comment_mean, avg(l) AS uid_like_mean, avg(t) AS uid_total_mean,
       median(f) AS uid_forward_median, median(c) AS uid_comment_median, median(l) AS uid_like_median,
       median(t) AS uid_total_median,
       max(f) AS uid_forward_max, max(c) AS uid_comment_max, max(l) AS uid_like_max,
       avg(CASE WHEN t > 0 THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END) AS uid_nonzero_rate
FROM F GROUP BY uid
