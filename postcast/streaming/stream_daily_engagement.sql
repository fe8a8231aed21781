-- Daily posts, interactions, zero posts and distinct authors of all labelled rows.
SELECT CAST(CAST(time AS TIMESTAMP) AS DATE) AS date, count(*) AS posts,
       CAST(sum(forward_count) AS BIGINT) AS forwards, CAST(sum(comment_count) AS BIGINT) AS comments,
       CAST(sum(like_count) AS BIGINT) AS likes,
       count(*) FILTER (WHERE forward_count = 0 AND comment_count = 0 AND like_count = 0) AS zero_posts,
       count(DISTINCT uid) AS authors
FROM train_posts GROUP BY 1
