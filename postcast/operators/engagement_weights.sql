-- Per labelled post: total interactions and the capped weight.
SELECT uid, mid, CAST(forward_count AS BIGINT) + comment_count + like_count AS total_interactions, (least(CAST(forward_count AS BIGINT) + comment_count + like_count, 100) + 1) AS weight
FROM train_posts
