-- Validation posts whose author is null or absent from the fit fold.
WITH L AS (SELECT uid, mid, CAST(time AS TIMESTAMP) AS time, forward_count, comment_count, like_count FROM train_posts),
     F AS (SELECT * FROM L WHERE time < TIMESTAMP '2015-07-01 00:00:00'),
     V AS (SELECT * FROM L WHERE time >= TIMESTAMP '2015-07-01 00:00:00')
SELECT uid, mid, time, forward_count, comment_count, like_count FROM V
WHERE uid IS NULL OR uid NOT IN (SELECT uid FROM F WHERE uid IS NOT NULL)
