-- Fit-fold rows at or after the fold's latest time minus 30 days.
WITH F AS (SELECT uid, mid, CAST(time AS TIMESTAMP) AS time, forward_count, comment_count, like_count
           FROM train_posts WHERE CAST(time AS TIMESTAMP) < TIMESTAMP '2015-07-01 00:00:00'),
     A AS (SELECT max(time) AS anchor FROM F)
SELECT F.*, A.anchor FROM F, A WHERE F.time >= A.anchor - INTERVAL 30 DAY
