-- Unlabelled posts predicted by the author's rounded fit-fold means.
WITH L AS (SELECT uid, mid, CAST(time AS TIMESTAMP) AS time, forward_count, comment_count, like_count FROM train_posts),
     F AS (SELECT * FROM L WHERE time < TIMESTAMP '2015-07-01 00:00:00'),
     V AS (SELECT * FROM L WHERE time >= TIMESTAMP '2015-07-01 00:00:00'),
     M AS (SELECT uid, avg(forward_count) AS fm, avg(comment_count) AS cm, avg(like_count) AS lm
           FROM F WHERE uid IS NOT NULL GROUP BY uid)
SELECT U.uid, U.mid, coalesce(CAST(round_even(greatest(CAST(CAST(fm AS FLOAT) AS DOUBLE), 0.0::DOUBLE), 0) AS INTEGER), 0) AS forward_count, coalesce(CAST(round_even(greatest(CAST(CAST(cm AS FLOAT) AS DOUBLE), 0.0::DOUBLE), 0) AS INTEGER), 0) AS comment_count, coalesce(CAST(round_even(greatest(CAST(CAST(lm AS FLOAT) AS DOUBLE), 0.0::DOUBLE), 0) AS INTEGER), 0) AS like_count
FROM predict_posts U LEFT JOIN M USING (uid)
