-- Per validation post: precision of the mean baseline and whether it passes.
WITH L AS (SELECT uid, mid, CAST(time AS TIMESTAMP) AS time, forward_count, comment_count, like_count FROM train_posts),
     F AS (SELECT * FROM L WHERE time < TIMESTAMP '2015-07-01 00:00:00'),
     V AS (SELECT * FROM L WHERE time >= TIMESTAMP '2015-07-01 00:00:00'),
     M AS (SELECT uid, avg(forward_count) AS fm, avg(comment_count) AS cm, avg(like_count) AS lm
           FROM F WHERE uid IS NOT NULL GROUP BY uid),
     P AS (SELECT V.*, coalesce(CAST(round_even(greatest(CAST(CAST(fm AS FLOAT) AS DOUBLE), 0.0::DOUBLE), 0) AS INTEGER), 0) AS pf, coalesce(CAST(round_even(greatest(CAST(CAST(cm AS FLOAT) AS DOUBLE), 0.0::DOUBLE), 0) AS INTEGER), 0) AS pc, coalesce(CAST(round_even(greatest(CAST(CAST(lm AS FLOAT) AS DOUBLE), 0.0::DOUBLE), 0) AS INTEGER), 0) AS pl FROM V LEFT JOIN M USING (uid)),
     S AS (SELECT *, (1.0::DOUBLE - 0.5::DOUBLE * abs((CAST(pf AS DOUBLE) - CAST(forward_count AS DOUBLE)) / (CAST(forward_count AS DOUBLE) + 5.0::DOUBLE)) - 0.25::DOUBLE * abs((CAST(pc AS DOUBLE) - CAST(comment_count AS DOUBLE)) / (CAST(comment_count AS DOUBLE) + 5.0::DOUBLE)) - 0.25::DOUBLE * abs((CAST(pl AS DOUBLE) - CAST(like_count AS DOUBLE)) / (CAST(like_count AS DOUBLE) + 5.0::DOUBLE))) AS precision, (1.0::DOUBLE - 0.5::DOUBLE * (CAST(pf AS DOUBLE) - CAST(forward_count AS DOUBLE)) / (CAST(forward_count AS DOUBLE) + 5.0::DOUBLE) - 0.25::DOUBLE * (CAST(pc AS DOUBLE) - CAST(comment_count AS DOUBLE)) / (CAST(comment_count AS DOUBLE) + 5.0::DOUBLE) - 0.25::DOUBLE * (CAST(pl AS DOUBLE) - CAST(like_count AS DOUBLE)) / (CAST(like_count AS DOUBLE) + 5.0::DOUBLE)) AS signed_precision, (least(CAST(forward_count AS BIGINT) + comment_count + like_count, 100) + 1) AS weight FROM P)
SELECT uid, mid, precision, precision > 0.8::DOUBLE AS passed FROM S
