-- Fold of each labelled post by the 2015-07-01 cutoff.
SELECT uid, mid, CAST(time AS TIMESTAMP) AS time,
       CASE WHEN CAST(time AS TIMESTAMP) < TIMESTAMP '2015-07-01 00:00:00' THEN 'fit' ELSE 'validation' END AS fold
FROM train_posts
