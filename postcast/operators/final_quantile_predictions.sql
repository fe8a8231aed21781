-- Unlabelled posts predicted by the scaled recent quantiles of all labelled posts.
WITH L AS (SELECT uid, mid, CAST(time AS TIMESTAMP) AS time, forward_count, comment_count, like_count FROM train_posts),
     F AS (SELECT * FROM L WHERE time < TIMESTAMP '2015-07-01 00:00:00'),
     V AS (SELECT * FROM L WHERE time >= TIMESTAMP '2015-07-01 00:00:00'),
     QR AS (SELECT * FROM L WHERE time >= (SELECT max(time) FROM L) - INTERVAL 30 DAY AND uid IS NOT NULL),
     QS AS (SELECT uid, list_sort(list(forward_count)) AS fv, list_sort(list(comment_count)) AS cv,
                  list_sort(list(like_count)) AS lv, (count(*) - 1) * 0.58::DOUBLE AS h FROM QR GROUP BY uid),
     Q AS (SELECT uid,
                 fv[floor(h)::INT + 1] + (h - floor(h)) * (fv[ceil(h)::INT + 1] - fv[floor(h)::INT + 1]) AS fq,
                 cv[floor(h)::INT + 1] + (h - floor(h)) * (cv[ceil(h)::INT + 1] - cv[floor(h)::INT + 1]) AS cq,
                 lv[floor(h)::INT + 1] + (h - floor(h)) * (lv[ceil(h)::INT + 1] - lv[floor(h)::INT + 1]) AS lq
          FROM QS)
SELECT U.uid, U.mid, coalesce(CAST(round_even(greatest(CAST(CAST(round_even(greatest(CAST(fq AS DOUBLE), 0.0::DOUBLE), 0) AS INTEGER) * 1.1::DOUBLE AS DOUBLE), 0.0::DOUBLE), 0) AS INTEGER), 0) AS forward_count, coalesce(CAST(round_even(greatest(CAST(CAST(round_even(greatest(CAST(cq AS DOUBLE), 0.0::DOUBLE), 0) AS INTEGER) * 0.8::DOUBLE AS DOUBLE), 0.0::DOUBLE), 0) AS INTEGER), 0) AS comment_count, coalesce(CAST(round_even(greatest(CAST(CAST(round_even(greatest(CAST(lq AS DOUBLE), 0.0::DOUBLE), 0) AS INTEGER) * 1.0::DOUBLE AS DOUBLE), 0.0::DOUBLE), 0) AS INTEGER), 0) AS like_count
FROM predict_posts U LEFT JOIN Q USING (uid)
