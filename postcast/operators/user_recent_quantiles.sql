-- Per-author interpolated 0.58 quantiles over the recent fit-fold slice.
WITH F AS (SELECT uid, CAST(time AS TIMESTAMP) AS time, forward_count, comment_count, like_count
           FROM train_posts WHERE CAST(time AS TIMESTAMP) < TIMESTAMP '2015-07-01 00:00:00'),
     R AS (SELECT * FROM F WHERE time >= (SELECT max(time) FROM F) - INTERVAL 30 DAY AND uid IS NOT NULL),
     S AS (SELECT uid, list_sort(list(forward_count)) AS fv, list_sort(list(comment_count)) AS cv,
                  list_sort(list(like_count)) AS lv, (count(*) - 1) * 0.58::DOUBLE AS h
           FROM R GROUP BY uid)
SELECT uid,
       fv[floor(h)::INT + 1] + (h - floor(h)) * (fv[ceil(h)::INT + 1] - fv[floor(h)::INT + 1]) AS forward_q,
       cv[floor(h)::INT + 1] + (h - floor(h)) * (cv[ceil(h)::INT + 1] - cv[floor(h)::INT + 1]) AS comment_q,
       lv[floor(h)::INT + 1] + (h - floor(h)) * (lv[ceil(h)::INT + 1] - lv[floor(h)::INT + 1]) AS like_q
FROM S
