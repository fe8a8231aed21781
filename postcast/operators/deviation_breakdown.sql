-- Per candidate and target: mean absolute and signed relative deviation, over and under shares.
WITH L AS (SELECT uid, mid, CAST(time AS TIMESTAMP) AS time, forward_count, comment_count, like_count FROM train_posts),
     F AS (SELECT * FROM L WHERE time < TIMESTAMP '2015-07-01 00:00:00'),
     V AS (SELECT * FROM L WHERE time >= TIMESTAMP '2015-07-01 00:00:00'),
     M AS (SELECT uid, avg(forward_count) AS fm, avg(comment_count) AS cm, avg(like_count) AS lm
           FROM F WHERE uid IS NOT NULL GROUP BY uid),
     QR AS (SELECT * FROM F WHERE time >= (SELECT max(time) FROM F) - INTERVAL 30 DAY AND uid IS NOT NULL),
     QS AS (SELECT uid, list_sort(list(forward_count)) AS fv, list_sort(list(comment_count)) AS cv,
                  list_sort(list(like_count)) AS lv, (count(*) - 1) * 0.58::DOUBLE AS h FROM QR GROUP BY uid),
     Q AS (SELECT uid,
                 fv[floor(h)::INT + 1] + (h - floor(h)) * (fv[ceil(h)::INT + 1] - fv[floor(h)::INT + 1]) AS fq,
                 cv[floor(h)::INT + 1] + (h - floor(h)) * (cv[ceil(h)::INT + 1] - cv[floor(h)::INT + 1]) AS cq,
                 lv[floor(h)::INT + 1] + (h - floor(h)) * (lv[ceil(h)::INT + 1] - lv[floor(h)::INT + 1]) AS lq
          FROM QS),
     P AS (SELECT V.*, coalesce(CAST(round_even(greatest(CAST(CAST(fm AS FLOAT) AS DOUBLE), 0.0::DOUBLE), 0) AS INTEGER), 0) AS pf, coalesce(CAST(round_even(greatest(CAST(CAST(cm AS FLOAT) AS DOUBLE), 0.0::DOUBLE), 0) AS INTEGER), 0) AS pc, coalesce(CAST(round_even(greatest(CAST(CAST(lm AS FLOAT) AS DOUBLE), 0.0::DOUBLE), 0) AS INTEGER), 0) AS pl, coalesce(CAST(round_even(greatest(CAST(CAST(round_even(greatest(CAST(fq AS DOUBLE), 0.0::DOUBLE), 0) AS INTEGER) * 1.1::DOUBLE AS DOUBLE), 0.0::DOUBLE), 0) AS INTEGER), 0) AS qf, coalesce(CAST(round_even(greatest(CAST(CAST(round_even(greatest(CAST(cq AS DOUBLE), 0.0::DOUBLE), 0) AS INTEGER) * 0.8::DOUBLE AS DOUBLE), 0.0::DOUBLE), 0) AS INTEGER), 0) AS qc, coalesce(CAST(round_even(greatest(CAST(CAST(round_even(greatest(CAST(lq AS DOUBLE), 0.0::DOUBLE), 0) AS INTEGER) * 1.0::DOUBLE AS DOUBLE), 0.0::DOUBLE), 0) AS INTEGER), 0) AS ql FROM V LEFT JOIN M USING (uid) LEFT JOIN Q USING (uid)),
     C AS (SELECT uid, mid, time, forward_count, comment_count, like_count, 'user_history_mean' AS model, 1 AS position,
                  pf AS p_f, pc AS p_c, pl AS p_l FROM P
           UNION ALL
           SELECT uid, mid, time, forward_count, comment_count, like_count, 'recent30_q58_result11', 2, qf, qc, ql FROM P),
     S AS (SELECT *, (1.0::DOUBLE - 0.5::DOUBLE * abs((CAST(p_f AS DOUBLE) - CAST(forward_count AS DOUBLE)) / (CAST(forward_count AS DOUBLE) + 5.0::DOUBLE)) - 0.25::DOUBLE * abs((CAST(p_c AS DOUBLE) - CAST(comment_count AS DOUBLE)) / (CAST(comment_count AS DOUBLE) + 5.0::DOUBLE)) - 0.25::DOUBLE * abs((CAST(p_l AS DOUBLE) - CAST(like_count AS DOUBLE)) / (CAST(like_count AS DOUBLE) + 5.0::DOUBLE))) AS precision, (least(CAST(forward_count AS BIGINT) + comment_count + like_count, 100) + 1) AS weight FROM C),
     D AS (SELECT model, 'forward' AS target, (CAST(p_f AS DOUBLE) - CAST(forward_count AS DOUBLE)) / (CAST(forward_count AS DOUBLE) + 5.0::DOUBLE) AS d, p_f > forward_count AS o, p_f < forward_count AS u FROM S
           UNION ALL SELECT model, 'comment', (CAST(p_c AS DOUBLE) - CAST(comment_count AS DOUBLE)) / (CAST(comment_count AS DOUBLE) + 5.0::DOUBLE), p_c > comment_count, p_c < comment_count FROM S
           UNION ALL SELECT model, 'like', (CAST(p_l AS DOUBLE) - CAST(like_count AS DOUBLE)) / (CAST(like_count AS DOUBLE) + 5.0::DOUBLE), p_l > like_count, p_l < like_count FROM S)
SELECT model, target, count(*) AS posts, avg(abs(d)) AS mean_abs_deviation, avg(d) AS mean_signed_deviation,
       avg(CASE WHEN o THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END) AS over_share,
       avg(CASE WHEN u THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END) AS under_share
FROM D GROUP BY model, target
