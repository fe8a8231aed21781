-- Scores of (1 - w) x mean baseline + w x scaled quantile baseline, for w = k / 20.
WITH L AS (SELECT uid, mid, CAST(time AS TIMESTAMP) AS time, forward_count, comment_count, like_count FROM train_posts),
     F AS (SELECT * FROM L WHERE time < TIMESTAMP '2015-07-01 00:00:00'),
     V AS (SELECT * FROM L WHERE time >= TIMESTAMP '2015-07-01 00:00:00'),
     QR AS (SELECT * FROM F WHERE time >= (SELECT max(time) FROM F) - INTERVAL 30 DAY AND uid IS NOT NULL),
     QS AS (SELECT uid, list_sort(list(forward_count)) AS fv, list_sort(list(comment_count)) AS cv,
                   list_sort(list(like_count)) AS lv, (count(*) - 1) * 0.58::DOUBLE AS h FROM QR GROUP BY uid),
     Q AS (SELECT uid, fv[floor(h)::INT + 1] + (h - floor(h)) * (fv[ceil(h)::INT + 1] - fv[floor(h)::INT + 1]) AS fq, cv[floor(h)::INT + 1] + (h - floor(h)) * (cv[ceil(h)::INT + 1] - cv[floor(h)::INT + 1]) AS cq, lv[floor(h)::INT + 1] + (h - floor(h)) * (lv[ceil(h)::INT + 1] - lv[floor(h)::INT + 1]) AS lq FROM QS),
     M AS (SELECT uid, avg(forward_count) AS fm, avg(comment_count) AS cm, avg(like_count) AS lm
           FROM F WHERE uid IS NOT NULL GROUP BY uid),
     WS AS (SELECT CAST(k AS DOUBLE) / 20.0::DOUBLE AS w FROM range(0, 21) t(k)),
     B AS (SELECT V.*, coalesce(CAST(round_even(greatest(CAST(CAST(fm AS FLOAT) AS DOUBLE), 0.0::DOUBLE), 0) AS INTEGER), 0) AS mf, coalesce(CAST(round_even(greatest(CAST(CAST(cm AS FLOAT) AS DOUBLE), 0.0::DOUBLE), 0) AS INTEGER), 0) AS mc,
                  coalesce(CAST(round_even(greatest(CAST(CAST(lm AS FLOAT) AS DOUBLE), 0.0::DOUBLE), 0) AS INTEGER), 0) AS ml,
                  coalesce(CAST(round_even(greatest(CAST(CAST(round_even(greatest(CAST(fq AS DOUBLE), 0.0::DOUBLE), 0) AS INTEGER) * 1.1::DOUBLE AS DOUBLE), 0.0::DOUBLE), 0) AS INTEGER), 0) AS qf, coalesce(CAST(round_even(greatest(CAST(CAST(round_even(greatest(CAST(cq AS DOUBLE), 0.0::DOUBLE), 0) AS INTEGER) * 0.8::DOUBLE AS DOUBLE), 0.0::DOUBLE), 0) AS INTEGER), 0) AS qc,
                  coalesce(CAST(round_even(greatest(CAST(CAST(round_even(greatest(CAST(lq AS DOUBLE), 0.0::DOUBLE), 0) AS INTEGER) * 1.0::DOUBLE AS DOUBLE), 0.0::DOUBLE), 0) AS INTEGER), 0) AS ql
           FROM V LEFT JOIN M USING (uid) LEFT JOIN Q USING (uid)),
     P AS (SELECT WS.w, B.*, CAST(round_even(greatest(CAST((1.0::DOUBLE - w) * mf + w * qf AS DOUBLE), 0.0::DOUBLE), 0) AS INTEGER) AS pf, CAST(round_even(greatest(CAST((1.0::DOUBLE - w) * mc + w * qc AS DOUBLE), 0.0::DOUBLE), 0) AS INTEGER) AS pc,
                  CAST(round_even(greatest(CAST((1.0::DOUBLE - w) * ml + w * ql AS DOUBLE), 0.0::DOUBLE), 0) AS INTEGER) AS pl FROM B, WS),
     S AS (SELECT *, (1.0::DOUBLE - 0.5::DOUBLE * abs((CAST(pf AS DOUBLE) - CAST(forward_count AS DOUBLE)) / (CAST(forward_count AS DOUBLE) + 5.0::DOUBLE)) - 0.25::DOUBLE * abs((CAST(pc AS DOUBLE) - CAST(comment_count AS DOUBLE)) / (CAST(comment_count AS DOUBLE) + 5.0::DOUBLE)) - 0.25::DOUBLE * abs((CAST(pl AS DOUBLE) - CAST(like_count AS DOUBLE)) / (CAST(like_count AS DOUBLE) + 5.0::DOUBLE))) AS precision, (least(CAST(forward_count AS BIGINT) + comment_count + like_count, 100) + 1) AS weight FROM P)
SELECT w, CAST(sum(CASE WHEN precision > 0.8::DOUBLE THEN weight ELSE 0 END) AS DOUBLE) / CAST(sum(weight) AS DOUBLE) AS indicator_precision,
       CAST(sum(CASE WHEN precision > 0.8::DOUBLE THEN weight WHEN precision < 0.8::DOUBLE THEN -weight ELSE 0 END) AS DOUBLE)
         / CAST(sum(weight) AS DOUBLE) AS math_sign_precision,
       count(*) FILTER (WHERE precision > 0.8::DOUBLE) AS passed_posts
FROM S GROUP BY w
