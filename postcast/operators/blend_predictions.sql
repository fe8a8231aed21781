-- 0.65 x mean baseline + 0.35 x scaled quantile baseline, rounded half to even.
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
     P AS (SELECT V.*, coalesce(CAST(round_even(greatest(CAST(CAST(fm AS FLOAT) AS DOUBLE), 0.0::DOUBLE), 0) AS INTEGER), 0) AS pf, coalesce(CAST(round_even(greatest(CAST(CAST(cm AS FLOAT) AS DOUBLE), 0.0::DOUBLE), 0) AS INTEGER), 0) AS pc, coalesce(CAST(round_even(greatest(CAST(CAST(lm AS FLOAT) AS DOUBLE), 0.0::DOUBLE), 0) AS INTEGER), 0) AS pl, coalesce(CAST(round_even(greatest(CAST(CAST(round_even(greatest(CAST(fq AS DOUBLE), 0.0::DOUBLE), 0) AS INTEGER) * 1.1::DOUBLE AS DOUBLE), 0.0::DOUBLE), 0) AS INTEGER), 0) AS qf, coalesce(CAST(round_even(greatest(CAST(CAST(round_even(greatest(CAST(cq AS DOUBLE), 0.0::DOUBLE), 0) AS INTEGER) * 0.8::DOUBLE AS DOUBLE), 0.0::DOUBLE), 0) AS INTEGER), 0) AS qc, coalesce(CAST(round_even(greatest(CAST(CAST(round_even(greatest(CAST(lq AS DOUBLE), 0.0::DOUBLE), 0) AS INTEGER) * 1.0::DOUBLE AS DOUBLE), 0.0::DOUBLE), 0) AS INTEGER), 0) AS ql FROM V LEFT JOIN M USING (uid) LEFT JOIN Q USING (uid))
SELECT uid, mid, CAST(round_even(greatest(CAST(0.65::DOUBLE * pf + 0.35::DOUBLE * qf AS DOUBLE), 0.0::DOUBLE), 0) AS INTEGER) AS forward_count,
       CAST(round_even(greatest(CAST(0.65::DOUBLE * pc + 0.35::DOUBLE * qc AS DOUBLE), 0.0::DOUBLE), 0) AS INTEGER) AS comment_count,
       CAST(round_even(greatest(CAST(0.65::DOUBLE * pl + 0.35::DOUBLE * ql AS DOUBLE), 0.0::DOUBLE), 0) AS INTEGER) AS like_count
FROM P
