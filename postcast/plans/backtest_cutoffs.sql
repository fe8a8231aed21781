-- Both history candidates scored at four monthly cutoffs; the winner of each cutoff marked.
WITH L AS (SELECT uid, mid, CAST(time AS TIMESTAMP) AS time, forward_count, comment_count, like_count FROM train_posts),
     C AS (SELECT unnest([TIMESTAMP '2015-04-01', TIMESTAMP '2015-05-01', TIMESTAMP '2015-06-01', TIMESTAMP '2015-07-01']) AS cutoff),
     H AS (SELECT C.cutoff, L.* FROM L, C WHERE L.time < C.cutoff),
     HO AS (SELECT C.cutoff, L.* FROM L, C WHERE L.time >= C.cutoff AND L.time < C.cutoff + INTERVAL 1 MONTH),
     M AS (SELECT cutoff, uid, avg(forward_count) AS fm, avg(comment_count) AS cm, avg(like_count) AS lm
           FROM H WHERE uid IS NOT NULL GROUP BY cutoff, uid),
     A AS (SELECT cutoff, max(time) AS anchor FROM H GROUP BY cutoff),
     QR AS (SELECT H.* FROM H JOIN A USING (cutoff) WHERE H.time >= A.anchor - INTERVAL 30 DAY AND H.uid IS NOT NULL),
     QS AS (SELECT cutoff, uid, list_sort(list(forward_count)) AS fv, list_sort(list(comment_count)) AS cv,
                   list_sort(list(like_count)) AS lv, (count(*) - 1) * 0.58::DOUBLE AS h FROM QR GROUP BY cutoff, uid),
     Q AS (SELECT cutoff, uid, fv[floor(h)::INT + 1] + (h - floor(h)) * (fv[ceil(h)::INT + 1] - fv[floor(h)::INT + 1]) AS fq, cv[floor(h)::INT + 1] + (h - floor(h)) * (cv[ceil(h)::INT + 1] - cv[floor(h)::INT + 1]) AS cq, lv[floor(h)::INT + 1] + (h - floor(h)) * (lv[ceil(h)::INT + 1] - lv[floor(h)::INT + 1]) AS lq FROM QS),
     P AS (SELECT HO.*, coalesce(CAST(round_even(greatest(CAST(CAST(fm AS FLOAT) AS DOUBLE), 0.0::DOUBLE), 0) AS INTEGER), 0) AS mf, coalesce(CAST(round_even(greatest(CAST(CAST(cm AS FLOAT) AS DOUBLE), 0.0::DOUBLE), 0) AS INTEGER), 0) AS mc,
                  coalesce(CAST(round_even(greatest(CAST(CAST(lm AS FLOAT) AS DOUBLE), 0.0::DOUBLE), 0) AS INTEGER), 0) AS ml,
                  coalesce(CAST(round_even(greatest(CAST(CAST(round_even(greatest(CAST(fq AS DOUBLE), 0.0::DOUBLE), 0) AS INTEGER) * 1.1::DOUBLE AS DOUBLE), 0.0::DOUBLE), 0) AS INTEGER), 0) AS qf, coalesce(CAST(round_even(greatest(CAST(CAST(round_even(greatest(CAST(cq AS DOUBLE), 0.0::DOUBLE), 0) AS INTEGER) * 0.8::DOUBLE AS DOUBLE), 0.0::DOUBLE), 0) AS INTEGER), 0) AS qc,
                  coalesce(CAST(round_even(greatest(CAST(CAST(round_even(greatest(CAST(lq AS DOUBLE), 0.0::DOUBLE), 0) AS INTEGER) * 1.0::DOUBLE AS DOUBLE), 0.0::DOUBLE), 0) AS INTEGER), 0) AS ql
           FROM HO LEFT JOIN M USING (cutoff, uid) LEFT JOIN Q USING (cutoff, uid)),
     K AS (SELECT cutoff, forward_count, comment_count, like_count, 'user_history_mean' AS model, 1 AS position,
                  mf AS pf, mc AS pc, ml AS pl FROM P
           UNION ALL SELECT cutoff, forward_count, comment_count, like_count, 'recent30_q58_result11', 2, qf, qc, ql FROM P),
     S AS (SELECT *, (1.0::DOUBLE - 0.5::DOUBLE * abs((CAST(pf AS DOUBLE) - CAST(forward_count AS DOUBLE)) / (CAST(forward_count AS DOUBLE) + 5.0::DOUBLE)) - 0.25::DOUBLE * abs((CAST(pc AS DOUBLE) - CAST(comment_count AS DOUBLE)) / (CAST(comment_count AS DOUBLE) + 5.0::DOUBLE)) - 0.25::DOUBLE * abs((CAST(pl AS DOUBLE) - CAST(like_count AS DOUBLE)) / (CAST(like_count AS DOUBLE) + 5.0::DOUBLE))) AS precision, (least(CAST(forward_count AS BIGINT) + comment_count + like_count, 100) + 1) AS weight FROM K),
     B AS (SELECT cutoff, model, position, count(*) AS holdout_rows, CAST(sum(CASE WHEN precision > 0.8::DOUBLE THEN weight ELSE 0 END) AS DOUBLE) / CAST(sum(weight) AS DOUBLE) AS indicator_precision,
       CAST(sum(CASE WHEN precision > 0.8::DOUBLE THEN weight WHEN precision < 0.8::DOUBLE THEN -weight ELSE 0 END) AS DOUBLE)
         / CAST(sum(weight) AS DOUBLE) AS math_sign_precision,
       count(*) FILTER (WHERE precision > 0.8::DOUBLE) AS passed_posts FROM S GROUP BY cutoff, model, position),
     WIN AS (SELECT cutoff, arg_max(model, (indicator_precision, position)) AS winner_model FROM B GROUP BY cutoff)
SELECT B.cutoff, B.model, B.holdout_rows, B.indicator_precision, B.math_sign_precision, B.passed_posts,
       B.model = WIN.winner_model AS winner
FROM B JOIN WIN USING (cutoff)
