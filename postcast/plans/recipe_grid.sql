-- Scaled recent-quantile scores for each quantile level and look-back length.
WITH L AS (SELECT uid, mid, CAST(time AS TIMESTAMP) AS time, forward_count, comment_count, like_count FROM train_posts),
     F AS (SELECT * FROM L WHERE time < TIMESTAMP '2015-07-01 00:00:00'),
     V AS (SELECT * FROM L WHERE time >= TIMESTAMP '2015-07-01 00:00:00'),
     A AS (SELECT max(time) AS anchor FROM F),
     D AS (SELECT unnest([7, 14, 30, 60]) AS recent_days),
     G AS (SELECT unnest([0.5, 0.55, 0.58, 0.6, 0.65, 0.7]::DOUBLE[]) AS q),
     R AS (SELECT D.recent_days, F.* FROM F, A, D WHERE F.time >= A.anchor - to_days(D.recent_days) AND F.uid IS NOT NULL),
     S AS (SELECT recent_days, uid, list_sort(list(forward_count)) AS fv, list_sort(list(comment_count)) AS cv,
                  list_sort(list(like_count)) AS lv, count(*) AS n FROM R GROUP BY recent_days, uid),
     Q AS (SELECT recent_days, uid, q, fv[floor(((n - 1) * q))::INT + 1] + (((n - 1) * q) - floor(((n - 1) * q))) * (fv[ceil(((n - 1) * q))::INT + 1] - fv[floor(((n - 1) * q))::INT + 1]) AS fq, cv[floor(((n - 1) * q))::INT + 1] + (((n - 1) * q) - floor(((n - 1) * q))) * (cv[ceil(((n - 1) * q))::INT + 1] - cv[floor(((n - 1) * q))::INT + 1]) AS cq,
                  lv[floor(((n - 1) * q))::INT + 1] + (((n - 1) * q) - floor(((n - 1) * q))) * (lv[ceil(((n - 1) * q))::INT + 1] - lv[floor(((n - 1) * q))::INT + 1]) AS lq FROM S, G),
     P AS (SELECT G.q, D.recent_days, V.*,
                  coalesce(CAST(round_even(greatest(CAST(CAST(round_even(greatest(CAST(fq AS DOUBLE), 0.0::DOUBLE), 0) AS INTEGER) * 1.1::DOUBLE AS DOUBLE), 0.0::DOUBLE), 0) AS INTEGER), 0) AS pf,
                  coalesce(CAST(round_even(greatest(CAST(CAST(round_even(greatest(CAST(cq AS DOUBLE), 0.0::DOUBLE), 0) AS INTEGER) * 0.8::DOUBLE AS DOUBLE), 0.0::DOUBLE), 0) AS INTEGER), 0) AS pc,
                  coalesce(CAST(round_even(greatest(CAST(CAST(round_even(greatest(CAST(lq AS DOUBLE), 0.0::DOUBLE), 0) AS INTEGER) * 1.0::DOUBLE AS DOUBLE), 0.0::DOUBLE), 0) AS INTEGER), 0) AS pl
           FROM V CROSS JOIN G CROSS JOIN D LEFT JOIN Q ON Q.uid = V.uid AND Q.q = G.q AND Q.recent_days = D.recent_days),
     S2 AS (SELECT *, (1.0::DOUBLE - 0.5::DOUBLE * abs((CAST(pf AS DOUBLE) - CAST(forward_count AS DOUBLE)) / (CAST(forward_count AS DOUBLE) + 5.0::DOUBLE)) - 0.25::DOUBLE * abs((CAST(pc AS DOUBLE) - CAST(comment_count AS DOUBLE)) / (CAST(comment_count AS DOUBLE) + 5.0::DOUBLE)) - 0.25::DOUBLE * abs((CAST(pl AS DOUBLE) - CAST(like_count AS DOUBLE)) / (CAST(like_count AS DOUBLE) + 5.0::DOUBLE))) AS precision, (least(CAST(forward_count AS BIGINT) + comment_count + like_count, 100) + 1) AS weight FROM P)
SELECT q, recent_days, CAST(sum(CASE WHEN precision > 0.8::DOUBLE THEN weight ELSE 0 END) AS DOUBLE) / CAST(sum(weight) AS DOUBLE) AS indicator_precision,
       CAST(sum(CASE WHEN precision > 0.8::DOUBLE THEN weight WHEN precision < 0.8::DOUBLE THEN -weight ELSE 0 END) AS DOUBLE)
         / CAST(sum(weight) AS DOUBLE) AS math_sign_precision,
       count(*) FILTER (WHERE precision > 0.8::DOUBLE) AS passed_posts
FROM S2 GROUP BY q, recent_days
