-- Per pair of candidates and accepted runs: the difference of their scores and its jackknife error over authors.
WITH CANDIDATES AS (WITH L AS (SELECT uid, mid, CAST(time AS TIMESTAMP) AS time, forward_count, comment_count, like_count FROM train_posts),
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
     S AS (SELECT *, (1.0::DOUBLE - 0.5::DOUBLE * abs((CAST(p_f AS DOUBLE) - CAST(forward_count AS DOUBLE)) / (CAST(forward_count AS DOUBLE) + 5.0::DOUBLE)) - 0.25::DOUBLE * abs((CAST(p_c AS DOUBLE) - CAST(comment_count AS DOUBLE)) / (CAST(comment_count AS DOUBLE) + 5.0::DOUBLE)) - 0.25::DOUBLE * abs((CAST(p_l AS DOUBLE) - CAST(like_count AS DOUBLE)) / (CAST(like_count AS DOUBLE) + 5.0::DOUBLE))) AS precision, (least(CAST(forward_count AS BIGINT) + comment_count + like_count, 100) + 1) AS weight FROM C)
SELECT uid, model, precision, weight FROM S WHERE mid IS NOT NULL),
RUNS AS (WITH P AS (SELECT run_name, uid, mid,
                  regexp_full_match(coalesce(counts, ''), '[0-9]+,[0-9]+,[0-9]+') AS shaped,
                  TRY_CAST(split_part(counts, ',', 1) AS INTEGER) AS f,
                  TRY_CAST(split_part(counts, ',', 2) AS INTEGER) AS c,
                  TRY_CAST(split_part(counts, ',', 3) AS INTEGER) AS l
           FROM submission_lines),
     Q AS (SELECT run_name, uid, mid, coalesce(shaped AND f IS NOT NULL AND c IS NOT NULL AND l IS NOT NULL, false) AS valid, f, c, l FROM P),
     T AS (SELECT DISTINCT mid FROM train_posts WHERE CAST(time AS TIMESTAMP) >= TIMESTAMP '2015-07-01 00:00:00' AND mid IS NOT NULL),
     N AS (SELECT run_name, mid, count(*) AS n FROM Q WHERE mid IS NOT NULL GROUP BY run_name, mid),
     R AS (SELECT run_name, count(*) AS lines, count(*) FILTER (WHERE mid IS NULL OR NOT valid) AS malformed_lines FROM Q GROUP BY run_name),
     K AS (SELECT run_name, count(*) FILTER (WHERE n >= 2) AS repeated_posts,
                  count(*) FILTER (WHERE mid IN (SELECT mid FROM T)) AS matched,
                  count(*) FILTER (WHERE mid NOT IN (SELECT mid FROM T)) AS unknown_posts
           FROM N GROUP BY run_name),
     VS AS (SELECT R.run_name, R.lines, R.malformed_lines, coalesce(K.repeated_posts, 0) AS repeated_posts,
                   (SELECT count(*) FROM T) - coalesce(K.matched, 0) AS missing_posts, coalesce(K.unknown_posts, 0) AS unknown_posts
            FROM R LEFT JOIN K USING (run_name)),
     A AS (SELECT run_name, malformed_lines = 0 AND repeated_posts = 0 AND missing_posts = 0 AND unknown_posts = 0 AS accepted FROM VS),
     V AS (SELECT uid, mid, forward_count, comment_count, like_count FROM train_posts
           WHERE CAST(time AS TIMESTAMP) >= TIMESTAMP '2015-07-01 00:00:00' AND mid IS NOT NULL),
     S AS (SELECT V.uid, Q.run_name, (1.0::DOUBLE - 0.5::DOUBLE * abs((CAST(Q.f AS DOUBLE) - CAST(V.forward_count AS DOUBLE)) / (CAST(V.forward_count AS DOUBLE) + 5.0::DOUBLE)) - 0.25::DOUBLE * abs((CAST(Q.c AS DOUBLE) - CAST(V.comment_count AS DOUBLE)) / (CAST(V.comment_count AS DOUBLE) + 5.0::DOUBLE)) - 0.25::DOUBLE * abs((CAST(Q.l AS DOUBLE) - CAST(V.like_count AS DOUBLE)) / (CAST(V.like_count AS DOUBLE) + 5.0::DOUBLE))) AS precision, (least(CAST(V.forward_count AS BIGINT) + V.comment_count + V.like_count, 100) + 1) AS weight
           FROM V JOIN Q USING (mid) WHERE Q.run_name IN (SELECT run_name FROM A WHERE accepted))
SELECT uid, run_name, precision, weight FROM S),
E AS (SELECT * FROM CANDIDATES UNION ALL SELECT * FROM RUNS),
A AS (SELECT coalesce('=' || uid, '') AS author, model, sum(CASE WHEN precision > 0.8::DOUBLE THEN weight ELSE 0 END) AS hit, sum(weight) AS weight
      FROM E GROUP BY ALL),
T AS (SELECT model, sum(hit) AS hit, sum(weight) AS weight FROM A GROUP BY model),
W AS (SELECT A.author, A.model, (T.hit - A.hit)::DOUBLE / nullif(T.weight - A.weight, 0)::DOUBLE AS without FROM A JOIN T USING (model)),
D AS (SELECT x.model AS model_a, y.model AS model_b, x.without - y.without AS d FROM W x JOIN W y ON x.author = y.author AND x.model < y.model),
M AS (SELECT model_a, model_b, avg(d) AS m, count(*) AS authors FROM D GROUP BY ALL),
Q AS (SELECT model_a, model_b, authors, sqrt((authors - 1) / authors * sum((d - m) * (d - m))) AS standard_error
      FROM D JOIN M USING (model_a, model_b) GROUP BY model_a, model_b, authors)
SELECT model_a, model_b, a.hit::DOUBLE / a.weight::DOUBLE - b.hit::DOUBLE / b.weight::DOUBLE AS difference, standard_error, authors,
       abs(difference) > 1.96::DOUBLE * standard_error AS clear
FROM Q JOIN T a ON a.model = model_a JOIN T b ON b.model = model_b
