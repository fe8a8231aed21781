-- Both weighted scores of each accepted submitted run on the validation posts.
WITH P AS (SELECT run_name, uid, mid,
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
     V AS (SELECT mid, forward_count, comment_count, like_count FROM train_posts
           WHERE CAST(time AS TIMESTAMP) >= TIMESTAMP '2015-07-01 00:00:00' AND mid IS NOT NULL),
     S AS (SELECT Q.run_name, (1.0::DOUBLE - 0.5::DOUBLE * abs((CAST(Q.f AS DOUBLE) - CAST(V.forward_count AS DOUBLE)) / (CAST(V.forward_count AS DOUBLE) + 5.0::DOUBLE)) - 0.25::DOUBLE * abs((CAST(Q.c AS DOUBLE) - CAST(V.comment_count AS DOUBLE)) / (CAST(V.comment_count AS DOUBLE) + 5.0::DOUBLE)) - 0.25::DOUBLE * abs((CAST(Q.l AS DOUBLE) - CAST(V.like_count AS DOUBLE)) / (CAST(V.like_count AS DOUBLE) + 5.0::DOUBLE))) AS precision, (least(CAST(V.forward_count AS BIGINT) + V.comment_count + V.like_count, 100) + 1) AS weight
           FROM V JOIN Q USING (mid) WHERE Q.run_name IN (SELECT run_name FROM A WHERE accepted)),
     G AS (SELECT run_name,
                  CAST(sum(CASE WHEN precision > 0.8::DOUBLE THEN weight ELSE 0 END) AS DOUBLE) / CAST(sum(weight) AS DOUBLE) AS indicator_precision,
                  CAST(sum(CASE WHEN precision > 0.8::DOUBLE THEN weight WHEN precision < 0.8::DOUBLE THEN -weight ELSE 0 END) AS DOUBLE)
                    / CAST(sum(weight) AS DOUBLE) AS math_sign_precision,
                  count(*) FILTER (WHERE precision > 0.8::DOUBLE) AS passed_posts, count(*) AS total_posts
           FROM S GROUP BY run_name),
     SC AS (SELECT A.run_name, A.accepted, G.indicator_precision, G.math_sign_precision, G.passed_posts, G.total_posts
            FROM A LEFT JOIN G USING (run_name))
SELECT * FROM SC
