-- Each author's past count triple with the highest weight of own posts that it would pass.
WITH L AS (SELECT uid, mid, CAST(time AS TIMESTAMP) AS time, forward_count AS f, comment_count AS c, like_count AS l FROM train_posts),
     H AS (SELECT 'validation' AS "set", uid, f, c, l FROM L WHERE time < TIMESTAMP '2015-07-01 00:00:00' AND uid IS NOT NULL
           UNION ALL SELECT 'unlabelled', uid, f, c, l FROM L WHERE uid IS NOT NULL),
     T AS (SELECT "set", uid, f, c, l, sum(least(CAST(f AS BIGINT) + c + l, 100) + 1) AS weight FROM H GROUP BY ALL),
     V AS (SELECT o."set", o.uid, o.f, o.c, o.l, sum(t.weight) AS value
           FROM T o JOIN T t ON o."set" = t."set" AND o.uid = t.uid
           WHERE 1.0::DOUBLE - 0.5::DOUBLE * abs((o.f::DOUBLE - t.f::DOUBLE) / (t.f::DOUBLE + 5.0::DOUBLE))
                 - 0.25::DOUBLE * abs((o.c::DOUBLE - t.c::DOUBLE) / (t.c::DOUBLE + 5.0::DOUBLE))
                 - 0.25::DOUBLE * abs((o.l::DOUBLE - t.l::DOUBLE) / (t.l::DOUBLE + 5.0::DOUBLE)) > 0.8::DOUBLE
           GROUP BY ALL),
     B AS (SELECT * FROM V QUALIFY row_number() OVER (PARTITION BY "set", uid ORDER BY value DESC, f::BIGINT + c + l, f, c) = 1),
     P AS (SELECT 'validation' AS "set", uid, mid FROM L WHERE time >= TIMESTAMP '2015-07-01 00:00:00'
           UNION ALL SELECT 'unlabelled', uid, mid FROM predict_posts)
SELECT P."set", P.uid, P.mid, coalesce(B.f, 0) AS forward_count, coalesce(B.c, 0) AS comment_count, coalesce(B.l, 0) AS like_count
FROM P LEFT JOIN B ON B."set" = P."set" AND B.uid = P.uid
