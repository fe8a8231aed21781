-- Each submitted line's counts text parsed into three integers, or nulls when malformed.
WITH P AS (SELECT run_name, uid, mid,
                  regexp_full_match(coalesce(counts, ''), '[0-9]+,[0-9]+,[0-9]+') AS shaped,
                  TRY_CAST(split_part(counts, ',', 1) AS INTEGER) AS f,
                  TRY_CAST(split_part(counts, ',', 2) AS INTEGER) AS c,
                  TRY_CAST(split_part(counts, ',', 3) AS INTEGER) AS l
           FROM submission_lines),
     Q AS (SELECT run_name, uid, mid, coalesce(shaped AND f IS NOT NULL AND c IS NOT NULL AND l IS NOT NULL, false) AS valid, f, c, l FROM P)
SELECT run_name, uid, mid, CASE WHEN valid THEN f END AS forward_count, CASE WHEN valid THEN c END AS comment_count,
       CASE WHEN valid THEN l END AS like_count, valid
FROM Q
