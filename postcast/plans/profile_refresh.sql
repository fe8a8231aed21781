-- Per-author statistics over the fit fold plus the valid delivered records dated before the cutoff.
-- Delivered records are assembled from post_lines: a record starts on a non-blank line outside a
-- quoted field, quoted fields may span lines, and a record is valid with 7 fields, integer counts
-- and a parseable time. This statement recomputes every author; the job itself only recomputes
-- the touched ones, which gives the same table.
WITH RECURSIVE
  lines AS (SELECT file_name, line_no, line, row_number() OVER (PARTITION BY file_name ORDER BY line_no) AS k FROM post_lines),
  scan AS (
    SELECT file_name, k, line_no, line,
           (line <> '' AND regexp_full_match(line, '(?s)((?:"(?:[^"]|"")*"[^\t]*|[^"\t][^\t]*|)\t)*"(?:[^"]|"")*')) AS open_after
    FROM lines WHERE k = 1
    UNION ALL
    SELECT l.file_name, l.k, l.line_no, l.line,
           CASE WHEN s.open_after
                THEN regexp_full_match(l.line, '(?s)(?:[^"]|"")*') OR
                     regexp_full_match(l.line, '(?s)(?:[^"]|"")*"[^\t]*\t((?:"(?:[^"]|"")*"[^\t]*|[^"\t][^\t]*|)\t)*"(?:[^"]|"")*')
                ELSE regexp_full_match(l.line, '(?s)((?:"(?:[^"]|"")*"[^\t]*|[^"\t][^\t]*|)\t)*"(?:[^"]|"")*') END
    FROM scan s JOIN lines l ON l.file_name = s.file_name AND l.k = s.k + 1
  ),
  marked AS (SELECT *, coalesce(lag(open_after) OVER (PARTITION BY file_name ORDER BY k), false) AS inside FROM scan),
  starts AS (SELECT *, CASE WHEN NOT inside AND line <> '' THEN line_no END AS start_line FROM marked),
  owned AS (SELECT *, max(start_line) OVER (PARTITION BY file_name ORDER BY k ROWS UNBOUNDED PRECEDING) AS first_line
            FROM starts WHERE inside OR line <> ''),
  records AS (SELECT file_name, first_line, string_agg(line, chr(10) ORDER BY k) AS record
              FROM owned WHERE first_line IS NOT NULL GROUP BY file_name, first_line),
  fields AS (SELECT file_name, first_line,
                    list_transform(regexp_extract_all(chr(9) || record, '(?s)\t("(?:[^"]|"")*(?:"[^\t]*)?|[^"\t][^\t]*|)', 1),
                      lambda f: CASE WHEN starts_with(f, '"')
                                THEN replace(regexp_extract(f, '(?s)^"((?:[^"]|"")*)"?(.*)$', 1), '""', '"')
                                     || regexp_extract(f, '(?s)^"((?:[^"]|"")*)"?(.*)$', 2)
                                ELSE f END) AS f
             FROM records),
  typed AS (SELECT nullif(f[1], '') AS uid,
                   CASE WHEN regexp_full_match(f[3], '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN TRY_CAST(f[3] AS TIMESTAMP)
                        WHEN regexp_full_match(f[3], '[0-9]{8}') THEN TRY_CAST(substr(f[3], 1, 4) || '-' || substr(f[3], 5, 2) || '-' || substr(f[3], 7, 2) AS TIMESTAMP)
                   END AS time,
                   CASE WHEN regexp_full_match(f[4], '-?[0-9]+') THEN TRY_CAST(f[4] AS INTEGER) END AS forward_count,
                   CASE WHEN regexp_full_match(f[5], '-?[0-9]+') THEN TRY_CAST(f[5] AS INTEGER) END AS comment_count,
                   CASE WHEN regexp_full_match(f[6], '-?[0-9]+') THEN TRY_CAST(f[6] AS INTEGER) END AS like_count,
                   len(f) AS n
            FROM fields),
  delivered AS (SELECT uid, time, forward_count, comment_count, like_count FROM typed
                WHERE n = 7 AND forward_count IS NOT NULL AND comment_count IS NOT NULL AND like_count IS NOT NULL
                  AND time IS NOT NULL AND time < TIMESTAMP '2015-07-01 00:00:00'),
  H AS (SELECT uid, forward_count AS f, comment_count AS c, like_count AS l,
               CAST(forward_count AS BIGINT) + comment_count + like_count AS t
        FROM (SELECT uid, CAST(time AS TIMESTAMP) AS time, forward_count, comment_count, like_count FROM train_posts
              UNION ALL SELECT * FROM delivered)
        WHERE time < TIMESTAMP '2015-07-01 00:00:00' AND uid IS NOT NULL)
SELECT uid, count(*) AS uid_post_count,
       avg(f) AS uid_forward_mean, avg(c) AS uid_comment_mean, avg(l) AS uid_like_mean, avg(t) AS uid_total_mean,
       median(f) AS uid_forward_median, median(c) AS uid_comment_median, median(l) AS uid_like_median,
       median(t) AS uid_total_median,
       max(f) AS uid_forward_max, max(c) AS uid_comment_max, max(l) AS uid_like_max,
       avg(CASE WHEN t > 0 THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END) AS uid_nonzero_rate
FROM H GROUP BY uid
