-- Records of the delivered lines: a record starts on a non-blank line outside a quoted field,
-- quoted fields ('"' ... '"', with '""' for a quote) may hold tabs and line breaks, and a record is
-- valid with exactly 7 fields, integer counts within int range and a parseable time.
-- One row per invalid record with the first rule it breaks.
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
  records AS (SELECT file_name, first_line, string_agg(line, chr(10) ORDER BY k) AS record, count(*) AS line_count
              FROM owned WHERE first_line IS NOT NULL GROUP BY file_name, first_line),
  fields AS (SELECT file_name, first_line, line_count,
                    list_transform(regexp_extract_all(chr(9) || record, '(?s)\t("(?:[^"]|"")*(?:"[^\t]*)?|[^"\t][^\t]*|)', 1),
                      lambda f: CASE WHEN starts_with(f, '"')
                                THEN replace(regexp_extract(f, '(?s)^"((?:[^"]|"")*)"?(.*)$', 1), '""', '"')
                                     || regexp_extract(f, '(?s)^"((?:[^"]|"")*)"?(.*)$', 2)
                                ELSE f END) AS f
             FROM records),
  typed AS (SELECT file_name, first_line AS line_no, line_count, nullif(f[1], '') AS uid, nullif(f[2], '') AS mid,
                   CASE WHEN regexp_full_match(f[3], '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN TRY_CAST(f[3] AS TIMESTAMP)
                        WHEN regexp_full_match(f[3], '[0-9]{8}') THEN TRY_CAST(substr(f[3], 1, 4) || '-' || substr(f[3], 5, 2) || '-' || substr(f[3], 7, 2) AS TIMESTAMP)
                   END AS time,
                   CASE WHEN regexp_full_match(f[4], '-?[0-9]+') THEN TRY_CAST(f[4] AS INTEGER) END AS forward_count,
                   CASE WHEN regexp_full_match(f[5], '-?[0-9]+') THEN TRY_CAST(f[5] AS INTEGER) END AS comment_count,
                   CASE WHEN regexp_full_match(f[6], '-?[0-9]+') THEN TRY_CAST(f[6] AS INTEGER) END AS like_count,
                   CASE WHEN f[7] IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>', '#N/A',
                             '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN '' ELSE f[7] END AS content, len(f) AS n
            FROM fields),
  checked AS (SELECT *, CASE WHEN n <> 7 THEN 'field_count'
                            WHEN forward_count IS NULL OR comment_count IS NULL OR like_count IS NULL THEN 'count'
                            WHEN time IS NULL THEN 'time' END AS reason
             FROM typed)
SELECT file_name, line_no, CAST(line_count AS INTEGER) AS line_count, reason FROM checked WHERE reason IS NOT NULL
