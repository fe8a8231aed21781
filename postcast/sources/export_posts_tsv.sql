-- Each labelled post as one headerless TSV record in the delivery dialect: a field holding a
-- tab, '"', CR or LF is quoted with inner quotes doubled, null is an empty field.
SELECT uid, mid,
       concat_ws(chr(9),
           coalesce(CASE WHEN regexp_matches(CAST(uid AS VARCHAR), '[\t"\r\n]') THEN '"' || replace(CAST(uid AS VARCHAR), '"', '""') || '"' ELSE CAST(uid AS VARCHAR) END, ''),
           coalesce(CASE WHEN regexp_matches(CAST(mid AS VARCHAR), '[\t"\r\n]') THEN '"' || replace(CAST(mid AS VARCHAR), '"', '""') || '"' ELSE CAST(mid AS VARCHAR) END, ''),
           coalesce(CASE WHEN regexp_matches(CAST(time AS VARCHAR), '[\t"\r\n]') THEN '"' || replace(CAST(time AS VARCHAR), '"', '""') || '"' ELSE CAST(time AS VARCHAR) END, ''),
           coalesce(CASE WHEN regexp_matches(CAST(forward_count AS VARCHAR), '[\t"\r\n]') THEN '"' || replace(CAST(forward_count AS VARCHAR), '"', '""') || '"' ELSE CAST(forward_count AS VARCHAR) END, ''),
           coalesce(CASE WHEN regexp_matches(CAST(comment_count AS VARCHAR), '[\t"\r\n]') THEN '"' || replace(CAST(comment_count AS VARCHAR), '"', '""') || '"' ELSE CAST(comment_count AS VARCHAR) END, ''),
           coalesce(CASE WHEN regexp_matches(CAST(like_count AS VARCHAR), '[\t"\r\n]') THEN '"' || replace(CAST(like_count AS VARCHAR), '"', '""') || '"' ELSE CAST(like_count AS VARCHAR) END, ''),
           coalesce(CASE WHEN regexp_matches(CAST(content AS VARCHAR), '[\t"\r\n]') THEN '"' || replace(CAST(content AS VARCHAR), '"', '""') || '"' ELSE CAST(content AS VARCHAR) END, '')) AS record
FROM train_posts
