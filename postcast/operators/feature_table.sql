-- The 30 float features of each validation post, the profile taken over the fit fold.
WITH L AS (SELECT uid, mid, CAST(time AS TIMESTAMP) AS time, forward_count, comment_count, like_count,
                  CASE WHEN content IS NULL OR content IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN',
            '-nan', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')
            THEN '' ELSE content END AS content FROM train_posts),
     F AS (SELECT *, CAST(forward_count AS BIGINT) + comment_count + like_count AS t FROM L
           WHERE time < TIMESTAMP '2015-07-01 00:00:00' AND uid IS NOT NULL),
     P AS (SELECT uid, count(*) AS uid_post_count,
                  avg(forward_count) AS uid_forward_mean, avg(comment_count) AS uid_comment_mean,
                  avg(like_count) AS uid_like_mean, avg(t) AS uid_total_mean,
                  median(forward_count) AS uid_forward_median, median(comment_count) AS uid_comment_median,
                  median(like_count) AS uid_like_median, median(t) AS uid_total_median,
                  max(forward_count) AS uid_forward_max, max(comment_count) AS uid_comment_max,
                  max(like_count) AS uid_like_max, avg(CASE WHEN t > 0 THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END) AS uid_nonzero_rate
           FROM F GROUP BY uid),
     V AS (SELECT * FROM L WHERE time >= TIMESTAMP '2015-07-01 00:00:00')
SELECT V.uid, V.mid,
       CAST(hour(time) AS FLOAT) AS hour, CAST(day(time) AS FLOAT) AS day, CAST(month(time) AS FLOAT) AS month,
       CAST(isodow(time) - 1 AS FLOAT) AS dayofweek, CAST(CASE WHEN isodow(time) >= 6 THEN 1 ELSE 0 END AS FLOAT) AS is_weekend,
       CAST(length(content) AS FLOAT) AS content_len,
       CAST(len(regexp_extract_all(content, '\p{Nd}')) AS FLOAT) AS digit_count,
       CAST(len(regexp_extract_all(content, 'https?://|t\.cn/')) AS FLOAT) AS url_count,
       CAST(len(regexp_extract_all(content, '@')) AS FLOAT) AS mention_count,
       CAST(len(regexp_extract_all(content, '#')) AS FLOAT) AS hashtag_count,
       CAST(len(regexp_extract_all(content, '\[[^\]]+\]')) AS FLOAT) AS bracket_emoji_count,
       CAST(len(regexp_extract_all(content, '[!！]')) AS FLOAT) AS exclam_count,
       CAST(len(regexp_extract_all(content, '[?？]')) AS FLOAT) AS question_count,
       CAST(len(regexp_extract_all(content, 's[zh]\p{Nd}+|股票|理财|红包')) AS FLOAT) AS stock_tag_count,
       CAST(CAST(len(regexp_extract_all(content, 'https?://|t\.cn/')) AS FLOAT) > 0 AS FLOAT) AS contains_url,
       CAST(CAST(len(regexp_extract_all(content, '@')) AS FLOAT) > 0 AS FLOAT) AS contains_mention,
       CAST(CAST(len(regexp_extract_all(content, '#')) AS FLOAT) > 0 AS FLOAT) AS contains_hashtag,
       coalesce(CAST(uid_post_count AS FLOAT), CAST(0 AS FLOAT)) AS uid_post_count,
       coalesce(CAST(uid_forward_mean AS FLOAT), CAST(0 AS FLOAT)) AS uid_forward_mean,
       coalesce(CAST(uid_comment_mean AS FLOAT), CAST(0 AS FLOAT)) AS uid_comment_mean,
       coalesce(CAST(uid_like_mean AS FLOAT), CAST(0 AS FLOAT)) AS uid_like_mean,
       coalesce(CAST(uid_total_mean AS FLOAT), CAST(0 AS FLOAT)) AS uid_total_mean,
       coalesce(CAST(uid_forward_median AS FLOAT), CAST(0 AS FLOAT)) AS uid_forward_median,
       coalesce(CAST(uid_comment_median AS FLOAT), CAST(0 AS FLOAT)) AS uid_comment_median,
       coalesce(CAST(uid_like_median AS FLOAT), CAST(0 AS FLOAT)) AS uid_like_median,
       coalesce(CAST(uid_total_median AS FLOAT), CAST(0 AS FLOAT)) AS uid_total_median,
       coalesce(CAST(uid_forward_max AS FLOAT), CAST(0 AS FLOAT)) AS uid_forward_max,
       coalesce(CAST(uid_comment_max AS FLOAT), CAST(0 AS FLOAT)) AS uid_comment_max,
       coalesce(CAST(uid_like_max AS FLOAT), CAST(0 AS FLOAT)) AS uid_like_max,
       coalesce(CAST(uid_nonzero_rate AS FLOAT), CAST(0 AS FLOAT)) AS uid_nonzero_rate
FROM V LEFT JOIN P USING (uid)
