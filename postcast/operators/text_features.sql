-- The twelve text features of every labelled post's cleaned content.
WITH L AS (SELECT uid, mid, CASE WHEN content IS NULL OR content IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN',
            '-nan', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')
            THEN '' ELSE content END AS content FROM train_posts)
SELECT uid, mid,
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
       CAST(CAST(len(regexp_extract_all(content, '#')) AS FLOAT) > 0 AS FLOAT) AS contains_hashtag
FROM L
