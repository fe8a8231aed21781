-- Per emoticon and topic: interactions of its posts against the same authors' posts without it.
WITH P AS (SELECT row_number() OVER () AS post, uid, forward_count::BIGINT + comment_count + like_count AS total,
                  CASE WHEN content IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>', '#N/A',
                                        '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN '' ELSE coalesce(content, '') END AS text
           FROM train_posts WHERE uid IS NOT NULL),
     S AS (SELECT DISTINCT post, uid, total, 'emoticon' AS kind, unnest(regexp_extract_all(text, '\[[^\]]+\]')) AS signal FROM P
           UNION ALL
           SELECT DISTINCT post, uid, total, 'topic', unnest(regexp_extract_all(text, '#[^#]+#')) FROM P),
     K AS (SELECT DISTINCT kind, signal, uid FROM S),
     -- Every post of the authors who use a signal, and whether it has it.
     X AS (SELECT K.kind, K.signal, K.uid, P.total, S.post IS NOT NULL AS has
           FROM K JOIN P USING (uid) LEFT JOIN S ON S.post = P.post AND S.kind = K.kind AND S.signal = K.signal),
     U AS (SELECT kind, signal, uid, count(*) FILTER (has) AS n, sum(total) FILTER (has) AS t, avg(total) FILTER (NOT has) AS usual FROM X GROUP BY ALL),
     G AS (SELECT kind, signal, sum(n)::BIGINT AS posts, count(*) AS authors, coalesce(sum(n) FILTER (usual IS NOT NULL), 0)::BIGINT AS compared_posts,
                  sum(t) FILTER (usual IS NOT NULL) AS t, sum(n * usual) AS u FROM U GROUP BY ALL)
SELECT kind, signal, posts, authors, compared_posts, t::DOUBLE / nullif(compared_posts, 0) AS mean_total, u / nullif(compared_posts, 0) AS usual_total,
       t::DOUBLE / nullif(u, 0) AS lift FROM G
