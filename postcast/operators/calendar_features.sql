-- Calendar columns of every distinct posting time of labelled and unlabelled posts.
WITH T AS (SELECT DISTINCT CAST(time AS TIMESTAMP) AS time FROM
             (SELECT time FROM train_posts UNION ALL SELECT time FROM predict_posts))
SELECT time, CAST(time AS DATE) AS date, CAST(hour(time) AS TINYINT) AS hour, CAST(day(time) AS TINYINT) AS day,
       CAST(month(time) AS TINYINT) AS month, CAST(isodow(time) - 1 AS TINYINT) AS dayofweek,
       CAST(CASE WHEN isodow(time) >= 6 THEN 1 ELSE 0 END AS TINYINT) AS is_weekend
FROM T
