-- Row counts of the fit, validation and prediction sets.
SELECT (SELECT count(*) FROM train_posts WHERE CAST(time AS TIMESTAMP) < TIMESTAMP '2015-07-01 00:00:00') AS fit_rows,
       (SELECT count(*) FROM train_posts WHERE CAST(time AS TIMESTAMP) >= TIMESTAMP '2015-07-01 00:00:00') AS validation_rows,
       (SELECT count(*) FROM predict_posts) AS predict_rows
