-- Revenue of every date of [s, e], one statement per date folded into a join.
WITH days AS (SELECT CAST(d AS DATE) AS d FROM generate_series(DATE '$s', DATE '$e', INTERVAL 1 DAY) t(d))
SELECT strftime(d, '%Y-%m-%d') AS date,
       CAST(coalesce((SELECT sum(receipt_total_amount) FROM receipt WHERE CAST(receipt_date AS DATE) = d), 0) AS DOUBLE)
         AS revenue
FROM days
