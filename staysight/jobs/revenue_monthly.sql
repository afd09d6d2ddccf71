-- Revenue of every calendar month of [s, e].
WITH months AS (
  SELECT CAST(m AS DATE) AS m FROM generate_series(date_trunc('month', DATE '$s'), date_trunc('month', DATE '$e'),
                                                   INTERVAL 1 MONTH) t(m))
SELECT strftime(m, '%Y-%m') AS date,
       CAST(coalesce((SELECT sum(receipt_total_amount) FROM receipt
                      WHERE CAST(receipt_date AS DATE) BETWEEN m AND last_day(m)), 0) AS DOUBLE) AS revenue
FROM months
