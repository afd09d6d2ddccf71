-- Receipts more than $k times the interquartile range outside the quartiles of their month.
WITH r AS (
  SELECT receipt_id, CAST(date_trunc('month', receipt_date) AS DATE) AS month, receipt_total_amount
  FROM receipt WHERE receipt_date IS NOT NULL AND receipt_total_amount IS NOT NULL
), q AS (
  SELECT month, quantile_cont(CAST(receipt_total_amount AS DOUBLE), 0.25) AS q1,
         quantile_cont(CAST(receipt_total_amount AS DOUBLE), 0.75) AS q3
  FROM r GROUP BY month
)
SELECT receipt_id, month, receipt_total_amount, q1, q3 FROM r JOIN q USING (month)
WHERE receipt_total_amount < q1 - $k * (q3 - q1) OR receipt_total_amount > q3 + $k * (q3 - q1)
