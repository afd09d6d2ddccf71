-- Receipts dated in [s, e], summed exactly, as double.
SELECT CAST(coalesce(sum(receipt_total_amount), 0) AS DOUBLE) AS total_revenue
FROM receipt WHERE CAST(receipt_date AS DATE) BETWEEN DATE '$s' AND DATE '$e'
