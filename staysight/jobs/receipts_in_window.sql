-- Receipts dated in [s, e].
SELECT receipt_id, receipt_date, receipt_total_amount
FROM receipt WHERE CAST(receipt_date AS DATE) BETWEEN DATE '$s' AND DATE '$e'
