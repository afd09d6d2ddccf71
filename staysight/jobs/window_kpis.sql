-- The four KPIs of [s, e] with their change against [ps, pe], period label $period.
WITH cur_rr AS (
  SELECT * FROM room_reservation
  QUALIFY row_number() OVER (PARTITION BY room_reservation_id ORDER BY updated_at DESC) = 1
), cur_vr AS (
  SELECT * FROM venue_reservation
  QUALIFY row_number() OVER (PARTITION BY venue_reservation_id ORDER BY updated_at DESC) = 1
),
rr AS (SELECT c.*, CAST(c.room_reservation_booking_date_start AS DATE) AS d FROM cur_rr c
       JOIN room r ON r.room_id = c.room_id WHERE r.room_status = 'ready'),
vr AS (SELECT c.*, CAST(c.venue_reservation_booking_date_start AS DATE) AS d FROM cur_vr c
       JOIN venue v ON v.venue_id = c.venue_id WHERE v.venue_status = 'ready'),
inv AS (SELECT (SELECT count(*) FROM room WHERE room_status = 'ready')
             + (SELECT count(*) FROM venue WHERE venue_status = 'ready') AS n),
m AS (
  SELECT
    (SELECT count(*) FROM rr WHERE d BETWEEN DATE '$s' AND DATE '$e')
      + (SELECT count(*) FROM vr WHERE d BETWEEN DATE '$s' AND DATE '$e') AS cb,
    (SELECT count(*) FROM rr WHERE d BETWEEN DATE '$ps' AND DATE '$pe')
      + (SELECT count(*) FROM vr WHERE d BETWEEN DATE '$ps' AND DATE '$pe') AS pb,
    CAST(coalesce((SELECT sum(receipt_total_amount) FROM receipt
                   WHERE CAST(receipt_date AS DATE) BETWEEN DATE '$s' AND DATE '$e'), 0) AS DOUBLE) AS cr,
    CAST(coalesce((SELECT sum(receipt_total_amount) FROM receipt
                   WHERE CAST(receipt_date AS DATE) BETWEEN DATE '$ps' AND DATE '$pe'), 0) AS DOUBLE) AS pr,
    (SELECT count(DISTINCT guest_id) FROM guest_details WHERE guest_id IN (
        SELECT guest_id FROM rr WHERE d BETWEEN DATE '$s' AND DATE '$e'
        UNION ALL SELECT guest_id FROM vr WHERE d BETWEEN DATE '$s' AND DATE '$e')) AS cg,
    (SELECT count(DISTINCT guest_id) FROM guest_details WHERE guest_id IN (
        SELECT guest_id FROM rr WHERE d BETWEEN DATE '$ps' AND DATE '$pe'
        UNION ALL SELECT guest_id FROM vr WHERE d BETWEEN DATE '$ps' AND DATE '$pe')) AS pg,
    (SELECT n FROM inv) AS inv
),
x AS (SELECT *, inv - cb AS ca, inv - pb AS pa FROM m)
SELECT CAST(cb AS BIGINT) AS totalBookings,
       CAST(printf('%.1f', CASE WHEN pb = 0 THEN (CASE WHEN cb > 0 THEN 100.0 ELSE 0.0 END)
            ELSE (CAST(cb AS DOUBLE) - pb) / abs(CAST(pb AS DOUBLE)) * 100.0 END) AS DOUBLE) AS totalBookingsChange,
       cr AS totalRevenue,
       CAST(printf('%.1f', CASE WHEN pr = 0 THEN (CASE WHEN cr > 0 THEN 100.0 ELSE 0.0 END)
            ELSE (cr - pr) / abs(pr) * 100.0 END) AS DOUBLE) AS totalRevenueChange,
       CAST(ca AS BIGINT) AS availableSpaces,
       CAST(printf('%.1f', CASE WHEN pa = 0 THEN (CASE WHEN ca > 0 THEN 100.0 ELSE 0.0 END)
            ELSE (CAST(ca AS DOUBLE) - pa) / abs(CAST(pa AS DOUBLE)) * 100.0 END) AS DOUBLE) AS availableSpacesChange,
       CAST(cg AS BIGINT) AS totalGuests,
       CAST(printf('%.1f', CASE WHEN pg = 0 THEN (CASE WHEN cg > 0 THEN 100.0 ELSE 0.0 END)
            ELSE (CAST(cg AS DOUBLE) - pg) / abs(CAST(pg AS DOUBLE)) * 100.0 END) AS DOUBLE) AS totalGuestsChange,
       '$period' AS period
FROM x
