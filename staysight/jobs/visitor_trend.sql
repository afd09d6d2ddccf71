-- Change of all bookings of [s, e] against [ps, pe].
WITH cur_rr AS (
  SELECT * FROM room_reservation
  QUALIFY row_number() OVER (PARTITION BY room_reservation_id ORDER BY updated_at DESC) = 1
), cur_vr AS (
  SELECT * FROM venue_reservation
  QUALIFY row_number() OVER (PARTITION BY venue_reservation_id ORDER BY updated_at DESC) = 1
),
rr AS (SELECT CAST(c.room_reservation_booking_date_start AS DATE) AS d FROM cur_rr c
       JOIN room r ON r.room_id = c.room_id WHERE r.room_status = 'ready'),
vr AS (SELECT CAST(c.venue_reservation_booking_date_start AS DATE) AS d FROM cur_vr c
       JOIN venue v ON v.venue_id = c.venue_id WHERE v.venue_status = 'ready'),
b AS (SELECT d FROM rr UNION ALL SELECT d FROM vr),
m AS (SELECT count(*) FILTER (WHERE d BETWEEN DATE '$s' AND DATE '$e') AS cb,
             count(*) FILTER (WHERE d BETWEEN DATE '$ps' AND DATE '$pe') AS pb FROM b)
SELECT CAST(printf('%.1f', CASE WHEN pb = 0 THEN (CASE WHEN cb > 0 THEN 100.0 ELSE 0.0 END)
            ELSE (CAST(cb AS DOUBLE) - pb) / abs(CAST(pb AS DOUBLE)) * 100.0 END) AS DOUBLE) AS visitor_trend
FROM m
