-- Each visitor channel's share of the bookings of [s, e], rounded by the exact binary value.
WITH cur_rr AS (
  SELECT * FROM room_reservation
  QUALIFY row_number() OVER (PARTITION BY room_reservation_id ORDER BY updated_at DESC) = 1
), cur_vr AS (
  SELECT * FROM venue_reservation
  QUALIFY row_number() OVER (PARTITION BY venue_reservation_id ORDER BY updated_at DESC) = 1
), rb AS (
  SELECT c.* FROM cur_rr c JOIN room r ON r.room_id = c.room_id
  WHERE r.room_status = 'ready'
    AND CAST(c.room_reservation_booking_date_start AS DATE) BETWEEN DATE '$s' AND DATE '$e'
), vb AS (
  SELECT c.* FROM cur_vr c JOIN venue v ON v.venue_id = c.venue_id
  WHERE v.venue_status = 'ready'
    AND CAST(c.venue_reservation_booking_date_start AS DATE) BETWEEN DATE '$s' AND DATE '$e'
),
d AS (SELECT 'Room Guests' AS name, (SELECT count(*) FROM rb) AS visitors
      UNION ALL SELECT 'Venue Visitors', (SELECT count(*) FROM vb)),
t AS (SELECT name, visitors, sum(visitors) OVER () AS total FROM d)
SELECT name, visitors, CAST(total AS BIGINT) AS total,
       CASE WHEN total > 0 THEN CAST(printf('%.1f', CAST(visitors AS DOUBLE) / total * 100.0) AS DOUBLE) END AS pct,
       CASE WHEN total > 0 THEN CAST(printf('%.0f', CAST(visitors AS DOUBLE) / total * 100.0) AS BIGINT) END AS pct_whole
FROM t
