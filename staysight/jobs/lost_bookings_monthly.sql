-- Bookings of each month from s to e per channel, with those whose latest version is cancelled or a no-show.
WITH rr AS (
  SELECT * FROM room_reservation
  QUALIFY row_number() OVER (PARTITION BY room_reservation_id ORDER BY updated_at DESC) = 1
), vr AS (
  SELECT * FROM venue_reservation
  QUALIFY row_number() OVER (PARTITION BY venue_reservation_id ORDER BY updated_at DESC) = 1
), b AS (
  SELECT 'room' AS channel, date_trunc('month', room_reservation_booking_date_start) AS m, lower(room_reservation_status) AS st
  FROM rr JOIN room USING (room_id) WHERE room_status = 'ready'
  UNION ALL
  SELECT 'venue', date_trunc('month', venue_reservation_booking_date_start), lower(venue_reservation_status)
  FROM vr JOIN venue USING (venue_id) WHERE venue_status = 'ready'
), months AS (
  SELECT CAST(m AS DATE) AS month, channel
  FROM generate_series(DATE '$s', DATE '$e', INTERVAL 1 MONTH) t(m), (VALUES ('room'), ('venue')) c(channel)
)
SELECT month, months.channel, count(m) AS bookings, count(*) FILTER (st = 'cancelled') AS cancelled,
       count(*) FILTER (st = 'no_show') AS no_show,
       count(*) FILTER (st IN ('cancelled', 'no_show')) / nullif(count(m), 0) AS lost_share
FROM months LEFT JOIN b ON b.m = month AND b.channel = months.channel
GROUP BY ALL
