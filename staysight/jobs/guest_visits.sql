-- Runs of reservations of one registered guest that share dates, whatever their channel.
WITH rr AS (
  SELECT * FROM room_reservation
  QUALIFY row_number() OVER (PARTITION BY room_reservation_id ORDER BY updated_at DESC) = 1
), vr AS (
  SELECT * FROM venue_reservation
  QUALIFY row_number() OVER (PARTITION BY venue_reservation_id ORDER BY updated_at DESC) = 1
), held AS (
  SELECT guest_id, 1 AS room, room_reservation_booking_date_start::DATE AS a, room_reservation_booking_date_end::DATE AS b
  FROM rr WHERE lower(room_reservation_status) NOT IN ('cancelled', 'no_show')
  UNION ALL
  SELECT guest_id, 0, venue_reservation_booking_date_start::DATE, venue_reservation_booking_date_end::DATE
  FROM vr WHERE lower(venue_reservation_status) NOT IN ('cancelled', 'no_show')
), dates AS (
  SELECT DISTINCT guest_id, unnest(generate_series(a::TIMESTAMP, greatest(a, coalesce(b, a))::TIMESTAMP, INTERVAL 1 DAY))::DATE AS d
  FROM held WHERE guest_id IN (SELECT guest_id FROM guest_details)
), runs AS (
  SELECT guest_id, min(d) AS first_day, max(d) AS last_day
  FROM (SELECT *, d - CAST(row_number() OVER (PARTITION BY guest_id ORDER BY d) AS INTEGER) AS run FROM dates) GROUP BY guest_id, run
), linked AS (  -- dates in a row belong together only if a reservation covers both
  SELECT h.guest_id, h.room, h.a, greatest(h.a, coalesce(h.b, h.a)) AS b, r.first_day AS run FROM held h JOIN runs r
    ON h.guest_id = r.guest_id AND h.a BETWEEN r.first_day AND r.last_day
), breaks AS (
  SELECT *, NOT EXISTS (SELECT 1 FROM linked o WHERE o.guest_id = l.guest_id AND o.run = l.run AND o.a < l.a AND o.b >= l.a) AS begins
  FROM linked l
)
SELECT guest_id, first_day, max(b) AS last_day, max(b) - first_day AS nights, sum(room) AS room_reservations,
       sum(1 - room) AS venue_reservations
FROM (SELECT *, max(CASE WHEN begins THEN a END) OVER (PARTITION BY guest_id ORDER BY a) AS first_day FROM breaks)
GROUP BY guest_id, first_day
