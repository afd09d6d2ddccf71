-- Runs of nights in [s, e] on which no reservation that is not cancelled holds a ready room.
WITH rr AS (
  SELECT * FROM room_reservation
  QUALIFY row_number() OVER (PARTITION BY room_reservation_id ORDER BY updated_at DESC) = 1
), held AS (
  SELECT room_id, CAST(room_reservation_booking_date_start AS DATE) AS a, CAST(room_reservation_booking_date_end AS DATE) AS b
  FROM rr WHERE lower(room_reservation_status) <> 'cancelled'
), free AS (
  SELECT room_id, d FROM (SELECT room_id FROM room WHERE room_status = 'ready') room,
         (SELECT CAST(x AS DATE) AS d FROM generate_series(DATE '$s', DATE '$e', INTERVAL 1 DAY) t(x)) days
  WHERE NOT EXISTS (SELECT 1 FROM held WHERE held.room_id = room.room_id AND a <= d AND d < b)
), runs AS (SELECT room_id, d, d - CAST(row_number() OVER (PARTITION BY room_id ORDER BY d) AS INTEGER) AS run FROM free)
SELECT room_id, min(d) AS first_night, max(d) AS last_night, count(*) AS nights FROM runs GROUP BY room_id, run
