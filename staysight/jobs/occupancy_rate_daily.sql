-- Current ready-room stays covering each date of [s, e], against the rooms that are ready.
WITH rr AS (
  SELECT * FROM room_reservation
  QUALIFY row_number() OVER (PARTITION BY room_reservation_id ORDER BY updated_at DESC) = 1
), st AS (
  SELECT CAST(room_reservation_booking_date_start AS DATE) AS sd, CAST(room_reservation_booking_date_end AS DATE) AS ed
  FROM rr JOIN room USING (room_id) WHERE room_status = 'ready'
), days AS (SELECT CAST(d AS DATE) AS d FROM generate_series(DATE '$s', DATE '$e', INTERVAL 1 DAY) t(d)),
n AS (SELECT count(*) AS ready FROM room WHERE room_status = 'ready')
SELECT strftime(d, '%Y-%m-%d'), count(st.sd), ready, count(st.sd) / nullif(ready, 0)
FROM days CROSS JOIN n LEFT JOIN st ON st.sd <= d AND st.ed >= d
GROUP BY d, ready
