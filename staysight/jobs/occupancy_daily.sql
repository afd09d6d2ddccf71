-- Current ready-room stays covering each date of [s, e], check-out day included.
WITH cur_rr AS (
  SELECT * FROM room_reservation
  QUALIFY row_number() OVER (PARTITION BY room_reservation_id ORDER BY updated_at DESC) = 1
), st AS (
  SELECT c.room_reservation_id, c.room_id, CAST(c.room_reservation_booking_date_start AS DATE) AS sd,
         CAST(c.room_reservation_booking_date_end AS DATE) AS ed
  FROM cur_rr c JOIN room r ON r.room_id = c.room_id
  WHERE r.room_status = 'ready' AND c.room_reservation_booking_date_start IS NOT NULL
    AND c.room_reservation_booking_date_end IS NOT NULL
), days AS (SELECT CAST(d AS DATE) AS d FROM generate_series(DATE '$s', DATE '$e', INTERVAL 1 DAY) t(d))
SELECT strftime(d, '%Y-%m-%d') AS date, CAST(count(st.sd) AS BIGINT) AS occupancy
FROM days LEFT JOIN st ON st.sd <= d AND st.ed >= d
GROUP BY d
