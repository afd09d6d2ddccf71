-- Current ready-room stays touching each calendar month of [s, e].
WITH cur_rr AS (
  SELECT * FROM room_reservation
  QUALIFY row_number() OVER (PARTITION BY room_reservation_id ORDER BY updated_at DESC) = 1
), st AS (
  SELECT c.room_reservation_id, c.room_id, CAST(c.room_reservation_booking_date_start AS DATE) AS sd,
         CAST(c.room_reservation_booking_date_end AS DATE) AS ed
  FROM cur_rr c JOIN room r ON r.room_id = c.room_id
  WHERE r.room_status = 'ready' AND c.room_reservation_booking_date_start IS NOT NULL
    AND c.room_reservation_booking_date_end IS NOT NULL
), months AS (
  SELECT CAST(m AS DATE) AS m FROM generate_series(date_trunc('month', DATE '$s'), date_trunc('month', DATE '$e'),
                                                   INTERVAL 1 MONTH) t(m))
SELECT strftime(m, '%Y-%m') AS date, CAST(count(st.sd) AS BIGINT) AS occupancy
FROM months LEFT JOIN st ON st.sd <= last_day(m) AND st.ed >= m
GROUP BY m
