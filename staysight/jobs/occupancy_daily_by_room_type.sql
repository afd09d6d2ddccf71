-- Daily occupancy of [s, e] per room type name, every (date, name) pair present.
WITH cur_rr AS (
  SELECT * FROM room_reservation
  QUALIFY row_number() OVER (PARTITION BY room_reservation_id ORDER BY updated_at DESC) = 1
), st AS (
  SELECT c.room_reservation_id, c.room_id, CAST(c.room_reservation_booking_date_start AS DATE) AS sd,
         CAST(c.room_reservation_booking_date_end AS DATE) AS ed
  FROM cur_rr c JOIN room r ON r.room_id = c.room_id
  WHERE r.room_status = 'ready' AND c.room_reservation_booking_date_start IS NOT NULL
    AND c.room_reservation_booking_date_end IS NOT NULL
), days AS (SELECT CAST(d AS DATE) AS d FROM generate_series(DATE '$s', DATE '$e', INTERVAL 1 DAY) t(d)), names AS (SELECT DISTINCT room_type_name FROM room_type), typed AS (
  SELECT st.sd, st.ed, t.room_type_name FROM st JOIN room r ON r.room_id = st.room_id
  JOIN room_type t ON t.room_type_id = r.room_type_id
)
SELECT strftime(d, '%Y-%m-%d') AS date, n.room_type_name AS roomType, CAST(count(typed.sd) AS BIGINT) AS occupancy
FROM days CROSS JOIN names n
LEFT JOIN typed ON typed.room_type_name IS NOT DISTINCT FROM n.room_type_name AND typed.sd <= d AND typed.ed >= d
GROUP BY d, n.room_type_name
