-- Bookings and mean stay per room type name for bookings starting in [s, e].
WITH cur_rr AS (
  SELECT * FROM room_reservation
  QUALIFY row_number() OVER (PARTITION BY room_reservation_id ORDER BY updated_at DESC) = 1
), rb AS (
  SELECT c.* FROM cur_rr c JOIN room r ON r.room_id = c.room_id
  WHERE r.room_status = 'ready'
    AND CAST(c.room_reservation_booking_date_start AS DATE) BETWEEN DATE '$s' AND DATE '$e'
)
SELECT t.room_type_name AS roomType, count(*) AS bookingFrequency,
       CAST(coalesce(avg(date_diff('day', CAST(rb.room_reservation_booking_date_start AS DATE),
                                   CAST(rb.room_reservation_booking_date_end AS DATE))), 0) AS DOUBLE) AS avgStayDuration
FROM rb JOIN room r ON r.room_id = rb.room_id JOIN room_type t ON t.room_type_id = r.room_type_id
GROUP BY t.room_type_name
