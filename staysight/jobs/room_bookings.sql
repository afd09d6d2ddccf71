-- Current room reservations of ready rooms starting in [s, e].
WITH cur_rr AS (
  SELECT * FROM room_reservation
  QUALIFY row_number() OVER (PARTITION BY room_reservation_id ORDER BY updated_at DESC) = 1
), rb AS (
  SELECT c.* FROM cur_rr c JOIN room r ON r.room_id = c.room_id
  WHERE r.room_status = 'ready'
    AND CAST(c.room_reservation_booking_date_start AS DATE) BETWEEN DATE '$s' AND DATE '$e'
)
SELECT room_reservation_id, room_id, guest_id,
       room_reservation_booking_date_start, room_reservation_booking_date_end
FROM rb
