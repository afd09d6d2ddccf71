-- Registered guests holding a room or venue booking in [s, e].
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
)
SELECT g.guest_id FROM guest_details g
WHERE g.guest_id IN (SELECT guest_id FROM rb) OR g.guest_id IN (SELECT guest_id FROM vb)
