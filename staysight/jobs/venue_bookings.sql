-- Current venue reservations of ready venues starting in [s, e].
WITH cur_vr AS (
  SELECT * FROM venue_reservation
  QUALIFY row_number() OVER (PARTITION BY venue_reservation_id ORDER BY updated_at DESC) = 1
), vb AS (
  SELECT c.* FROM cur_vr c JOIN venue v ON v.venue_id = c.venue_id
  WHERE v.venue_status = 'ready'
    AND CAST(c.venue_reservation_booking_date_start AS DATE) BETWEEN DATE '$s' AND DATE '$e'
)
SELECT venue_reservation_id, venue_id, guest_id, venue_reservation_booking_date_start
FROM vb
