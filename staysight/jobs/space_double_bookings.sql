-- Pairs of current reservations, not cancelled, whose times overlap in the same room or venue.
WITH rr AS (
  SELECT * FROM room_reservation
  QUALIFY row_number() OVER (PARTITION BY room_reservation_id ORDER BY updated_at DESC) = 1
), vr AS (
  SELECT * FROM venue_reservation
  QUALIFY row_number() OVER (PARTITION BY venue_reservation_id ORDER BY updated_at DESC) = 1
), b AS (
  SELECT 'room' AS channel, room_id AS space, room_reservation_id AS id, room_reservation_booking_date_start AS s,
         room_reservation_booking_date_end AS e, room_reservation_status AS st FROM rr
  UNION ALL
  SELECT 'venue', venue_id, venue_reservation_id, venue_reservation_booking_date_start, venue_reservation_booking_date_end,
         venue_reservation_status FROM vr
), held AS (SELECT * FROM b WHERE lower(st) <> 'cancelled' AND e > s)
SELECT x.channel, x.space, x.id, y.id, greatest(x.s, y.s), least(x.e, y.e)
FROM held x JOIN held y ON x.channel = y.channel AND x.space = y.space AND x.id < y.id AND x.s < y.e AND y.s < x.e
