-- Rows, distinct keys and null keys per source table.
SELECT 'room_type' AS table_name, count(*) AS rows, count(DISTINCT room_type_id) AS distinct_ids,
       count(*) FILTER (WHERE room_type_id IS NULL) AS null_ids FROM room_type
UNION ALL SELECT 'room', count(*), count(DISTINCT room_id), count(*) FILTER (WHERE room_id IS NULL) FROM room
UNION ALL SELECT 'venue', count(*), count(DISTINCT venue_id), count(*) FILTER (WHERE venue_id IS NULL) FROM venue
UNION ALL SELECT 'guest_details', count(*), count(DISTINCT guest_id), count(*) FILTER (WHERE guest_id IS NULL)
  FROM guest_details
UNION ALL SELECT 'room_reservation', count(*), count(DISTINCT room_reservation_id),
  count(*) FILTER (WHERE room_reservation_id IS NULL) FROM room_reservation
UNION ALL SELECT 'venue_reservation', count(*), count(DISTINCT venue_reservation_id),
  count(*) FILTER (WHERE venue_reservation_id IS NULL) FROM venue_reservation
UNION ALL SELECT 'receipt', count(*), count(DISTINCT receipt_id), count(*) FILTER (WHERE receipt_id IS NULL) FROM receipt
UNION ALL SELECT 'report_request', count(*), count(DISTINCT request_id), count(*) FILTER (WHERE request_id IS NULL)
  FROM report_request
