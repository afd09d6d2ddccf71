-- Bookings in the window of each request of the view "resolved", by the versions written before it and by all.
WITH feed AS (
  SELECT 'room' AS channel, room_reservation_id AS id, room_reservation_booking_date_start AS start, updated_at,
         room_id IN (SELECT room_id FROM room WHERE room_status = 'ready') AS ready
  FROM room_reservation
  UNION ALL
  SELECT 'venue', venue_reservation_id, venue_reservation_booking_date_start, updated_at,
         venue_id IN (SELECT venue_id FROM venue WHERE venue_status = 'ready')
  FROM venue_reservation
), asked AS (
  SELECT request_id, window_start, window_end, requested_at FROM resolved JOIN report_request USING (request_id) WHERE error IS NULL
), known AS (
  SELECT request_id, arg_max(start, updated_at) AS start, arg_max(ready, updated_at) AS ready
  FROM asked JOIN feed ON updated_at < requested_at GROUP BY request_id, channel, id
), final AS (
  SELECT arg_max(start, updated_at) AS start, arg_max(ready, updated_at) AS ready FROM feed GROUP BY channel, id
)
SELECT request_id, window_start, window_end,
       (SELECT count(*) FROM known k WHERE k.request_id = a.request_id AND ready AND CAST(start AS DATE) BETWEEN window_start AND window_end),
       (SELECT count(*) FROM final WHERE ready AND CAST(start AS DATE) BETWEEN window_start AND window_end)
FROM asked a
