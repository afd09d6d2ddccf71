-- For each month from s to e and point in time before it: its bookings by the versions that existed then, and by all.
WITH feed AS (
  SELECT 'room' AS channel, room_reservation_id AS id, room_reservation_booking_date_start AS start, updated_at,
         room_id IN (SELECT room_id FROM room WHERE room_status = 'ready') AS ready
  FROM room_reservation
  UNION ALL
  SELECT 'venue', venue_reservation_id, venue_reservation_booking_date_start, updated_at,
         venue_id IN (SELECT venue_id FROM venue WHERE venue_status = 'ready')
  FROM venue_reservation
), points AS (
  SELECT CAST(m AS DATE) AS month, d AS days_before, m - to_days(d) AS t
  FROM generate_series(TIMESTAMP '$s', TIMESTAMP '$e', INTERVAL 1 MONTH) x(m), (SELECT unnest([$days]) AS d)
), known AS (
  SELECT month, days_before, channel, id, arg_max(start, updated_at) AS start, arg_max(ready, updated_at) AS ready
  FROM points JOIN feed ON updated_at < t GROUP BY ALL
), final AS (
  SELECT channel, id, arg_max(start, updated_at) AS start, arg_max(ready, updated_at) AS ready FROM feed GROUP BY ALL
)
SELECT month, channel, days_before,
       (SELECT count(*) FROM known k WHERE k.month = p.month AND k.days_before = p.days_before AND k.channel = c.channel
          AND ready AND date_trunc('month', start) = p.month) AS on_books,
       (SELECT count(*) FROM final f WHERE f.channel = c.channel AND ready AND date_trunc('month', start) = p.month)
         AS final_bookings
FROM points p, (VALUES ('room'), ('venue')) c(channel)
