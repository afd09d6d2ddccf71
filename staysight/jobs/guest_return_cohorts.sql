-- Registered guests by the month of their first booking, and how many book in each later month.
WITH rr AS (
  SELECT * FROM room_reservation
  QUALIFY row_number() OVER (PARTITION BY room_reservation_id ORDER BY updated_at DESC) = 1
), vr AS (
  SELECT * FROM venue_reservation
  QUALIFY row_number() OVER (PARTITION BY venue_reservation_id ORDER BY updated_at DESC) = 1
), b AS (
  SELECT guest_id, date_trunc('month', room_reservation_booking_date_start) AS m
  FROM rr JOIN room USING (room_id) WHERE room_status = 'ready'
  UNION
  SELECT guest_id, date_trunc('month', venue_reservation_booking_date_start)
  FROM vr JOIN venue USING (venue_id) WHERE venue_status = 'ready'
), g AS (
  SELECT guest_id, min(m) AS cohort FROM b WHERE guest_id IN (SELECT guest_id FROM guest_details) GROUP BY 1
), sizes AS (SELECT cohort, count(*) AS cohort_guests FROM g GROUP BY 1)
SELECT CAST(cohort AS DATE), date_diff('month', cohort, m) AS months_after, cohort_guests, count(*) AS guests,
       count(*) / cohort_guests AS share
FROM g JOIN b USING (guest_id) JOIN sizes USING (cohort)
GROUP BY cohort, m, cohort_guests
