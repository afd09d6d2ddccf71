-- Rooms and venues whose status is exactly 'ready'.
SELECT (SELECT count(*) FROM room WHERE room_status = 'ready') AS ready_rooms,
       (SELECT count(*) FROM venue WHERE venue_status = 'ready') AS ready_venues
