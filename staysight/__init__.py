"""Hotel and venue booking analytics on Spark.

The package turns the booking system's tables (rooms, venues, guests,
reservation change feeds, receipts and the log of dashboard requests) into
the numbers of a management dashboard: bookings, revenue, available spaces
and distinct guests with their change against the preceding period, gap-free
occupancy and revenue series, room type performance, the visitor split and
the report tables built from them.

Everything is a lazy DataFrame transformation; only the functions in
``staysight.sources.writers`` and ``staysight.streaming`` write data.
"""

__version__ = "0.1.0"
