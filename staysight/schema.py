"""Declared schemas of the eight source tables.

Every reader applies these names and types, so a job never depends on what a
file happens to infer.  The first column of each table is its key.
"""

from pyspark.sql import types as T

ROOM_TYPE = T.StructType([
    T.StructField("room_type_id", T.LongType()),
    T.StructField("room_type_name", T.StringType()),
])

ROOM = T.StructType([
    T.StructField("room_id", T.LongType()),
    T.StructField("room_type_id", T.LongType()),
    T.StructField("room_status", T.StringType()),
    T.StructField("room_number", T.StringType()),
])

VENUE = T.StructType([
    T.StructField("venue_id", T.LongType()),
    T.StructField("venue_name", T.StringType()),
    T.StructField("venue_status", T.StringType()),
    T.StructField("venue_capacity", T.IntegerType()),
])

GUEST_DETAILS = T.StructType([
    T.StructField("guest_id", T.LongType()),
    T.StructField("guest_first_name", T.StringType()),
    T.StructField("guest_last_name", T.StringType()),
    T.StructField("guest_email", T.StringType()),
    T.StructField("guest_created_at", T.TimestampNTZType()),
])

ROOM_RESERVATION = T.StructType([
    T.StructField("room_reservation_id", T.LongType()),
    T.StructField("room_id", T.LongType()),
    T.StructField("guest_id", T.LongType()),
    T.StructField("room_reservation_booking_date_start", T.TimestampNTZType()),
    T.StructField("room_reservation_booking_date_end", T.TimestampNTZType()),
    T.StructField("room_reservation_status", T.StringType()),
    T.StructField("updated_at", T.TimestampNTZType()),
])

VENUE_RESERVATION = T.StructType([
    T.StructField("venue_reservation_id", T.LongType()),
    T.StructField("venue_id", T.LongType()),
    T.StructField("guest_id", T.LongType()),
    T.StructField("venue_reservation_booking_date_start", T.TimestampNTZType()),
    T.StructField("venue_reservation_booking_date_end", T.TimestampNTZType()),
    T.StructField("venue_reservation_status", T.StringType()),
    T.StructField("updated_at", T.TimestampNTZType()),
])

RECEIPT = T.StructType([
    T.StructField("receipt_id", T.LongType()),
    T.StructField("receipt_date", T.TimestampNTZType()),
    T.StructField("receipt_total_amount", T.DecimalType(18, 2)),
    T.StructField("receipt_payment_method", T.StringType()),
])

REPORT_REQUEST = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("requested_at", T.TimestampNTZType()),
    T.StructField("start_date", T.StringType()),
    T.StructField("end_date", T.StringType()),
    T.StructField("view_mode", T.StringType()),
    T.StructField("export_format", T.StringType()),
])

SCHEMAS = {
    "room_type": ROOM_TYPE,
    "room": ROOM,
    "venue": VENUE,
    "guest_details": GUEST_DETAILS,
    "room_reservation": ROOM_RESERVATION,
    "venue_reservation": VENUE_RESERVATION,
    "receipt": RECEIPT,
    "report_request": REPORT_REQUEST,
}

TABLE_NAMES = tuple(SCHEMAS)
