"""Declared schemas and column lists of the fine tables."""

from pyspark.sql import types as T

# The 36 columns of the raw fine table, in export order.
TICKET_COLUMNS = [
    "ticket_number", "issue_date", "violation_location", "license_plate_number",
    "license_plate_state", "license_plate_type", "zipcode", "violation_code",
    "violation_description", "unit", "unit_description", "vehicle_make",
    "fine_level1_amount", "fine_level2_amount", "current_amount_due", "total_payments",
    "ticket_queue", "ticket_queue_date", "notice_level", "notice_number",
    "hearing_disposition", "officer", "normalized_address", "year", "month", "hour",
    "ward", "tract_id", "blockgroup_geoid", "community_area_number",
    "community_area_name", "geocode_accuracy", "geocode_accuracy_type",
    "geocoded_address", "geocoded_lng", "geocoded_lat",
]

MONEY = T.DecimalType(12, 2)
TIMESTAMP_COLUMNS = ["issue_date", "ticket_queue_date"]
MONEY_COLUMNS = ["fine_level1_amount", "fine_level2_amount", "current_amount_due", "total_payments"]
INTEGER_COLUMNS = ["year", "month", "hour"]
DOUBLE_COLUMNS = ["geocode_accuracy", "geocoded_lng", "geocoded_lat"]
COORDINATE_COLUMNS = ["geocoded_lng", "geocoded_lat"]


def _ticket_type(name: str) -> T.DataType:
    if name in TIMESTAMP_COLUMNS:
        return T.TimestampNTZType()
    if name in MONEY_COLUMNS:
        return MONEY
    if name in INTEGER_COLUMNS:
        return T.IntegerType()
    if name in DOUBLE_COLUMNS:
        return T.DoubleType()
    return T.StringType()


TICKETS_SCHEMA = T.StructType([T.StructField(c, _ticket_type(c), True) for c in TICKET_COLUMNS])

# The 13 analysis columns of the modelling sample, in table order.
SAMPLE_COLUMNS = [
    "target", "ticket_queue", "violation_description", "zipcode", "license_plate_state",
    "vehicle_make", "fine_level1_amount", "fine_level2_amount", "notice_level",
    "year", "month", "hour", "community_area_name",
]

# The dashboard's typed copy of the sample: zip and fines are read as integers.
EXTRACT_SCHEMA = T.StructType([
    T.StructField("target", T.StringType()),
    T.StructField("ticket_queue", T.StringType()),
    T.StructField("violation_description", T.StringType()),
    T.StructField("zipcode", T.LongType()),
    T.StructField("license_plate_state", T.StringType()),
    T.StructField("vehicle_make", T.StringType()),
    T.StructField("fine_level1_amount", T.LongType()),
    T.StructField("fine_level2_amount", T.LongType()),
    T.StructField("notice_level", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("hour", T.IntegerType()),
    T.StructField("community_area_name", T.StringType()),
])

# Raw export text, one row per line of each export file.
EXPORT_LINES_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType(), False),
    T.StructField("line_number", T.LongType(), False),
    T.StructField("line", T.StringType(), False),
])

# Saved dashboard filter states.
SHEET_FILTERS_SCHEMA = T.StructType([
    T.StructField("member_id", T.LongType()),
    T.StructField("filter_name", T.StringType()),
    T.StructField("field", T.StringType()),
    T.StructField("member", T.StringType()),
    T.StructField("position", T.IntegerType()),
])

# Outcome classes and their numeric labels (alphabetical order of the names).
CLASS_LABELS = {"Dismissed": 0, "Paid": 1, "Unpaid": 2}
CLASSES = ["Dismissed", "Paid", "Unpaid"]

# Model features in the order of the sample table, label columns removed.
CATEGORICAL_FEATURES = [
    "violation_description", "zipcode", "license_plate_state", "vehicle_make",
    "notice_level", "community_area_name",
]
FEATURE_COLUMNS = [
    "violation_description", "zipcode", "license_plate_state", "vehicle_make",
    "fine_level1_amount", "fine_level2_amount", "notice_level", "year", "month",
    "hour", "community_area_name",
]
