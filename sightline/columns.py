"""Column names and schemas of the detection domain tables."""

from dataclasses import dataclass

from pyspark.sql import types as T

LOCATION_ID = "geographical_location_oid"
LOCATION_NAME = "geographical_location"
CAMERA_ID = "video_camera_oid"
DETECTION_ID = "detection_oid"
ITEM = "item_name"
DETECTED_AT = "timestamp_detected"
FLAG = "valid_flag"
NOT_FOUND = "not found"

LOCATION_COLUMNS = [LOCATION_ID, LOCATION_NAME]
DETECTION_COLUMNS = [LOCATION_ID, CAMERA_ID, DETECTION_ID, ITEM, DETECTED_AT]
ODS_COLUMNS = DETECTION_COLUMNS + [LOCATION_NAME]


@dataclass(frozen=True)
class StoreColumns:
    """The columns of a fact table and its master that a clean store is made from."""

    key: tuple[str, ...] = (DETECTION_ID,)        # names one fact
    order_by: tuple[str, ...] = (DETECTED_AT,)    # puts the rows of a key in order
    lookup: str = LOCATION_ID                     # the fact's reference to the master
    master_key: str = LOCATION_ID
    labels: tuple[str, ...] = (LOCATION_NAME,)    # what the master adds to a fact
    keep: str = "first"                           # which row of a key is the valid one, or "last"


DETECTION_STORE = StoreColumns()

DETECTION_SCHEMA = T.StructType([
    T.StructField(LOCATION_ID, T.LongType()),
    T.StructField(CAMERA_ID, T.LongType()),
    T.StructField(DETECTION_ID, T.LongType()),
    T.StructField(ITEM, T.StringType()),
    T.StructField(DETECTED_AT, T.TimestampNTZType()),
])

ODS_SCHEMA = T.StructType([*DETECTION_SCHEMA, T.StructField(LOCATION_NAME, T.StringType())])

LOCATION_SCHEMA = T.StructType([
    T.StructField(LOCATION_ID, T.LongType()),
    T.StructField(LOCATION_NAME, T.StringType()),
])

CAMERA_SCHEMA = T.StructType([
    T.StructField(CAMERA_ID, T.LongType()),
    T.StructField(LOCATION_ID, T.LongType()),
    T.StructField("camera_label", T.StringType()),
    T.StructField("camera_model", T.StringType()),
    T.StructField("installed_at", T.TimestampNTZType()),
    T.StructField("status", T.StringType()),
])

CHANGE_SCHEMA = T.StructType([
    T.StructField("change_id", T.LongType()),
    T.StructField(LOCATION_ID, T.LongType()),
    T.StructField("change_type", T.StringType()),
    T.StructField(LOCATION_NAME, T.StringType()),
    T.StructField("merged_into_oid", T.LongType()),
    T.StructField("changed_at", T.TimestampNTZType()),
])

# The raw feed is text in every field except the delivery identity.
LANDING_SCHEMA = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField(LOCATION_ID, T.StringType()),
    T.StructField(CAMERA_ID, T.StringType()),
    T.StructField(DETECTION_ID, T.StringType()),
    T.StructField(ITEM, T.StringType()),
    T.StructField(DETECTED_AT, T.StringType()),
    T.StructField("confidence", T.StringType()),
    T.StructField("verified", T.StringType()),
])

TABLE_SCHEMAS = {
    "camera_detections": DETECTION_SCHEMA,
    "geo_locations": LOCATION_SCHEMA,
    "cameras": CAMERA_SCHEMA,
    "location_changes": CHANGE_SCHEMA,
    "detection_landing": LANDING_SCHEMA,
}
