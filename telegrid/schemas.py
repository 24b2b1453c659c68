"""Fixed schemas of the inputs and the typed value used throughout."""

from pyspark.sql import types as T

# A message record as a log consumer returns it.
MESSAGE_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

# One received line of the text feed.
TEXT_LINE_SCHEMA = T.StructType([
    T.StructField("value", T.StringType()),
    T.StructField("timestamp", T.TimestampType()),
])

# A point as held by the time-series store: parallel lists per field.
STORED_POINT_SCHEMA = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("device_id", T.StringType()),
    T.StructField("direction", T.StringType()),
    T.StructField("equipment_id", T.StringType()),
    T.StructField("gateway_id", T.StringType()),
    T.StructField("tenant_id", T.StringType()),
    T.StructField("fields", T.ArrayType(T.StringType())),
    T.StructField("kind", T.ArrayType(T.StringType())),
    T.StructField("l", T.ArrayType(T.LongType())),
    T.StructField("d", T.ArrayType(T.DoubleType())),
    T.StructField("b", T.ArrayType(T.BooleanType())),
    T.StructField("s", T.ArrayType(T.StringType())),
    T.StructField("time_ms", T.LongType()),
])

# The five tags that identify a series, in line-protocol order.
TAG_COLUMNS = ["device_id", "direction", "equipment_id", "gateway_id", "tenant_id"]

# Typed reading value: one of kind long/double/boolean/string/json/null, and
# the matching value column; the others are null.
VALUE_COLUMNS = ["value_kind", "value_long", "value_double", "value_bool", "value_string"]

# Columns of one decoded reading (one property of one message).
READING_COLUMNS = [
    "partition", "offset", "pos", "arrival_ms", "tenant_id", "template_id", "device_id",
    "msg_id", "gateway_id", "equipment_id", "direction", "prop_id", "time_ms",
] + VALUE_COLUMNS

# Columns of an aligned point row in long form (one row per property).
ALIGNED_COLUMNS = [
    "device_id", "time_ms", "prop_id", *VALUE_COLUMNS, "name", "tenant_id", "gateway_id",
    "equipment_id", "direction", "storage_time", "is_filled",
]

# Long form of a stored point: one row per point and field.
POINT_FIELD_COLUMNS = ["name", *TAG_COLUMNS, "time_ms", "field", "kind", "l", "d", "b", "s"]
