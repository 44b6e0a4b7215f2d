"""Column names and schemas shared by every job."""

from pyspark.sql import types as T

# The five weather measures, in the order the readings export uses.
WEATHER = [
    "Temperature",
    "Humidity",
    "WindSpeed",
    "GeneralDiffuseFlows",
    "DiffuseFlows",
]
# The three distribution-zone loads.
ZONES = [
    "PowerConsumption_Zone1",
    "PowerConsumption_Zone2",
    "PowerConsumption_Zone3",
]
MEASURES = WEATHER + ZONES
ZONES_AVG = "PowerConsumption_Zones_AVG"
HUMIDITY_CLASS = "Humidity_Classification"
WIND_CLASS = "WindSpeed_Classification"

# Time text of the exports and messages: unpadded month, day and hour.
DATETIME_PATTERN = "M/d/yyyy H:mm"

# Measurement names of the point store.
RAW_MEASUREMENT = "powerConsumptionData"
PROCESSED_MEASUREMENT = "processedPowerConsumptionData"
# Fields written for a processed point (the wind class stays on the topic only).
PROCESSED_FIELDS = MEASURES + [ZONES_AVG, HUMIDITY_CLASS]

METER_READINGS_SCHEMA = T.StructType(
    [
        T.StructField("meter_id", T.LongType()),
        T.StructField("site", T.StringType()),
        T.StructField("Datetime", T.StringType()),
    ]
    + [T.StructField(c, T.DoubleType()) for c in MEASURES]
)

TYPED_READINGS_COLUMNS = ["meter_id", "site", "ts"] + MEASURES

# Envelope of a message on a topic, as a Kafka source delivers it.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# Text fields of a raw reading message; every value travels as a string.
MESSAGE_FIELDS = ["Datetime"] + MEASURES + ["Meter", "Site"]
MESSAGE_VALUE_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in MESSAGE_FIELDS])

POINTS_SCHEMA = T.StructType(
    [
        T.StructField("measurement", T.StringType()),
        T.StructField("field", T.StringType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("site", T.StringType()),
        T.StructField("meter_id", T.LongType()),
        T.StructField("seq", T.LongType()),
        T.StructField("date", T.DateType()),
    ]
)
POINT_KEY = ["measurement", "meter_id", "field", "ts"]
SERIES = ["measurement", "site", "meter_id", "field"]
