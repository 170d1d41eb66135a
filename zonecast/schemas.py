"""Fixed schemas of the pickup data model. Nothing is inferred from data."""

from pyspark.sql import types as T

# Typed pickups: time, position and the affiliated base company's code.
PICKUP = T.StructType(
    [
        T.StructField("dt", T.TimestampType(), True),
        T.StructField("lat", T.DoubleType(), True),
        T.StructField("lon", T.DoubleType(), True),
        T.StructField("base", T.StringType(), True),
    ]
)

PICKUP_DDL = "dt TIMESTAMP, lat DOUBLE, lon DOUBLE, base STRING"

# Lines of CSV export files, one row per line.
LINE = T.StructType(
    [
        T.StructField("file", T.StringType(), True),
        T.StructField("line_no", T.LongType(), True),
        T.StructField("value", T.StringType(), True),
    ]
)

# Messages of a topic as landed: identity, broker time and the payload text.
MESSAGE = T.StructType(
    [
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("value", T.StringType(), True),
    ]
)

# Payload of the enriched topic: zone id, pickup fields and the zone centre.
ENRICHED = T.StructType(
    [
        T.StructField("cid", T.IntegerType(), True),
        T.StructField("dt", T.StringType(), True),
        T.StructField("lat", T.DoubleType(), True),
        T.StructField("lon", T.DoubleType(), True),
        T.StructField("base", T.StringType(), True),
        T.StructField("clat", T.DoubleType(), True),
        T.StructField("clon", T.DoubleType(), True),
    ]
)

ENRICHED_DDL = "cid INT, dt STRING, lat DOUBLE, lon DOUBLE, base STRING, clat DOUBLE, clon DOUBLE"

# Centres of a zone model; cid is the centre's position in the model.
CENTRE = T.StructType(
    [
        T.StructField("cid", T.IntegerType(), False),
        T.StructField("clat", T.DoubleType(), False),
        T.StructField("clon", T.DoubleType(), False),
    ]
)

# Movie ratings of the small records example.
RATING = T.StructType(
    [
        T.StructField("name", T.StringType(), True),
        T.StructField("rating", T.DoubleType(), True),
        T.StructField("timestamp", T.StringType(), True),
    ]
)
