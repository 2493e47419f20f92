"""Column names, declared schemas and fixed constants of the bid-log data model."""

from __future__ import annotations

from pyspark.sql import types as T

# The eight per-step features, in the order every sequence stores them.
FEATURES = [
    "time",
    "time_diff",
    "device",
    "country",
    "auction",
    "merchandise",
    "same_auction_flag",
    "same_device_flag",
]

# Text columns replaced by integer codes before packing.
CATEGORICAL = ["device", "country", "auction", "merchandise"]

# What a missing category becomes before encoding: country is imputed as
# 'unknown'; the other columns stringify a missing value as 'nan'.
MISSING_COUNTRY = "unknown"
MISSING_CATEGORY = "nan"

DEFAULT_MAX_LEN = 500

# Decision thresholds of the two model families (strictly greater means bot).
CLASSIFIER_THRESHOLD = 0.4
ANOMALY_THRESHOLD = 0.7

# Standard key and ordering of the bid log.
KEY = "bidder_id"
ORDER = ("time", "bid_id")

BIDS_SCHEMA = T.StructType(
    [
        T.StructField("bid_id", T.LongType()),
        T.StructField("bidder_id", T.StringType()),
        T.StructField("auction", T.StringType()),
        T.StructField("merchandise", T.StringType()),
        T.StructField("device", T.StringType()),
        T.StructField("time", T.LongType()),
        T.StructField("country", T.StringType()),
        T.StructField("ip", T.StringType()),
        T.StructField("url", T.StringType()),
    ]
)

TRAIN_ROSTER_SCHEMA = T.StructType(
    [
        T.StructField("bidder_id", T.StringType()),
        T.StructField("payment_account", T.StringType()),
        T.StructField("address", T.StringType()),
        T.StructField("outcome", T.DoubleType()),
    ]
)

TEST_ROSTER_SCHEMA = T.StructType(
    [
        T.StructField("bidder_id", T.StringType()),
        T.StructField("payment_account", T.StringType()),
        T.StructField("address", T.StringType()),
    ]
)

SEQUENCE_SCHEMA = T.StructType(
    [
        T.StructField("bidder_id", T.StringType()),
        T.StructField("seq_len", T.IntegerType()),
        T.StructField("seq", T.ArrayType(T.ArrayType(T.DoubleType()))),
        T.StructField("label", T.DoubleType()),
    ]
)
