"""Declared schemas and column lists shared by every module."""

from __future__ import annotations

from pyspark.sql import types as T

# The 16 fields of one observation, in record order.
OBSERVATION_SCHEMA = T.StructType(
    [
        T.StructField("platform", T.StringType()),
        T.StructField("address_label", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("zone_type", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("product_price", T.DoubleType()),
        T.StructField("delivery_fee", T.DoubleType()),
        T.StructField("service_fee", T.DoubleType()),
        T.StructField("estimated_delivery_minutes", T.IntegerType()),
        T.StructField("active_promotions", T.StringType()),
        T.StructField("total_final_price", T.DoubleType()),
        T.StructField("restaurant_name", T.StringType()),
        T.StructField("scrape_timestamp", T.TimestampType()),
        T.StructField("scrape_success", T.BooleanType()),
        T.StructField("error_message", T.StringType()),
    ]
)

OBSERVATION_COLUMNS = [f.name for f in OBSERVATION_SCHEMA.fields]
DOUBLE_COLUMNS = [f.name for f in OBSERVATION_SCHEMA.fields if isinstance(f.dataType, T.DoubleType)]
METRIC_COLUMNS = [
    "product_price",
    "delivery_fee",
    "service_fee",
    "estimated_delivery_minutes",
    "active_promotions",
    "total_final_price",
]

# Observation fields without product_id: the shape of the CSV export.
EXPORT_COLUMNS = [c for c in OBSERVATION_COLUMNS if c != "product_id"]

ZONES = ("wealthy", "middle", "popular")

# Shared output of every insight rule.
INSIGHT_SCHEMA = T.StructType(
    [
        T.StructField("rule_id", T.StringType()),
        T.StructField("outcome", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("priority", T.StringType()),
        T.StructField("focal_value", T.DoubleType()),
        T.StructField("benchmark_value", T.DoubleType()),
        T.StructField("gap", T.DoubleType()),
        T.StructField("subject", T.StringType()),
        T.StructField("other_subject", T.StringType()),
    ]
)
INSIGHT_COLUMNS = [f.name for f in INSIGHT_SCHEMA.fields]

DEFAULT_FOCAL = "Prontito"
