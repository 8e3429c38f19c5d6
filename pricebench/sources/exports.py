"""Writers for observation exports: JSON, CSV and one JSON output per platform.

Each writer overwrites its target folder and keeps every value intact:
nulls are written as nulls, times keep microseconds, and CSV quoting keeps
commas, quotes, newlines and leading spaces. JSON files are compressed with gzip. ``read_*`` counterparts read an
export back with the declared schema (no inference).
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricebench.functions import platform_slug
from pricebench.schema import OBSERVATION_COLUMNS, OBSERVATION_SCHEMA

# Times are written with microseconds and an explicit offset so they read back exactly.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

# One task reads a compressed file, or a CSV with newlines in its values, as a whole: files stay small.
_ROWS_PER_FILE = {"maxRecordsPerFile": "500000"}
_JSON_OPTIONS = {
    **_ROWS_PER_FILE,
    "ignoreNullFields": "false",
    "encoding": "UTF-8",
    "timestampFormat": TIMESTAMP_FORMAT,
    # Every row repeats all names and few different values, so even the fastest level makes files much smaller.
    "compression": "gzip",
    "zlib.compress.level": "BEST_SPEED",
}
_CSV_OPTIONS = {
    **_ROWS_PER_FILE,
    "header": "true",
    "escape": '"',
    "quoteAll": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_FORMAT,
    "encoding": "UTF-8",
}


def write_json(obs: DataFrame, path: str) -> None:
    """Overwrites ``path`` with the observations as UTF-8 JSON Lines, nulls written."""
    obs.select(*OBSERVATION_COLUMNS).write.mode("overwrite").options(**_JSON_OPTIONS).json(path)


def read_json(spark: SparkSession, path: str) -> DataFrame:
    """Observations from a JSON export, with the declared schema."""
    return (
        spark.read.schema(OBSERVATION_SCHEMA)
        .options(timestampFormat=TIMESTAMP_FORMAT, mode="PERMISSIVE")
        .json(path)
    )


def write_csv(obs: DataFrame, path: str) -> None:
    """Overwrites ``path`` with a CSV export: header line, no index, white space kept."""
    obs.select(*OBSERVATION_COLUMNS).write.mode("overwrite").options(**_CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """Observations from a CSV export, with the declared schema; quoted newlines allowed."""
    return (
        spark.read.schema(OBSERVATION_SCHEMA)
        .options(
            header="true",
            escape='"',
            multiLine="true",
            ignoreLeadingWhiteSpace="false",
            ignoreTrailingWhiteSpace="false",
            timestampFormat=TIMESTAMP_FORMAT,
            encoding="UTF-8",
        )
        .csv(path)
    )


def with_slug(obs: DataFrame) -> DataFrame:
    """Adds ``platform_slug``: platform lower-cased, spaces as '_'; null for a null platform."""
    return obs.select(*OBSERVATION_COLUMNS, platform_slug("platform").alias("platform_slug"))


def write_by_platform(obs: DataFrame, path: str) -> None:
    """One JSON output folder per platform slug under ``path`` (failed rows included)."""
    with_slug(obs).write.mode("overwrite").partitionBy("platform_slug").options(**_JSON_OPTIONS).json(path)


def read_by_platform(spark: SparkSession, path: str) -> DataFrame:
    """Rows of a per-platform output with their ``platform_slug`` (null for the null slug)."""
    schema = T.StructType([*OBSERVATION_SCHEMA.fields, T.StructField("platform_slug", T.StringType())])
    return spark.read.schema(schema).options(timestampFormat=TIMESTAMP_FORMAT).json(path)


def records_per_platform(spark: SparkSession, path: str) -> DataFrame:
    """(platform_slug, records) counted from a per-platform output as written."""
    return read_by_platform(spark, path).groupBy("platform_slug").agg(F.count(F.lit(1)).alias("records"))


# Reference SQL (DuckDB): what reading each export back must give.
_OBS_COLS_SQL = ", ".join(OBSERVATION_COLUMNS)
WRITE_JSON_EXPORT_SQL = f"SELECT {_OBS_COLS_SQL} FROM observations"
# CSV cannot tell an empty text from a missing one, so an empty promotion reads back as null.
WRITE_CSV_EXPORT_SQL = "SELECT " + ", ".join(
    "nullif(active_promotions, '') AS active_promotions" if c == "active_promotions" else c
    for c in OBSERVATION_COLUMNS
) + " FROM observations"
WRITE_BY_PLATFORM_SQL = """
SELECT replace(lower(platform), ' ', '_') AS platform_slug, count(*) AS records
FROM observations GROUP BY 1"""
SAVE_COMBINED_RESULTS_SQL = (
    f"SELECT {_OBS_COLS_SQL}, replace(lower(platform), ' ', '_') AS platform_slug FROM observations"
)


def read_json_first(spark: SparkSession, *paths: str, multi_line: bool = False) -> DataFrame:
    """Observations from the first of ``paths`` that exists (JSON Lines, or a JSON
    array per file with ``multi_line``); an empty table with the schema if none does."""
    for path in paths:
        try:
            return (
                spark.read.schema(OBSERVATION_SCHEMA)
                .options(timestampFormat=TIMESTAMP_FORMAT, multiLine=str(multi_line).lower())
                .json(path)
            )
        except AnalysisException:
            continue
    return spark.createDataFrame([], OBSERVATION_SCHEMA)


def read_export_csv(spark: SparkSession, path: str) -> DataFrame:
    """A CSV export read as text and typed by column name: empty is null,
    'True'/'False' in any case, ETAs like '13.0', naive times as UTC, a missing
    product_id column as null. Zone case is kept (see ``conform``)."""
    from pricebench.sources.records import parse_int_truncated, parse_iso_timestamp, parse_number

    raw = spark.read.options(header="true", escape='"', multiLine="true", encoding="UTF-8").csv(path)
    cols = []
    for field in OBSERVATION_SCHEMA.fields:
        if field.name not in raw.columns:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
            continue
        v = F.nullif(F.col(field.name), F.lit(""))
        if isinstance(field.dataType, T.DoubleType):
            out = parse_number(v)
        elif isinstance(field.dataType, T.IntegerType):
            out = parse_int_truncated(v)
        elif isinstance(field.dataType, T.BooleanType):
            lv = F.lower(v)
            out = F.when(lv == "true", F.lit(True)).when(lv == "false", F.lit(False))
        elif isinstance(field.dataType, T.TimestampType):
            out = parse_iso_timestamp(v)
        else:
            out = v
        cols.append(out.cast(field.dataType).alias(field.name))
    return raw.select(*cols)
