"""Landed records: JSON payloads of two shapes, typed with a declared schema.

``raw_records`` holds one JSON object per row as it landed from files. The
collector shape carries typed values and ``product_id``; the export shape
(from the CSV export) has no ``product_id``, every value is text, booleans are
``True``/``False``, ETAs look like ``13.0`` and nulls are empty strings.

Payloads are parsed once with ``from_json`` against a declared all-text
schema (nothing is inferred), and every field is then typed with built-in
expressions, so parsing stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricebench.functions import normalize_zone
from pricebench.schema import EXPORT_COLUMNS, OBSERVATION_COLUMNS, OBSERVATION_SCHEMA
from pricebench.session import materialize

# Every observation field as text: the declared schema of a payload.
PAYLOAD_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in OBSERVATION_COLUMNS])

# A plain decimal number (no NaN, no Infinity, no hex), optionally signed or with an exponent.
NUMBER_PATTERN = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
INTEGER_PATTERN = r"^\s*[+-]?[0-9]+\s*$"
# A trailing UTC offset or zone designator on an ISO-8601 time.
OFFSET_PATTERN = r"(?i)(z|[+-][0-9]{2}(:?[0-9]{2})?)$"

_TYPES = {f.name: f.dataType for f in OBSERVATION_SCHEMA.fields}

# The types of the collector's records: text in a numeric field doesn't fit, nor does a number in a text
# field, so text fields keep their JSON type until it is checked. Times are parsed from text.
_AS_TEXT = (T.StringType, T.TimestampType)
STRICT_SCHEMA = T.StructType(
    [T.StructField(n, T.VariantType() if isinstance(t, _AS_TEXT) else t) for n, t in _TYPES.items()]
)


def parse_number(text: Column) -> Column:
    """A decimal number from text; null for anything else (NaN, Infinity, words)."""
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))


def parse_int_strict(text: Column) -> Column:
    """An integer from text written as an integer; '13.0' gives null."""
    return F.when(text.rlike(INTEGER_PATTERN), F.trim(text).try_cast("int"))


def parse_int_truncated(text: Column) -> Column:
    """An integer from any decimal number text, truncated ('13.0' and '13.7' give 13)."""
    return parse_number(text).try_cast("int")


def parse_iso_timestamp(text: Column) -> Column:
    """An ISO-8601 time; without an offset it is read as UTC. Null if unparseable."""
    t = F.trim(text)
    with_zone = F.when(t.rlike(OFFSET_PATTERN), t).otherwise(F.concat(t, F.lit("Z")))
    return with_zone.try_cast("timestamp")


def parse_payload(raw: DataFrame) -> DataFrame:
    """Adds ``_keys`` (payload keys, null unless a JSON object) and ``_p`` (all fields as text)."""
    return raw.withColumn("_keys", F.json_object_keys("payload")).withColumn(
        "_p", F.from_json("payload", PAYLOAD_SCHEMA)
    )


def _has_key(name: str) -> Column:
    return F.coalesce(F.array_contains(F.col("_keys"), F.lit(name)), F.lit(False))


def _is_object() -> Column:
    return F.col("_keys").isNotNull()


def read_json_records(raw: DataFrame) -> DataFrame:
    """Collector-shape records (objects with a ``product_id`` key), typed strictly:
    a value that does not fit its declared type is null; nothing else changes."""
    typed = F.from_json("payload", STRICT_SCHEMA, {"allowNonNumericNumbers": "false"})
    keys = F.json_object_keys("payload")
    parsed = raw.where(F.array_contains(keys, "product_id")).select("record_id", typed.alias("_p"))
    text = lambda value: F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))

    def fitting(name: str) -> Column:
        value = F.col(f"_p.{name}")
        if isinstance(_TYPES[name], T.TimestampType):
            return parse_iso_timestamp(text(value))
        return text(value) if isinstance(_TYPES[name], T.StringType) else value

    values = [fitting(c) for c in OBSERVATION_COLUMNS]
    return parsed.select("record_id", *[v.alias(c) for v, c in zip(values, OBSERVATION_COLUMNS, strict=True)])


def read_csv_export(raw: DataFrame) -> DataFrame:
    """Export-shape records (objects without ``product_id``): all text, empty is null,
    'True'/'False' in any case, ETAs truncated to whole minutes, naive times as UTC."""
    parsed = parse_payload(raw).where(_is_object() & ~_has_key("product_id"))
    cols = [F.col("record_id")]
    for name in EXPORT_COLUMNS:
        v = F.nullif(F.col(f"_p.{name}"), F.lit(""))
        dtype = _TYPES[name]
        if isinstance(dtype, T.DoubleType):
            out = parse_number(v)
        elif isinstance(dtype, T.IntegerType):
            out = parse_int_truncated(v)
        elif isinstance(dtype, T.BooleanType):
            lv = F.lower(v)
            out = F.when(lv == "true", F.lit(True)).when(lv == "false", F.lit(False))
        elif isinstance(dtype, T.TimestampType):
            out = parse_iso_timestamp(v)
        else:
            out = v
        cols.append(out.cast(dtype).alias(name))
    return parsed.select(*cols)


REQUIRED_FIELDS = ("platform", "address_label", "product_name")


def _rejection_reason() -> Column:
    reason = F.when(~_is_object(), F.lit("not_a_json_object"))
    for name in REQUIRED_FIELDS:
        empty = F.coalesce(F.col(f"_p.{name}"), F.lit("")) == F.lit("")
        reason = reason.when(empty, F.lit(f"missing_{name}"))
    return reason


def _conformed_fields() -> list[Column]:
    export_shape = ~_has_key("product_id")
    cols = []
    for name in OBSERVATION_COLUMNS:
        raw = F.col(f"_p.{name}")
        v = F.when(export_shape, F.nullif(raw, F.lit(""))).otherwise(raw)
        dtype = _TYPES[name]
        if name == "zone_type":
            out = normalize_zone(v)
        elif isinstance(dtype, T.DoubleType):
            out = parse_number(v)
        elif isinstance(dtype, T.IntegerType):
            out = parse_int_truncated(v)
        elif isinstance(dtype, T.BooleanType):
            out = F.coalesce(F.lower(F.trim(v)) == F.lit("true"), F.lit(False))
        elif isinstance(dtype, T.TimestampType):
            out = F.coalesce(parse_iso_timestamp(v), F.col("loaded_at"))
        else:
            out = v
        cols.append(out.cast(dtype).alias(name))
    return cols


def conform_landed(raw: DataFrame) -> DataFrame:
    """Every landed record with its conformed fields and ``reject_reason`` (null if accepted)."""
    parsed = parse_payload(raw)
    return parsed.select(
        "record_id", "source_file", "payload", "loaded_at", _rejection_reason().alias("reject_reason"), *_conformed_fields()
    )


def ingest_raw_records(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Accepted observations (each payload once, lowest record_id kept, with its
    ``payload_hash``) and the quarantine (record_id, source_file, loaded_at, reason, payload).

    Every payload is parsed once, into a table in the work folder that both
    results read. The lowest record_id per payload is found from hashes and ids
    alone; only then are those records picked.
    """
    rejected = F.col("reject_reason").isNotNull()
    hashed = conform_landed(raw).withColumn("payload_hash", F.sha2("payload", 256))
    landed = materialize(hashed.withColumn("payload", F.when(rejected, F.col("payload"))), "landed_records")
    accepted = landed.where(~rejected).select("payload_hash", "record_id", *OBSERVATION_COLUMNS)
    first = accepted.groupBy("payload_hash").agg(F.min("record_id").alias("record_id"))
    kept = ["payload_hash", "record_id"]
    observations = accepted.join(first, kept, "left_semi").dropDuplicates(kept)
    quarantine = landed.where(rejected).select(
        "record_id", "source_file", "loaded_at", F.col("reject_reason").alias("reason"), "payload"
    )
    return observations, quarantine


# Reference SQL (DuckDB) for the record readers.
_SQL_NUM = (
    "CASE WHEN regexp_full_match({v}, '\\s*[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?\\s*') "
    "THEN TRY_CAST(trim({v}) AS DOUBLE) END"
)
_SQL_INT_STRICT = "CASE WHEN regexp_full_match({v}, '\\s*[+-]?[0-9]+\\s*') THEN TRY_CAST(trim({v}) AS INTEGER) END"
_SQL_INT_TRUNC = "TRY_CAST(trunc(" + _SQL_NUM + ") AS INTEGER)"
_SQL_TS = (
    "TRY_CAST(CASE WHEN regexp_matches(trim({v}), '(?i)(z|[+-][0-9]{{2}}(:?[0-9]{{2}})?)$') THEN trim({v}) "
    "ELSE trim({v}) || 'Z' END AS TIMESTAMPTZ)"
)
_SQL_IS_OBJECT = "(json_valid(payload) AND json_type(payload) = 'OBJECT')"
_SQL_HAS_ID = "list_contains(json_keys(payload), 'product_id')"


def _sql_field(name: str) -> str:
    return f"json_extract_string(payload, '$.\"{name}\"')"


def _sql_typed(name: str, v: str, ints: str, booleans: str) -> str:
    dtype = _TYPES[name]
    if isinstance(dtype, T.DoubleType):
        return _SQL_NUM.format(v=v)
    if isinstance(dtype, T.IntegerType):
        return (ints).format(v=v)
    if isinstance(dtype, T.BooleanType):
        return booleans.format(v=v)
    if isinstance(dtype, T.TimestampType):
        return _SQL_TS.format(v=v)
    return v


READ_CSV_EXPORT_SQL = (
    "SELECT record_id, "
    + ", ".join(
        _sql_typed(
            c,
            f"nullif({_sql_field(c)}, '')",
            _SQL_INT_TRUNC,
            "CASE lower({v}) WHEN 'true' THEN true WHEN 'false' THEN false END",
        )
        + f" AS {c}"
        for c in EXPORT_COLUMNS
    )
    + f" FROM raw_records WHERE {_SQL_IS_OBJECT} AND NOT {_SQL_HAS_ID}"
)

READ_JSON_RECORDS_SQL = (
    "SELECT record_id, "
    + ", ".join(
        _sql_typed(
            c, _sql_field(c), _SQL_INT_STRICT, "CASE {v} WHEN 'true' THEN true WHEN 'false' THEN false END"
        )
        + f" AS {c}"
        for c in OBSERVATION_COLUMNS
    )
    + f" FROM raw_records WHERE {_SQL_IS_OBJECT} AND {_SQL_HAS_ID}"
)


def _sql_conformed(c: str) -> str:
    v = f"CASE WHEN {_SQL_HAS_ID} THEN {_sql_field(c)} ELSE nullif({_sql_field(c)}, '') END"
    if c == "zone_type":
        return f"lower(regexp_replace({v}, '^\\s+|\\s+$', '', 'g')) AS {c}"
    if isinstance(_TYPES[c], T.BooleanType):
        return f"coalesce(lower(trim({v})) = 'true', false) AS {c}"
    if isinstance(_TYPES[c], T.TimestampType):
        return f"coalesce({_SQL_TS.format(v=v)}, loaded_at) AS {c}"
    return _sql_typed(c, v, _SQL_INT_TRUNC, "") + f" AS {c}"


INGEST_RAW_RECORDS_SQL = f"""
WITH accepted AS (
  SELECT * FROM raw_records
  WHERE {_SQL_IS_OBJECT}
    AND coalesce({_sql_field('platform')}, '') <> ''
    AND coalesce({_sql_field('address_label')}, '') <> ''
    AND coalesce({_sql_field('product_name')}, '') <> ''
  QUALIFY row_number() OVER (PARTITION BY payload ORDER BY record_id) = 1)
SELECT record_id, {', '.join(_sql_conformed(c) for c in OBSERVATION_COLUMNS)}
FROM accepted
"""
