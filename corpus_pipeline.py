"""Turns a table of documents into tokenized training text.

``STAGES`` are applied in order; each works on all documents that the one
before has kept, written as Parquet in between. A stage is a function of
``(spark, docs, data_dir)``. All but the last return the columns of ``docs``.

Defined cases, for every stage: texts of any length are read whole; repeated rows
are treated alike, and near-duplicates keep one of them; ties go to the least
``doc_id``; an empty table gives an empty table; further columns are kept as they
are, whatever their names. Null texts and texts without a letter leave with the
first stage.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricebench.llm import bpe, contamination, credentials, language, simhash
from pricebench.llm.tokens import text_groups
from pricebench.session import materialize
from pricebench.sources.tables import read_table


def _whole_rows(docs: DataFrame) -> F.Column:
    """All columns as one struct, so that names of further columns can't clash with theirs."""
    return F.struct(*docs.columns).alias("doc")


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents without text in any language; fills in missing languages."""
    filters = spark.sparkContext.broadcast(language.learn_languages(docs))
    found = docs.select(_whole_rows(docs), language.predict_language(F.col("text"), filters)["lang"].alias("lang"))
    kept = found.where(F.col("lang") != language.UNKNOWN)
    return kept.select(F.col("doc").withField("lang", F.coalesce("doc.lang", "lang")).alias("doc")).select("doc.*")


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates."""
    rows = docs.select("doc_id", "text", _whole_rows(docs))
    return simhash.keep_one_of_each(rows).select("doc.*")


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that hold a passage of a benchmark item."""
    benchmark = read_table(spark, data_dir, "benchmark")
    found = contamination.find_contamination(docs.select(_whole_rows(docs)), benchmark, text="doc.text")
    return found.where(F.size("found.runs") == 0).select("doc.*")


def without_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replaces credentials in the texts by their kind."""
    masked = docs.withColumn("text", credentials.mask_secrets(F.col("text")))
    return masked.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def tokenized(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Adds the ``token_ids`` of every document, and whether they decode to its ``exact``
    text. Columns of these names are replaced."""
    with open(bpe.default_vocabulary(), encoding="utf-8") as file:
        vocabulary = spark.sparkContext.broadcast(file.read())
    lexicon = bpe.publish_lexicon(docs.select("text"), bpe.default_vocabulary())
    docs = docs.drop("token_ids", "exact")
    names = [*docs.columns, "token_ids", "exact"]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = bpe.coder(vocabulary.value, lexicon)
        for batch in batches:
            start = 0
            for texts in text_groups(batch.column("text").to_pylist(), bpe.GROUP):
                ids = coder.encode_lists(texts)
                exact = [decoded == (text or "") for text, decoded in zip(texts, coder.decode_lists(ids), strict=True)]
                added = [ids.cast(pa.list_(pa.int32())), pa.array(exact, pa.bool_())]
                yield pa.RecordBatch.from_arrays([*batch.slice(start, len(texts)).columns, *added], names)
                start += len(texts)

    schema = docs.withColumns({"token_ids": F.lit(None).cast("array<int>"), "exact": F.lit(None).cast("boolean")}).schema
    return docs.mapInArrow(encode, schema)


STAGES = [
    ("language", known_language),
    ("near-duplicates", without_near_duplicates),
    ("benchmarks", without_benchmark_passages),
    ("secrets", without_secrets),
    ("tokens", tokenized),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the stored table ``documents``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), f"corpus-{name}")
    return docs
