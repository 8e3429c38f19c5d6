"""Helpers shared by the text operators: Arrow-batched functions and samples of documents."""

from __future__ import annotations

from collections.abc import Callable, Iterable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StructType


def texts_function(schema: str, apply_all: Callable[[list[str | None]], Iterable[tuple]]):
    """A column function that turns a text column into a struct of ``schema``, many texts at a time.

    The function is declared nondeterministic only to keep the optimizer from
    copying it into filters above it, which would run it twice for each row.
    """
    names = StructType.fromDDL(schema).names

    def apply(texts: pd.Series) -> pd.DataFrame:
        rows = apply_all([text if isinstance(text, str) else None for text in texts])
        return pd.DataFrame(list(rows), columns=names)

    apply.__annotations__ = {"texts": pd.Series, "return": pd.DataFrame}
    return pandas_udf(apply, schema).asNondeterministic()


def text_function(schema: str, make: Callable[[], Callable[[str | None], tuple]]):
    """The same for a function of one text. ``make`` builds it once for each
    batch, so tables it unpacks from a broadcast are not rebuilt for every row."""
    return texts_function(schema, lambda texts: map(make(), texts))


def sample_documents(documents: DataFrame, size: int, labels: DataFrame | None = None) -> DataFrame:
    """``text`` of at most ``size`` documents with different texts, chosen by a hash of the text.

    With ``labels`` (``doc_id`` and more columns) only labelled documents are
    chosen, and those columns are added. Hashes and ids settle the choice, so no
    text is shuffled but those chosen. ``_place`` is a fixed order of the sample.
    """
    texts = documents.where("text is not null").select("doc_id", "text", F.xxhash64("text").alias("_place"))
    places = texts.select("doc_id", "_place")
    if labels is not None:
        places = places.join(labels, "doc_id")
    kinds = [c for c in places.columns if c != "doc_id"]
    chosen = places.groupBy(*kinds).agg(F.min("doc_id").alias("doc_id")).orderBy(*kinds).limit(size)
    return texts.join(F.broadcast(chosen), ["doc_id", "_place"]).dropDuplicates(kinds).drop("doc_id")
