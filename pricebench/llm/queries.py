"""The text operators applied to whole stored tables.

Every function takes ``(spark, data_dir)``, where ``data_dir`` holds the tables
as ``<name>.parquet``, and returns one row for each document or page.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricebench.llm import bpe as BP
from pricebench.llm import contamination as CO
from pricebench.llm import credentials as SE
from pricebench.llm import jaccard_join as JJ
from pricebench.llm import language as LG
from pricebench.llm import line_quality as LQ
from pricebench.llm import main_text as MT
from pricebench.llm import quality_rules as QR
from pricebench.llm import ranked_search as RS
from pricebench.llm import repeats as RE
from pricebench.llm import simhash as SH
from pricebench.llm import token_files as TF
from pricebench.llm import whitening as WH
from pricebench.llm.batches import texts_function
from pricebench.llm.tokens import text_groups
from pricebench.session import materialize, new_work_dir
from pricebench.sources.tables import read_table


def _remainder(divisor: int):
    """A stable split of documents by the checksum of their id."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(divisor))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document. A third of the documents is
    held out of learning, so their predictions measure accuracy."""
    docs = read_table(spark, data_dir, "documents")
    filters = spark.sparkContext.broadcast(LG.learn_languages(docs.where(_remainder(3) != 1)))
    return docs.select(
        "doc_id",
        F.coalesce(_remainder(3) == 1, F.lit(False)).alias("held_out"),
        LG.predict_language(F.col("text"), filters).alias("found"),
    ).select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document: counts of the base kinds, their digest and all spans."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", SE.secret_spans(F.col("text")).alias("found"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("found", lambda s: s["kind"].isin(*SE.BASE_KINDS))
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")
    return docs.select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in SE.BASE_KINDS],
        F.sha2(listed(base), 256).alias("base_sha256"),
        listed(F.col("found")).alias("spans"),
    )


def document_quality_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures of every document, a hard check of length and repetition, and the verdict of the weighted rules."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", QR.measures(F.col("text")).alias("m"))
    cast = materialize(docs.select("doc_id", "m", QR.votes(F.col("m")).alias("votes")), "quality-votes")
    good = QR.fit_votes(cast).probability(F.col("votes"))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return (
        cast.select("doc_id", "m.*", good.alias("quality"))
        .withColumn("base_failed", failed)
        .select(
            "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
            (~F.col("base_failed") & (F.col("quality") >= 0.5)).alias("kept"), "quality",
        )
    )


def document_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The learned quality of every document. A fifth of the documents is held
    out of learning, so their scores measure accuracy."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").where(_remainder(5) != 0)
    labels = labels.groupBy("doc_id").agg(F.min("quality").alias("quality"))
    weights = spark.sparkContext.broadcast(LQ.learn_quality(docs, labels))
    return docs.select(
        "doc_id",
        F.coalesce(_remainder(5) == 0, F.lit(False)).alias("held_out"),
        LQ.quality_score(F.col("text"), weights).alias("score"),
    ).withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article text of every page, without menus, notices, forms and other surroundings."""
    pages = read_table(spark, data_dir, "pages")
    text = MT.extract_main_text(F.col("html")).alias("text")
    return pages.select("page_id", "url", text).withColumn("n_chars", F.length("text").cast("long"))


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that lie in passages shared with benchmark items, and which items those are."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = CO.find_contamination(docs, read_table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id",
        "found.n_words",
        CO.hit_words(F.col("found.runs")).alias("n_hit"),
        F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"),
    ).withColumn("contaminated", F.col("n_hit") > 0)


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes all documents as token-id files and reports place, length and checksum of each from the files."""
    path = new_work_dir(spark, "token-files")
    with open(BP.default_vocabulary(), encoding="utf-8") as file:
        TF.write_token_files(read_table(spark, data_dir, "documents"), path, file.read())
    return TF.read_token_files(spark, path).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def document_token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encodes every document and decodes its ids again; returns digests of both."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    with open(BP.default_vocabulary(), encoding="utf-8") as file:
        vocabulary = spark.sparkContext.broadcast(file.read())
    lexicon = BP.publish_lexicon(docs.select("text"), BP.default_vocabulary())

    def digests(texts: list[str | None]) -> Iterator[tuple[int, str, str]]:
        coder = BP.coder(vocabulary.value, lexicon)
        numbers = pa.array([b",%d" % i for i in range(coder.width)], pa.large_binary())
        for group in text_groups(texts, BP.GROUP):
            ids = coder.encode_lists(group)
            sizes = ids.value_lengths().to_pylist()
            for size, listed, decoded in zip(sizes, BP.join_pieces(numbers, ids), coder.decode_lists(ids), strict=True):
                yield size, sha256(listed[1:]).hexdigest(), sha256(decoded.encode()).hexdigest()

    found = texts_function("n_tokens long, ids_sha256 string, decoded_sha256 string", digests)
    return docs.select("doc_id", found(F.col("text")).alias("found")).select("doc_id", "found.*")


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fingerprint of every document and the group of near-duplicates it belongs to."""
    found = SH.near_duplicates(read_table(spark, data_dir, "documents"))
    shown = F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint")
    return found.select("doc_id", shown, "component_id")


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of every document without passages of earlier documents, as sizes and a digest."""
    found = RE.remove_repeats(read_table(spark, data_dir, "documents"))
    return found.select(
        "doc_id",
        (F.length("kept") + F.col("n_removed")).alias("n_bytes"),
        "n_removed",
        "n_spans",
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def document_similarity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of similar word shingle sets that every document belongs to."""
    return JJ.similar_documents(read_table(spark, data_dir, "documents"))


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first whitened components of every stored embedding."""
    return WH.whiten(read_table(spark, data_dir, "embeddings"))


def documents_for_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best documents for the text of every benchmark item."""
    index = materialize(RS.build_index(read_table(spark, data_dir, "documents")), "search-index")
    return RS.search(index, read_table(spark, data_dir, "benchmark"))
