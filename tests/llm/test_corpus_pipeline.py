"""Each stage of the corpus pipeline on made-up documents."""

from __future__ import annotations

import pytest
from tokenizers import Tokenizer

import corpus_pipeline as pipeline
from pricebench.llm import bpe

#: Columns beside the usual ones carry names that stages might use themselves.
SCHEMA = (
    "doc_id long, text string, lang string, source string, n_chars long, exact boolean, token_ids string, found string,"
    " _found string, doc string, fingerprint long, component_id long, _row long"
)
PROSE = "The quick river runs through the old town and carries its boats down to the harbour every single morning. "
PASSAGE = "one two three four five six seven eight nine ten eleven twelve"


def documents(spark, rows):
    extra = (True, "ids", "f", "_f", "d", 7, 8, 9)
    return spark.createDataFrame([(i, t, lang, "web", None, *extra) for i, t, lang in rows], SCHEMA)


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("pipeline"))
    benchmark = [(1, PASSAGE), (2, None)]
    spark.createDataFrame(benchmark, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


ROWS = [(1, PROSE * 3, "en"), (2, None, None), (3, "", "en"), (4, PROSE * 3, None), (None, PROSE + "Twice. " * 9, "en"), (4, PROSE * 3, None)]


def test_stages_keep_clean_documents_and_all_columns(spark, data_dir):
    docs = documents(spark, ROWS)
    known = pipeline.known_language(spark, docs, data_dir)
    assert known.schema.names == docs.schema.names
    assert sorted(((r["doc_id"], r["lang"], r["_found"], r["doc"]) for r in known.collect()), key=str) == [
        (1, "en", "_f", "d"), (4, "en", "_f", "d"), (4, "en", "_f", "d"), (None, "en", "_f", "d"),
    ]
    single = pipeline.without_near_duplicates(spark, known, data_dir)
    assert single.schema.names == docs.schema.names
    assert {(r["doc_id"], r["_row"]) for r in single.collect()} == {(1, 9), (None, 9)}


def test_benchmark_passages_and_secrets(spark, data_dir):
    # The credential is made up for this test.
    rows = [(1, PROSE + PASSAGE, "en"), (2, PROSE, "en"), (3, "password = abcdefgh12345678", "en"), (4, None, None)]
    clean = pipeline.without_benchmark_passages(spark, documents(spark, rows), data_dir)
    assert sorted(r["doc_id"] for r in clean.collect()) == [2, 3, 4]
    masked = {r["doc_id"]: r for r in pipeline.without_secrets(spark, clean, data_dir).collect()}
    assert "abcdefgh" not in masked[3]["text"] and masked[2]["text"] == PROSE and masked[4]["text"] is None
    assert masked[2]["n_chars"] == len(PROSE) and masked[2]["found"] == "f"


def test_tokens_equal_those_of_the_library(spark, data_dir):
    rows = [(1, PROSE * 400, "en"), (2, None, None), (3, "", "en"), (2, "É\n\n  x", "fr")]
    found = pipeline.tokenized(spark, documents(spark, rows), data_dir)
    library = Tokenizer.from_file(bpe.default_vocabulary())
    assert found.count() == len(rows)
    for row in found.collect():
        assert row["exact"] and row["token_ids"] == library.encode(row["text"] or "", add_special_tokens=False).ids


def test_stages_of_no_documents(spark, data_dir):
    for _, stage in pipeline.STAGES:
        assert stage(spark, documents(spark, []), data_dir).collect() == []
