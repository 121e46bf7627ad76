"""The corpus pipeline over small tables: every stage takes effect, and columns of kept documents stay."""

import os

import numpy as np
import pytest

import corpus_pipeline


def prose(seed: int, n: int) -> str:
    """Made-up prose from a small vocabulary."""
    rng = np.random.default_rng(seed)
    return " ".join("".join(rng.choice(list("aeiou"), 2)) + "nrst"[rng.integers(4)] for _ in range(n))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    texts = [prose(i, 60 + i) for i in range(30)]
    texts[7] += " mail someone@example.com now"  # made up for the test
    texts += [texts[2], "too short", None, ""]
    rows = [(i, t, "en", "ab"[i % 2], None, "mine", i * 1.5) for i, t in enumerate(texts)]
    schema = "doc_id long, text string, lang string, source string, n_chars long, n_words string, score double"
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, 1) for i in range(31)], "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_quality_stage_keeps_rows_as_they_are(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    kept = corpus_pipeline.keep_good(spark, docs, tables)
    assert kept.schema == docs.schema
    assert kept.exceptAll(docs).count() == 0 and kept.where("doc_id < 31").count() == kept.count() == 31


def test_stages_follow_one_another(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, tables)
    rows = {r.doc_id: r for r in docs.collect()}
    assert set(rows) == set(range(30))
    assert "someone@example.com" not in rows[7].text and rows[3].n_words == "mine"


@pytest.mark.skipif(not os.environ.get("TOKENIZER_DIR"), reason="packing needs a tokenizer")
def test_run_places_tokens_of_kept_documents(spark, tables):
    placed = corpus_pipeline.run(spark, tables).toPandas()
    assert set(placed["doc_id"]) <= set(range(30)) and len(placed) >= 10
    for _, sequence in placed.groupby("sequence_id"):
        ends = sequence.sort_values("offset")
        assert ends["offset"].tolist() == [0, *ends["length"].cumsum()[:-1]] and ends["length"].sum() <= 2048
