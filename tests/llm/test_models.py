"""Language models grow with their input, and lists of known values take part in finding secrets."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm import privacy, quality, urls


@pytest.fixture
def docs(spark):
    rng = np.random.default_rng(3)
    texts = [" ".join(rng.choice(["red", "blue", "green", "old", "new"], 60)) for _ in range(40)]
    return spark.createDataFrame([*enumerate(texts), (40, None), (41, "")], "doc_id long, text string")


def test_quality_score_equals_a_plain_count(spark, docs, monkeypatch):
    monkeypatch.setattr(quality, "CHUNK", 1024)
    trusted = docs.where("doc_id < 10").select("doc_id")
    buckets = 1 << 20  # far more than n-grams, so that none share a bucket
    found = {r.doc_id: r.score for r in quality.quality_rules(docs, trusted, buckets=buckets).collect()}
    ngrams = {}
    for i, text in docs.collect():
        w = (text or "").split()
        ngrams[i] = [*w, *zip(w, w[1:])]
    raw = Counter(g for own in ngrams.values() for g in own)
    good = Counter(g for i in range(10) for g in ngrams[i])
    share = good.total() / raw.total()
    for i, own in ngrams.items():
        ratios = [np.log((good[g] + quality.PRIOR) / (raw[g] * share + quality.PRIOR)) for g in own]
        assert found[i] == pytest.approx(np.mean(ratios) if ratios else 0.0, abs=1e-6)


def test_models_grow_with_their_input(spark, docs):
    longer = docs.where("text != ''").limit(1).select("doc_id", F.repeat("text", 200_000).alias("text"))
    assert quality.buckets_for(docs.limit(0)) == quality.buckets_for(docs) == quality.LEAST_BUCKETS
    assert quality.buckets_for(longer) == 1 << 16
    few = spark.createDataFrame([("http://a.org/x", True)], "url string, allowed boolean")
    many = few.select(F.concat("url", F.repeat(F.lit("ab/"), 3_000_000)).alias("url"), "allowed").withColumn("url", F.substring("url", 1, 9_000_000))
    assert urls.count_runs(few).shape == (2, urls.LEAST_BUCKETS)
    assert urls.count_runs(many).shape == (2, 1 << 18)


def test_lists_judge_the_value_itself(spark):
    # All values are made up for the test or public.
    values = {
        ("secret", "ghp_Qm3vT8xZk2Lw9RbY5nHc"): 2,
        ("secret", "your_EXAMPLE_token_12345"): 0,
        ("secret", "d41d8cd98f00b204e9800998ecf8427e"): 0,
        ("secret", "Qm3vT8xZk2Lw9RbY5nHcQm3v"): 1,
        ("number", "978-3-16-148410-0"): 0,
        ("number", "978 3161"): 1,
        ("number", "40 7731 9925 1"): 1,
    }
    rows = spark.createDataFrame([(k, v, n) for (k, v), n in values.items()], "kind string, value string, wanted int")
    said = F.when(F.col("kind") == "secret", privacy.listed("secret", F.col("value"))).otherwise(privacy.listed("number", F.col("value")))
    assert rows.where(said != F.col("wanted")).collect() == []
