"""URL filter: rules by host and path, then two character language models.

Two variable-order Markov models, one of URLs that the rules allow and one of
those they block, predict each character from up to four before it. Shorter
contexts smooth longer ones. A URL no rule fits is blocked if its mean log-ratio
under the two models falls below a cut that separates labelled URLs best which
the models did not see.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import read_table
from tessera.session import cut_lineage

#: (verdict, host, path); the longest rule that fits a URL decides.
RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)
ORDER = 5
#: Hash buckets for the counts of character runs, per square root of the labelled characters: the number of
#: different runs grows about like that. A task holds two counts per bucket.
BUCKETS_PER_ROOT = 64
LEAST_BUCKETS, MOST_BUCKETS = 1 << 17, 1 << 22
#: How many observations the next shorter context counts for.
SMOOTHING = 2.0
#: One in so many labelled URLs sets the cut and is kept from the models.
HELD_OUT = 5


def host_of(url: Column) -> Column:
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.coalesce(F.translate(host, upper, upper.lower()), F.lit(""))


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules=RULES) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``, or null."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, h, p in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == h) | host.endswith("." + h)) & path.startswith(p)
        found = F.when(fits, F.struct(F.lit(h + p).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def _runs(url: str, buckets: int) -> np.ndarray:
    """Buckets of the runs of 0 to ORDER characters that end at each character; row 0 is the empty run."""
    codes = np.frombuffer(url.encode("utf-8", "replace"), np.uint8).astype(np.uint64) + np.uint64(1)
    runs = np.zeros((ORDER + 1, len(codes)), np.uint64)
    for k in range(1, ORDER + 1):  # characters before the start count as 0
        back = np.concatenate([np.zeros(min(k - 1, len(codes)), np.uint64), codes[: max(0, len(codes) - k + 1)]])
        runs[k] = runs[k - 1] + (back + np.uint64(k << 9)) * np.uint64(0x9E3779B97F4A7C15 ^ (k * 0x632BE59BD9B4E019 % 2**64) | 1)
    mixed = (runs ^ (runs >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return (mixed >> np.uint64(40)).astype(np.int64) % buckets


def count_runs(urls: DataFrame) -> np.ndarray:
    """Counts of character runs, by model (0: blocked, 1: allowed) and bucket, from ``url`` and ``allowed``."""
    size = urls.agg(F.sum(F.octet_length("url"))).first()[0] or 0
    wanted = int(BUCKETS_PER_ROOT * size**0.5)
    buckets = min(MOST_BUCKETS, max(LEAST_BUCKETS, 1 << wanted.bit_length()))

    def run(parts):
        counts = np.zeros((2, buckets), np.int64)
        for part in parts:
            for url, allowed in zip(part["url"], part["allowed"]):
                np.add.at(counts[int(allowed)], _runs(url, buckets).ravel(), 1)
        model, bucket = np.nonzero(counts)
        yield pd.DataFrame({"model": model, "bucket": bucket, "n": counts[model, bucket]})

    found = urls.select("url", "allowed").mapInPandas(run, "model long, bucket long, n long")
    total = found.groupBy("model", "bucket").agg(F.sum("n").alias("n")).toPandas()  # two rows per bucket at most
    counts = np.zeros((2, buckets))
    counts[total["model"], total["bucket"]] = total["n"]
    return counts


def log_ratio(url: str | None, counts: np.ndarray) -> float:
    """Mean log-ratio per character of the allowed to the blocked model; 0 for no characters."""
    if not url:
        return 0.0
    runs = _runs(url, counts.shape[1])
    seen, total = counts[:, runs[1]], counts[:, runs[0]]
    chance = (seen + SMOOTHING / 256) / (total + SMOOTHING)
    for k in range(2, ORDER + 1):
        # A context is the run one character shorter that ends at the character before.
        seen, context = counts[:, runs[k, 1:]], counts[:, runs[k - 1, :-1]]
        chance[:, 1:] = (np.minimum(seen, context) + SMOOTHING * chance[:, 1:]) / (context + SMOOTHING)
    return float(np.mean(np.log(chance[1]) - np.log(chance[0])))


def best_cut(scored: DataFrame) -> float:
    """The cut between ``score`` of allowed and blocked URLs with the best mean of both hit rates."""
    bins = scored.groupBy(F.round("score", 2).alias("at"), "allowed").count().toPandas()
    table = bins.pivot_table(index="at", columns="allowed", values="count", fill_value=0).sort_index()
    if set(table.columns) != {True, False}:
        return float("-inf")
    blocked_below = table[False].cumsum() / table[False].sum()
    allowed_above = 1 - table[True].cumsum() / table[True].sum()
    hits, at = (blocked_below + allowed_above).to_numpy(), table.index.to_numpy()
    best = np.flatnonzero(hits >= hits.max() - 1e-12)
    # The middle of the gap between both sides, if one lies above the best cut.
    return float((at[best[0]] + at[min(best[-1] + 1, len(at) - 1)]) / 2)


def filter_urls(pages: DataFrame, rules=RULES) -> DataFrame:
    """``page_id, url, host, path, rule, verdict, score`` of every row.

    A null URL, or one without ``://``, has an empty host and path and so no rule.
    With no labelled URL on one of the sides, all URLs that no rule fits are
    allowed. Repeated rows are judged alike, whole URLs of any length are read, an empty table gives
    an empty result and other columns are ignored.
    """
    url = F.col("url").cast("string")
    ruled = pages.select("page_id", url.alias("url"), host_of(url).alias("host"), path_of(url).alias("path"))
    ruled = ruled.withColumn("_rule", fitting_rule(F.col("host"), F.col("path"), rules))
    labelled = ruled.where("_rule is not null").select("url", (F.col("_rule.verdict") == "allow").alias("allowed"))
    held_out = F.pmod(F.xxhash64("url"), F.lit(HELD_OUT)) == 0
    counts = ruled.sparkSession.sparkContext.broadcast(count_runs(labelled.where(~held_out)))

    @F.pandas_udf("double")
    def score(urls: pd.Series) -> pd.Series:
        return urls.map(lambda u: log_ratio(u, counts.value)).astype(float)

    cut = best_cut(cut_lineage(labelled.where(held_out).select("allowed", score("url").alias("score"))))
    judged = F.when(F.col("score") < cut, "block").otherwise("allow")
    return ruled.withColumn("score", score("url")).select(
        "page_id", "url", "host", "path", "_rule.rule", F.coalesce("_rule.verdict", judged).alias("verdict"), "score"
    )


def judge_urls(spark: SparkSession, base_dir: str) -> DataFrame:
    """Allow or block the URL of every page."""
    return filter_urls(read_table(spark, base_dir, "pages")).drop("url")
