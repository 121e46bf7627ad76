"""Periodic runs against a plain search of all periods, odd rows included."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tessera.llm.periodic import find_runs, periodic_runs, runs_of, summarise_runs


def plain_runs(words, min_words, min_repeats):
    """Every longest stretch of each period that has no smaller one."""
    found = []
    for q in range(1, len(words) // 2 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            stretch = words[i : j + q]
            smaller = any(stretch[p:] == stretch[:-p] for p in range(1, q))
            if len(stretch) >= max(min_words, min_repeats * q) and not smaller:
                found.append((i, len(stretch), q))
            i = max(j, i + 1)
    return sorted(found, key=lambda run: (run[0], run[2]))


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(0, 2), max_size=40), st.integers(1, 6), st.integers(0, 40), st.sampled_from([(6, 4), (2, 2), (5, 3)]))
def test_runs_equal_a_plain_search(words, period, extra, limits):
    words = words + [words[i % min(period, len(words))] for i in range(extra)] if words else words
    expected = plain_runs(words, *limits)
    assert sorted(runs_of(words, *limits), key=lambda r: (r[0], r[2])) == expected
    assert periodic_runs([b"%d" % w for w in words], *limits) == expected


def test_long_periods_and_texts_are_read_whole(spark):
    rng = random.Random(5)
    stretch = [f"w{rng.randrange(10**6)}" for _ in range(3000)]
    head = [f"h{i}" for i in range(500)]
    docs = spark.createDataFrame([(1, " ".join(head + stretch * 5)), (2, "same " * 50_000)], "doc_id long, text string")
    rows = {r.doc_id: r for r in find_runs(docs).collect()}
    assert [tuple(r) for r in rows[1].runs] == [(500, 15_000, 3000)]
    assert rows[1].collapsed.split() == head + stretch
    assert [tuple(r) for r in rows[2].runs] == [(0, 50_000, 1)] and rows[2].collapsed == "same"


def test_odd_rows(spark):
    schema = "doc_id long, text string, runs string, n_words string, note string"
    texts = [None, "", " \t\n ", "a b " * 4, "a b " * 3, "  x y " + "ü " * 6, "a b " * 4]
    rows = [(i, t, "clash", "clash", "kept") for i, t in enumerate(texts)] + [(None, "z " * 7, None, None, None)]
    docs = spark.createDataFrame(rows, schema)
    found = find_runs(docs).collect()
    by_id = {r.doc_id: r for r in found}
    assert [by_id[i].n_words for i in range(7)] == [0, 0, 0, 8, 6, 8, 8]
    assert [len(by_id[i].runs) for i in range(7)] == [0, 0, 0, 1, 0, 1, 1]
    assert by_id[3].collapsed == "a b" and by_id[5].collapsed == "  x y ü" and by_id[0].collapsed == ""
    assert by_id[3].note == "kept" and tuple(by_id[None].runs[0]) == (0, 7, 1)
    assert find_runs(docs.limit(0)).count() == 0
    with pytest.raises(ValueError):
        find_runs(docs, min_repeats=1)


def test_summary_names_the_longest_run(spark):
    text = "a a a a a a x " + "b c " * 5 + "y " + "d e " * 5
    docs = spark.createDataFrame([(1, text), (2, "nothing here"), (3, None)], "doc_id long, text string")
    rows = {r.doc_id: r for r in summarise_runs(docs).collect()}
    assert tuple(rows[1])[1:6] == (3, 7, 10, 2, 5000)
    assert tuple(rows[2])[1:6] == (0, None, None, None, None) == tuple(rows[3])[1:6]
    assert rows[3].runs_sha256 == rows[3].collapsed_sha256 == rows[2].runs_sha256 != rows[2].collapsed_sha256
