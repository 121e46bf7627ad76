"""Benchmark words in documents against a plain search of every window, odd rows included."""

import random
import re

from tessera.llm import decontamination
from tessera.llm.decontamination import find_contamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_hits(docs, items, window_words=10):
    windows = {}
    for item_id, text in items:
        words = plain_words(text)
        size = min(window_words, len(words))
        for i in range(len(words) - size + 1 if size else 0):
            windows.setdefault(tuple(words[i : i + size]), set()).add(item_id)
    found = []
    for doc_id, text in docs:
        words, hit, ids = plain_words(text), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(words) - size + 1):
                if (window := tuple(words[i : i + size])) in windows:
                    hit |= set(range(i, i + size))
                    ids |= windows[window] - {None}
        found.append((doc_id, len(words), len(hit), sorted(map(str, ids)), bool(hit)))
    return sorted(found, key=str)


def made_up(spark):
    rng = random.Random(3)
    prose = lambda n: " ".join(rng.choice(["Of", "the", "and", "or", "tin", "élan", "x1"]) for _ in range(n))
    items = [(i, prose(rng.choice([3, 9, 10, 14, 30]))) for i in range(12)]
    items += [(12, "Solo"), (13, ""), (14, None), (None, "nameless item"), (0, items[0][1]), (15, items[1][1]), (16, "ΑΣ")]
    docs = [(i, prose(40)) for i in range(20)]
    docs += [(20 + i, f"{prose(5)}, {re.sub(' ', '-- ', t or '')}! {prose(5)}") for i, (_, t) in enumerate(items)]
    docs += [(60, None), (61, ""), (62, "..."), (None, "SOLO"), (63, " ".join(t or "" for _, t in items) * 40), (63, "a nameless item"), (64, "ΑΣ'Α")]
    docs += [docs[21], docs[21]]
    return (
        docs,
        items,
        spark.createDataFrame([(*d, "clash") for d in docs], "doc_id long, text string, words string"),
        spark.createDataFrame([(*i, "clash") for i in items], "item_id long, text string, count string"),
    )


def test_hits_equal_a_plain_search(spark, monkeypatch):
    docs, items, doc_rows, item_rows = made_up(spark)
    expected = plain_hits(docs, items)
    assert sorted(map(tuple, find_contamination(doc_rows, item_rows).collect()), key=str) == expected
    # With a full table of hashes and nothing small enough to broadcast, results stay the same.
    monkeypatch.setattr(decontamination, "SLOT_BITS", (6, 6))
    monkeypatch.setattr(decontamination, "BROADCAST_BYTES", -1)
    assert sorted(map(tuple, find_contamination(doc_rows, item_rows).collect()), key=str) == expected


def test_shorter_windows(spark):
    docs, items, doc_rows, item_rows = made_up(spark)
    found = find_contamination(doc_rows, item_rows, window_words=4).collect()
    assert sorted(map(tuple, found), key=str) == plain_hits(docs, items, 4)


def test_empty_tables(spark):
    _, _, docs, items = made_up(spark)
    assert find_contamination(docs.limit(0), items).count() == 0
    clean = find_contamination(docs, items.limit(0)).collect()
    assert len(clean) == docs.count() and not any(r.contaminated or r.n_hit or r["items"] for r in clean)
