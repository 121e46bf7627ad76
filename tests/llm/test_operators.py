"""Each operator against a plain version on small rows, odd ones included."""

import base64
import hashlib
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tessera.llm import html, mixing, packing, privacy, quality, sharding, simhash, sketches, urls, warc

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, score string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def prose(seed: int, n: int) -> str:
    """Made-up prose from a small vocabulary."""
    rng = np.random.default_rng(seed)
    return " ".join("".join(rng.choice(list("aeiou"), 2)) + "nrst"[rng.integers(4)] for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    texts = [prose(i, 30 + 7 * i) for i in range(24)]
    texts += [texts[3], texts[3] + " end", "", " \n\t ", None, "Ünï çödé 😀 " * 30, "x" * 30_000, "same words here " * 400]
    texts += ["#% junk$ &&& | " * 20 + prose(7, 5)] * 2 + ["a line here\na line here\n\n" + prose(5, 20)]
    made = [(i, t, "en", "abc"[i % 3], None, "clash", "clash") for i, t in enumerate(texts)]
    return made + [made[2], (4, "another text of a repeated id", None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_quality_measures_equal_a_plain_count(spark, rows, docs):
    trusted = spark.range(24).withColumnRenamed("id", "doc_id")
    found = quality.quality_rules(docs, trusted).collect()
    expected = []
    for doc_id, text, *_ in rows:
        words = WORD.findall(text or "")
        windows = defaultdict(list)
        for i in range(len(words) - 7):
            windows[tuple(words[i : i + 8])].append(i)
        covered = {k for at in windows.values() if len(at) > 1 for i in at for k in range(i, i + 8)}
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        symbols = sum((text or "").count(c) for c in "#*$%&|<>")
        failed = len(words) < 20 or 100 * len(covered) > 30 * len(words)
        expected.append(
            (doc_id, len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered), failed)
        )
    names = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    assert sorted(tuple(r[n] for n in names) for r in found) == sorted(expected)
    assert all(r.kept for r in found if r.doc_id < 24 and not r.base_failed and r.source)


def test_quality_scores_separate_unseen_documents(spark):
    junk = [re.sub(r" ", "%% ", prose(100 + i, 80)) for i in range(40)]
    good = [prose(300 + i, 80) for i in range(120)]
    docs = spark.createDataFrame(list(enumerate(good + junk)), "doc_id long, text string")
    trusted = spark.range(60).withColumnRenamed("id", "doc_id")  # the other good ones are unlabelled
    kept = {r.doc_id for r in quality.quality_rules(docs, trusted).where("kept").collect()}
    assert kept == set(range(120))


def test_personal_data_equals_a_plain_scan(spark):
    texts = [  # made up for the test
        "mail a.b@example.com, then +1 (443) 555-5793.",
        "a@b.c_x@d.e 1.2.3.4.5 300.1.1.1 001.002.003.004",
        "4111 1111 1111 1111 or 4111-1111-1111-1112",
        "x" * 20_000 + "@" + "b." * 5_000 + "c",
        "1 " * 3_000,
        'é token = "254ca002228af484f240146ffd26ba4415598ee8" 1.1.1.1',
        "",
        None,
    ]
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }

    def holds(kind, value):
        d = re.sub("[^0-9]", "", value)
        if kind == "ip":
            return all(int(x) <= 255 for x in value.split("."))
        if kind == "card":
            total = sum(int(c) if i % 2 == 0 else int(c) * 2 - 9 * (c > "4") for i, c in enumerate(reversed(d)))
            return 14 <= len(d) <= 19 and total % 10 == 0
        return kind == "email" or 10 <= len(d) <= 15

    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in privacy.find_personal_data(docs).collect():
        expected = [
            (m.start(), rank + 1, m.end(), kind)
            for rank, (kind, p) in enumerate(patterns.items())
            for m in re.finditer(p, r.text or "")
            if holds(kind, m[0])
        ]
        assert [tuple(s) for s in r.spans if s.rank <= 4] == sorted(expected)
    clean = {r.doc_id: r.text for r in privacy.redact(docs).collect()}
    assert clean[0] == "mail [EMAIL], then [PHONE]."
    assert clean[2] == "[CARD] or 4111-1111-1111-1112" or clean[2].startswith("[CARD] or")
    assert clean[7] is None and clean[6] == ""


def test_secrets_before_full_stops_and_dotted_tokens_are_found(spark):
    # All keys, tokens and addresses are made up for the test.
    rng = np.random.default_rng(5)

    def made(n):
        return "A1b" + "".join(rng.choice(list("ABCDEFGHJKLMNPQRSTUVWXYZabcdefghkmnpqrstuvwxyz23456789"), n - 3))

    secrets = [made(20) for _ in range(20)] + [f"{made(20)}.{made(30)}.{made(43)}" for _ in range(20)]
    names = [
        "https://www.example.org/en/2024/some-long-path-5.",
        "see archive-2024.example-host-17.org/a/long-path-to-page-12",
        "the file IMG_20240304_123456789_HDR.jpg.",
        "mail first.last1234567890abcdefgh@mail-host-1234567890.example.org.",
    ]
    texts = [f"The key is {s}. It is new." for s in secrets] + [f"token = {s}" for s in secrets] + names
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    clean = [r.text for r in privacy.redact(docs).orderBy("doc_id").collect()]
    assert clean[:40] == ["The key is [SECRET]. It is new."] * 40 and clean[40:80] == ["token = [SECRET]"] * 40
    assert clean[80:] == [*names[:3], "mail [EMAIL]."]


def test_expectation_maximisation_recovers_reliabilities():
    rng = np.random.default_rng(1)
    truth = rng.random(4000) < 0.4
    patterns, right = defaultdict(int), defaultdict(lambda: [0, 0])
    for y in truth:
        votes = tuple(int(2 * (y if rng.random() < hit else not y)) for hit in (0.95, 0.9, 0.85, 0.6))
        patterns["number", *votes] += 1
        right["number", *votes][int(y)] += 1
    odds = privacy.estimate(patterns)
    hits = sum(n[int(odds[p] > 0.5)] for p, n in right.items())
    assert hits / len(truth) > 0.93


def test_near_duplicates_equal_all_pairs(spark, rows, docs):
    def fingerprint(text):
        w = [x.encode() for x in WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))]
        shingles = [b" ".join(w[i : i + 3]) for i in range(len(w) - 2)] or ([b" ".join(w)] if w else [])
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = [fingerprint(t) for _, t, *_ in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(prints):
        for j, b in enumerate(prints[:i]):
            if (a ^ b).bit_count() <= 2:
                group = [group[j] if g == group[i] else g for g in group]
    first = defaultdict(lambda: 1 << 60)
    for r, g in zip(rows, group):
        first[g] = min(first[g], r[0])
    expected = sorted((r[0], p, first[g]) for r, p, g in zip(rows, prints, group))
    found = simhash.near_duplicates(docs).collect()
    assert sorted((r.doc_id, r.fingerprint % 2**64, r.component_id) for r in found) == expected
    kept = simhash.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(first.values())


def test_texts_without_an_id_are_no_duplicates_of_each_other(spark):
    made = [(None, prose(1, 40)), (None, prose(2, 40)), (None, prose(2, 40)), (7, prose(3, 40)), (7, prose(4, 40))]
    kept = simhash.keep_one_of_each(spark.createDataFrame(made, "doc_id long, text string"))
    assert sorted(r.text for r in kept.collect()) == sorted({t for _, t in made})


@pytest.mark.parametrize("spread", [6, 30])
def test_vantage_point_search_joins_every_near_pair(monkeypatch, spread):
    monkeypatch.setattr(simhash, "LEAF", 16)
    rng = np.random.default_rng(spread)
    centers = rng.integers(0, 2**63, 12, dtype=np.uint64)
    prints = {int(c) for c in centers}
    for _ in range(900):
        x = int(rng.choice(centers))
        for b in rng.integers(0, spread, rng.integers(0, 4)):
            x ^= 1 << int(b)
        prints.add(x)
    prints = np.array(sorted(prints), np.uint64)
    tree = simhash.plant(prints[::3], 2, 20)
    links = [x for _, part in simhash.visits(tree, prints, 2) for x in simhash._links(part, 2)]
    root = {int(p): int(p) for p in prints}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in links:
        for x, y in zip(a.view(np.uint64).tolist(), b.view(np.uint64).tolist()):
            root[find(x)] = find(y)
    near = np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 2
    assert all(find(int(prints[i])) == find(int(prints[j])) for i, j in zip(*np.nonzero(near)))


def test_archives_round_trip(spark, tmp_path):
    pages = [(1, "http://a.org/x y", "<p>é</p>"), (5, None, "<p>é</p>"), (3, "http://b", None), (4, "u\r\nX: 1", ""), (9, "v", "z" * 99_999), (9, "v", "z" * 99_999)]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    index = warc.archive_pages(frame, f"file://{tmp_path}/w")
    found = warc.read_pages(index).collect()
    largest = defaultdict(int)
    for i, _, h in pages:
        largest[h or ""] = max(largest[h or ""], i)
    expected = []
    for i, _, h in pages:
        b, first = (h or "").encode(), largest[h or ""]
        kind = ("response", 0) if first == i else ("revisit", first)
        expected.append((i, len(b), base64.b32encode(hashlib.sha1(b).digest()).decode(), *kind))
    assert sorted((r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to or 0) for r in found) == sorted(expected)
    assert {bytes(r.payload) for r in found if r.payload is not None} == {"<p>é</p>".encode(), b"", b"z" * 99_999}
    assert warc.archive_pages(frame.limit(0), f"file://{tmp_path}/none").count() == 0


def test_mix_meets_targets_and_reruns_agree(spark, docs):
    many = spark.range(3000).selectExpr("id doc_id", "repeat('w ', int(1 + id * 7919 % 300)) text", "concat('s', id % 4) source")
    mix = mixing.mix_sources(many).toPandas()
    by = mix.assign(taken=mix["size"] * mix.copies).groupby("source").agg({"taken": "sum", "target": "first", "source_size": "first"})
    assert (abs(by.taken - by.target) < 150).all()
    assert (by.target <= 2 * by.source_size).all()
    assert by.target.sum() == pytest.approx(1.5 * by.source_size.sum())
    again = mixing.mix_sources(many.repartition(5)).toPandas()
    assert sorted(zip(mix.doc_id, mix.copies)) == sorted(zip(again.doc_id, again.copies))
    odd = mixing.take_mix(docs)
    assert odd.columns == docs.columns
    assert mixing.mix_sources(docs).agg({"copies": "max"}).first()[0] <= 2


def test_flight_keeps_both_totals():
    rng = np.random.default_rng(3)
    size, chance = rng.integers(1, 500, 2000), np.full(2000, 0.37)
    p = mixing.fly(chance, np.ones(2000), size, rng, land=False)
    assert np.count_nonzero((p > 0) & (p < 1)) <= 2
    assert p.sum() == pytest.approx(740) and (p * size).sum() == pytest.approx(0.37 * size.sum())


def test_hilbert_curve_visits_neighbours():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3, indexing="ij")).reshape(3, -1)
    place = sharding.hilbert_index(cells, 3)
    path = cells[:, np.argsort(place)]
    assert sorted(place) == list(range(512))
    assert (np.abs(np.diff(path, axis=1)).sum(0) == 1).all()


def test_shards_are_even_and_gapless(spark, rows, docs, tmp_path):
    found = sharding.shard_by_curve(docs, shards=4).toPandas()
    expected = sorted((r[0], len((r[1] or "").encode()) + 1, zlib.crc32((r[1] or "").encode())) for r in rows)
    assert sorted(zip(found.doc_id, found["size"], found.text_crc32)) == expected
    for _, shard in found.groupby("shard"):
        assert sorted(shard.slot) == list(range(len(shard)))
    even = spark.range(4000).selectExpr("id doc_id", "repeat('x', int(id % 50)) text", "'a' source", "'b' lang", "id % 50 n_chars")
    sizes = sharding.shard_by_curve(even).groupBy("shard").agg({"size": "sum"}).toPandas()["sum(size)"]
    assert len(sizes) == 8 and sizes.max() - sizes.min() <= 100
    sharding.write_shards(docs, f"{tmp_path}/shards", shards=4)
    assert spark.read.parquet(f"{tmp_path}/shards").count() == len(rows)


def test_strings_with_a_long_common_start_are_told_apart(spark):
    docs = spark.range(4000).selectExpr("id doc_id", "'x' text", "concat('common_crawl_', 2020 + id % 4) source")
    found = sharding.shard_by_curve(docs, shards=4, dimensions=("source",)).toPandas()
    assert (found.groupby("shard").doc_id.agg(lambda ids: (ids % 4).nunique()) == 1).all()


def test_sketches_estimate_containment(spark):
    a, b = prose(1, 6000), prose(2, 6000)
    texts = [a, a + " " + b, b, "one two", "one two", "", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r for r in sketches.compare_with_next(docs).select("*", sketches.contained("sketch", "next_sketch").alias("c")).collect()}
    assert found[0].c == 1.0 and found[1].c == pytest.approx(0.5, abs=0.08) and found[2].c < 0.05
    assert found[3].c == 1.0 and found[3].sketch == found[4].sketch and found[5].c == 1.0
    for i, text in enumerate(texts):
        text, after = text or "", texts[(i + 1) % len(texts)] or ""
        assert found[i].edited == text[: len(text) - len(text) // 2] + after[: len(text) // 2]


def test_short_texts_are_found_in_long_ones(spark):
    long = prose(1, 2000).split()
    short = [" ".join(long[40 * i : 40 * i + 5 + i % 4]) for i in range(40)]
    rows = spark.createDataFrame([(s, " ".join(long)) for s in short], "a string, b string")
    a, b = sketches.sketch(F.col("a")), sketches.sketch(F.col("b"))
    found = rows.select(
        sketches.contained_in_text(a, b, F.col("b")).alias("share"),
        (sketches.merged(a, b) == b).alias("same"),
    ).collect()
    assert all(r.share == 1.0 and r.same for r in found)


def test_packing_places_every_token_once(spark, rows, docs):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(packing.default_ranks().replace(".tiktoken", ".json"))
    found = packing.pack_documents(docs, length=256, with_ids=True).toPandas()
    texts = defaultdict(list)
    for i, piece, ids in sorted(zip(found.doc_id, found.piece, found.ids), key=lambda x: x[:2]):
        texts[i].append(ids)
    repeated = {r[0] for r in rows if sum(x[0] == r[0] for x in rows) > 1}
    for i, text, *_ in rows:
        if i not in repeated:
            ids = plain.encode(text or "", add_special_tokens=False).ids + [0]
            assert b"".join(texts[i]) == np.array(ids, "<u4").tobytes()
            assert all(len(p) == 1024 for p in texts[i][1:])
    for _, s in found.sort_values("offset").groupby("sequence_id"):
        assert s.length.sum() <= 256 and (s.length.cumsum() - s.length == s.offset).all()
    assert found.sequence_id.nunique() <= found.length.sum() / 256 * 1.03 + 1


def test_special_white_space_and_markers_are_tokenized_alike():
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(packing.default_ranks().replace(".tiktoken", ".json"))
    for text in ["a  b", "a \n b\t c ", "<|endoftext|> x <|endoftext|>y", "  it's  'll", "\n\n a\n  b", "é \x85x 12 3.4"]:
        assert packing.token_ids(text, packing.default_ranks()).tolist() == plain.encode(text, add_special_tokens=False).ids


def test_urls_follow_rules_then_models(spark):
    made = [(i, f"https://{w}.{t}/{p}/{i}") for i, (w, t, p) in enumerate(
        (w, t, p) for k in range(60) for w, t, p in [(f"news{k}", "com", "fr"), (f"pills{k}", "com", "de"), (f"news{k}", "net", "x"), (f"pills{k}", "net", "x")]
    )]
    odd = [(900, None), (901, "no host"), (902, "HTTP://Sub.Example.ORG/en/12?q"), (903, "a://org"), (904, "a://xexample.org/es/")]
    found = {r.page_id: r for r in urls.filter_urls(spark.createDataFrame(made + odd, "page_id long, url string")).collect()}
    assert (found[900].host, found[900].path, found[901].host, found[901].rule) == ("", "", "", None)
    assert (found[902].host, found[902].path, found[902].rule) == ("sub.example.org", "/en/12", "example.org/en/1")
    assert found[903].rule is None and (found[904].rule, found[904].verdict) == ("org/", "allow")
    unruled = [(u, found[i]) for i, u in made if ".net/" in u]
    right = sum((r.verdict == "allow") == ("news" in u) for u, r in unruled)
    assert right / len(unruled) > 0.95


def test_visible_text_keeps_the_layout():
    page = (
        "<title>no</title><p>One<p>Two &amp; <b>bold</b><ul><li>a<li>b<ol><li>x<li>y</ol></ul>"
        "<table><tr><th>Name<th>Age<tr><td>Ann<td>7</table><div hidden>no</div><script>'</p>'</script>end<br>line"
    )
    assert html.visible_text(page) == (
        "One\n\nTwo & bold\n\n- a\n- b\n  1. x\n  2. y\n\nName  Age\nAnn   7\n\nend\nline"
    )
    assert html.visible_text("") == "" and html.visible_text("a < b > c") == "a < b > c"
    assert html.visible_text("<div>" * 20_000 + "deep") == "deep"
    assert html.visible_text('<p style="display: none">x</p><p class="hidden-no">y') == "y"


def test_end_tags_find_their_element_at_any_depth():
    shapes = "<path d='M0 0'/>" * 300 + "<title/><g>" + "<circle r=1 />" * 300 + "</g>"
    assert html.visible_text(f"<p>a<svg>{shapes}</svg>b") == "ab"
    assert html.visible_text("<svg/>a<div/>b") == "a\nb"
    assert html.visible_text("<div hidden>" + "<b>x" * 300 + "</div>after") == "after"
    assert html.visible_text("<ul><li>" + "<i>" * 300 + "a<li>b</ul>") == "- a\n- b"


def test_only_attributes_that_hide_an_element_hide_it():
    for shown in ['title="a hidden gem"', 'aria-label="show hidden files"', 'class="menu hidden md:block"', "data-x='display:none'", "class=hidden"]:
        assert html.visible_text(f"<div {shown}>text</div>") == "text"
    for unseen in ["hidden", 'id="a"hidden', 'HIDDEN=""', "style=display:none", 'style="color: red; Visibility : hidden"']:
        assert html.visible_text(f"<div {unseen}>text</div>") == ""


def test_empty_tables_give_empty_results(spark, nothing):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    results = [
        quality.quality_rules(nothing, nothing),
        privacy.find_personal_data(nothing),
        simhash.keep_one_of_each(nothing),
        mixing.take_mix(nothing),
        sharding.shard_by_curve(nothing),
        sketches.compare_with_next(nothing),
        packing.pack_documents(nothing),
        urls.filter_urls(pages),
        html.extract_text(pages),
    ]
    assert [r.count() for r in results] == [0] * len(results)
