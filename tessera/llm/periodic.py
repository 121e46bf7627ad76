"""Periodic runs: stretches of a text that repeat the same words over and over.

The words of a text are appended one by one to a suffix automaton. Its suffix
links form a tree, in which the suffixes of what has been read so far are the
path from the newest state to the root. A link-cut tree keeps for every path
segment where its strings last ended. Each appended word recolours the path to
the root; a segment that last ended ``d`` words earlier and holds strings of
``m`` words shows that the last ``m + d`` words have period ``d``. Such a
stretch with ``m >= d`` holds a square; followed to its last word, it is a run.

A word pair inside a run recurs there once per period. So stretches of a text
whose pairs are too rare hold no run, and only the rest is read by the
automaton. This needs time about in proportion to a text's length.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A run has at least this many words and repeats its period at least this often.
MIN_WORDS = 6
MIN_REPEATS = 4

RESULT = "struct<n_words: long, runs: array<struct<start: long, length: long, period: long>>, collapsed: string>"
_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


class PathColours:
    """A link-cut tree over states: the path from a state to the root, cut into segments of one colour.

    Each segment is a splay tree ordered by depth; its colour stands at the
    splay tree's root. State 0 means none.
    """

    def __init__(self, size: int):
        self.up, self.left, self.right, self.colour = ([0] * size for _ in range(4))

    def splay(self, x: int) -> None:
        """Make ``x`` the root of its segment's splay tree."""
        up, left, right = self.up, self.left, self.right
        p = up[x]
        if not p or (left[p] != x and right[p] != x):
            return
        while p and (left[p] == x or right[p] == x):
            g = up[p]
            inner = g and (left[g] == p or right[g] == p)
            if inner:
                self._rotate(p if (left[g] == p) == (left[p] == x) else x)
            top = g if inner else p
            self._rotate(x)
            p = up[x]
        self.colour[x] = self.colour[top]

    def _rotate(self, x: int) -> None:
        up, left, right = self.up, self.left, self.right
        p = up[x]
        g = up[p]
        if left[p] == x:
            b = left[p] = right[x]
            right[x] = p
        else:
            b = right[p] = left[x]
            left[x] = p
        if b:
            up[b] = p
        if g:
            if left[g] == p:
                left[g] = x
            elif right[g] == p:
                right[g] = x
        up[p] = x
        up[x] = g

    def insert_above(self, new: int, x: int) -> None:
        """Put ``new`` between ``x`` and its parent; it joins the segment of ``x``."""
        self.splay(x)
        above = self.left[new] = self.left[x]
        if above:
            self.up[above] = new
        self.left[x] = new
        self.up[new] = x

    def recolour(self, leaf: int, parent: int, colour: int):
        """Hang ``leaf`` below ``parent`` and colour its path to the root; yields the segments it replaces.

        A segment is given as its deepest state on the path and its old colour.
        """
        self.up[leaf] = parent
        below, x = leaf, parent
        while x:
            self.splay(x)
            old = self.colour[x]
            yield x, old
            if self.right[x]:
                self.colour[self.right[x]] = old
            self.right[x] = below
            below, x = x, self.up[x]
        self.colour[below] = colour
        self.splay(leaf)


def runs_of(words: list[int], min_words: int, min_repeats: int) -> list[tuple[int, int, int]]:
    """All (start, length, period) in a list of word numbers."""
    size = 2 * len(words) + 2
    paths = PathColours(size)
    length, link, last, states = [0] * size, [0] * size, 1, 1
    follow: list[dict] = [{} for _ in range(2)]
    ends: dict[tuple[int, int], int] = {}
    for i, word in enumerate(words, 1):
        states += 1
        new, length[states] = states, length[last] + 1
        follow.append({})
        p = last
        while p and word not in follow[p]:
            follow[p][word] = new
            p = link[p]
        suffix = follow[p][word] if p else 1
        if p and length[suffix] != length[p] + 1:
            states += 1
            length[states] = length[p] + 1
            follow.append(dict(follow[suffix]))
            while p and follow[p].get(word) == suffix:
                follow[p][word] = states
                p = link[p]
            paths.insert_above(states, suffix)
            link[states], link[suffix] = link[suffix], states
            suffix = states
        link[new] = suffix
        for state, end in paths.recolour(new, suffix, i):
            period, common = i - end, length[state]
            if common >= (min_repeats - 1) * period and common + period >= min_words:
                ends[period, i - period - common] = i
        last = new
    return [(start, end - start, period) for (period, start), end in ends.items()]


def repetitive(numbers: np.ndarray, min_words: int, min_repeats: int) -> list[tuple[int, int]]:
    """The stretches (start, end) outside which no run can lie: all their word pairs recur often enough."""
    stretches, found, base = [(0, len(numbers))], [], numbers.max(initial=0) + 1
    while stretches:
        start, end = stretches.pop()
        if end - start < min_words:
            continue
        own = numbers[start:end]
        _, at, count = np.unique(own[:-1] * base + own[1:], return_inverse=True, return_counts=True)
        often = np.concatenate([[False], count[at] >= min_repeats - 1, [False]])
        edges = start + np.flatnonzero(often[1:] != often[:-1])
        parts = [(a, b + 1) for a, b in zip(edges[::2].tolist(), edges[1::2].tolist()) if b + 1 - a >= min_words]
        if parts == [(start, end)]:
            found.append((start, end))
        else:
            stretches += parts
    return found


def periodic_runs(words: list[bytes], min_words: int, min_repeats: int) -> list[tuple[int, int, int]]:
    """Runs as (start, length, period), ordered by start and period."""
    numbers: dict[bytes, int] = {}
    numbered = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))
    found = []
    for start, end in repetitive(numbered, min_words, min_repeats):
        found += [(start + s, n, q) for s, n, q in runs_of(numbered[start:end].tolist(), min_words, min_repeats)]
    return sorted(found, key=lambda run: (run[0], run[2]))


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> str:
    """The words joined by spaces, each run cut to its first period."""
    if runs:
        kept = np.ones(len(words), bool)
        for start, length, period in runs:
            kept[start + period : start + length] = False
        words = [words[i] for i in np.flatnonzero(kept)]
    return b" ".join(words).decode("utf-8", "replace")


def find_runs(docs: DataFrame, min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS) -> DataFrame:
    """``docs`` with ``n_words``, the periodic ``runs`` of ``text`` and the text ``collapsed`` to one period per run.

    Words are separated by ASCII white space and numbered from 0. A run is a
    longest stretch with smallest period ``q`` (words ``q`` apart are equal) of
    at least ``min_words`` words and ``min_repeats`` periods (2 or more). A null
    or empty text has no words, no runs and an empty collapsed text. Rows are
    independent, so repeated rows get equal results and an empty table stays
    empty. Texts of any length are read whole, in memory in proportion to the
    longest. Columns named like the results are replaced, others are kept.
    """
    if min_repeats < 2 or min_words < 2:
        raise ValueError("a run needs at least two words and two periods")

    @F.arrow_udf(RESULT)
    def scan(texts: pa.Array) -> pa.Array:
        sizes, runs, rest = [], [], []
        for text in texts:
            words = (text.as_py() or "").encode("utf-8", "replace").split()
            own = periodic_runs(words, min_words, min_repeats)
            sizes.append(len(words))
            runs.append([{"start": s, "length": n, "period": q} for s, n, q in own])
            rest.append(collapse(words, own))
        arrays = [pa.array(sizes, pa.int64()), pa.array(runs, _RUNS), pa.array(rest, pa.string())]
        return pa.StructArray.from_arrays(arrays, ["n_words", "runs", "collapsed"])

    found = docs.withColumn("_scan", scan(F.col("text").cast("string")))
    return found.withColumns({n: F.col(f"_scan.{n}") for n in ("n_words", "runs", "collapsed")}).drop("_scan")


def summarise_runs(docs: DataFrame) -> DataFrame:
    """Per document its number of runs, the longest one, and digests of all runs and of the collapsed text.

    Of equally long runs the first counts, then the one of the smaller period;
    without runs its columns are null.
    """
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    order = F.transform("runs", lambda r: F.struct((-r["length"]).alias("minus"), r["start"], r["period"]))
    longest = F.get(F.sort_array(order), F.lit(0))
    length = -F.col("_longest.minus")
    return (
        find_runs(docs)
        .withColumn("_longest", longest)
        .select(
            "doc_id",
            F.size("runs").cast("long").alias("n_runs"),
            F.col("_longest.start").alias("start"),
            length.alias("length"),
            F.col("_longest.period").alias("period"),
            F.expr("-1000 * _longest.minus div _longest.period").alias("exponent_milli"),
            F.sha2(F.array_join(F.transform(lines, lambda x: F.concat(x, F.lit("\n"))), ""), 256).alias("runs_sha256"),
            F.sha2("collapsed", 256).alias("collapsed_sha256"),
        )
    )
