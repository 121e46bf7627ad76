"""Personal data in texts: fixed patterns, and a span classifier trained without labels.

E-mail addresses, IP addresses, payment cards and phone numbers follow fixed
patterns and checks. Long numbers and secrets (keys, tokens) don't: labelers
vote on every candidate in the corpus. They look at a span's form, hold it against
lists of known token starts and of public values, and read the words before it. Expectation-maximisation estimates how
far each labeler can be trusted and how likely each pattern of votes is personal.
These odds train a naive Bayes classifier of spans, which has the last word.

All text work is Spark SQL functions. What is collected are counts per pattern
of votes and features, of which there is a fixed number.
"""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import let, read_table

#: Kinds in the order in which spans with the same start are listed.
KINDS = ("email", "ip", "card", "phone", "number", "secret")
# Each pattern starts only where a run of its characters does (or the last match ended) and
# never gives characters back, so that long runs are read once.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    # Runs joined by single dots are one match; a full stop after it is not part of it.
    "secret": r"(?<![A-Za-z0-9_+/=@-])(?<![A-Za-z0-9_+/=-]\.)(?=[A-Za-z0-9_+/=.-]{20})(?=[A-Za-z_+/=.-]*+[0-9])"
    r"(?=[0-9_+/=.-]*+[A-Za-z])[A-Za-z0-9_+/=-]++(?:\.[A-Za-z0-9_+/=-]++)*+(?!@)",
}
#: What a text must hold for a pattern to be tried.
CLUES = {"email": "@", "ip": ".", "phone": "+"}
_PART = r"0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
#: Words that often stand before private numbers and secrets.
TELLING_WORDS = (
    "token key secret password passwd pwd auth bearer credential card account acct iban ssn passport licence license"
).split()
PUBLIC_WORDS = "version release isbn issn doi page figure order commit revision checksum".split()
#: How tokens of well-known services start.
TOKEN_STARTS = (
    "AKIA ASIA AIza eyJ ghp_ gho_ ghs_ ghu_ github_pat_ glpat- hf_ npm_ pypi- xoxb- xoxp- sk_live_ rk_live_ sk- SG. ya29. dop_v1_"
).split()
#: What stands in values that are made up for manuals.
PLACEHOLDERS = "example sample placeholder changeme your_ your- xxxxxx 123456789 987654321 00000000 11111111".split()
#: Digests of the empty text: MD5, SHA-1 and SHA-256.
PUBLIC_VALUES = (
    "d41d8cd98f00b204e9800998ecf8427e",
    "da39a3ee5e6b4b0d3255bfef95601890afd80709",
    "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855",
)
#: Book numbers start like this and have 13 digits.
BOOK_STARTS = ("978", "979")
#: A run of a dotted token that could be a secret by itself.
_LONG_RUN = r"(?:^|\.)(?=[A-Za-z_+/=-]*+[0-9])(?=[0-9_+/=-]*+[A-Za-z])[A-Za-z0-9_+/=-]{20,}+"
#: Dotted matches that are addresses, host names with or without a path, or file names.
_NAME = r"^//|(?:^|[/=])(?:[A-Za-z0-9_-]++\.)++[a-z]{2,24}+(?:/|$)|\.[A-Za-z][A-Za-z0-9]{1,4}$"
CONTEXT = 24
LABELERS = 5
FEATURES = (2, 8, 4, 3, 3)  # how many values each classifier feature has
ROUNDS = 30


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, r"[^0-9]", "")


def luhn(digits: Column) -> Column:
    """Whether a string of digits has a valid check digit."""
    doubled = F.array(*map(F.lit, (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)))
    n = F.length(digits)

    def value(i: Column) -> Column:
        d = F.substring(digits, i, F.lit(1)).cast("int")
        return F.when((n - i) % 2 == 1, F.get(doubled, d)).otherwise(d)

    return F.aggregate(F.transform(F.sequence(F.lit(1), n), value), F.lit(0), lambda a, x: a + x) % 10 == 0


def _holds(kind: str, value: Column) -> Column:
    """The check that a match of a fixed pattern must pass."""
    if kind == "email":
        return F.lit(True)
    if kind == "ip":
        return value.rlike(rf"^{_PART}(?:\.{_PART}){{3}}$")
    if kind == "card":
        return let(_digits(value), lambda d: F.when(F.length(d).between(14, 19), luhn(d)).otherwise(False))
    return F.length(_digits(value)).between(10, 15)


def matches(text: Column, kind: str) -> Column:
    """Matches of a pattern, from left to right, as structs of ``gap`` (characters since the last), ``before``, ``value``."""
    pattern = PATTERNS[kind]
    found = let(
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
        lambda m: F.when(
            F.size(m) > 0,
            F.zip_with(
                F.slice(F.split(text, pattern, -1), F.lit(1), F.size(m)),
                m,
                lambda a, b: F.struct(F.length(a).alias("gap"), F.right(a, F.lit(CONTEXT)).alias("before"), b.alias("value")),
            ),
        ).otherwise(F.array().cast("array<struct<gap:int,before:string,value:string>>")),
    )
    clue = text.contains(CLUES[kind]) if kind in CLUES else text.rlike("[0-9]")
    return F.when(clue, found).otherwise(F.array().cast("array<struct<gap:int,before:string,value:string>>"))


def _starts(found: Column, block: int = 256) -> Column:
    """Start of each match in the text. Blocks keep the work near linear in the number of matches."""
    numbers = "array<int>"

    def within(at: Column, part: Column) -> Column:
        return F.aggregate(
            part,
            F.struct(at.alias("at"), F.array().cast(numbers).alias("starts")),
            lambda a, x: F.struct(
                (a["at"] + x["gap"] + F.length(x["value"])).alias("at"),
                F.concat(a["starts"], F.array(a["at"] + x["gap"])).alias("starts"),
            ),
        )

    return F.aggregate(
        F.sequence(F.lit(0), F.floor((F.size(found) - 1) / block).cast("int")),
        F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{numbers}>").alias("parts")),
        lambda a, i: let(
            within(a["at"], F.slice(found, i * block + 1, F.lit(block))),
            lambda w: F.struct(w["at"].alias("at"), F.concat(a["parts"], F.array(w["starts"])).alias("parts")),
        ),
        lambda a: F.flatten(a["parts"]),
    )


def _is_candidate(kind: str, before: Column, value: Column) -> Column:
    """Whether a match without a fixed rule is put to the vote: ``number`` or ``secret``."""
    if kind == "secret":
        dotted = value.contains(".")
        return (F.length(value) >= 20) & (~dotted | (value.rlike(_LONG_RUN) & ~value.rlike(_NAME)))
    return F.length(_digits(value)).between(9, 19) & ~before.endswith("+")


def listed(kind: str, value: Column) -> Column:
    """What the lists say of a candidate itself: 2 a known service's token, 0 a public or made-up value, 1 not listed."""
    lower = F.lower(value)
    public = lower.rlike("|".join(PLACEHOLDERS)) | lower.isin(*PUBLIC_VALUES)
    if kind == "secret":
        starts = "|".join(x.replace(".", r"\.") for x in TOKEN_STARTS)
        return F.when(public, 0).when(value.rlike(rf"^(?:{starts})"), 2).otherwise(1)
    digits = _digits(value)
    book = (F.length(digits) == 13) & digits.rlike(f"^(?:{'|'.join(BOOK_STARTS)})")
    return F.when(public | book, 0).otherwise(1)


def votes(kind: str, before: Column, value: Column) -> list[Column]:
    """What each labeler says of a candidate: 2 personal, 1 no opinion, 0 not personal."""
    near = F.lower(before)
    size = F.length(value)
    if kind == "secret":
        form = F.when(value.rlike(r"^(?:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{64})$"), 2).otherwise(1)
    else:
        form = F.when(F.length(_digits(value)).between(13, 19), 2).otherwise(0)
    variety = F.length(F.regexp_replace(value, r"(.)(?=.*\1)", ""))
    return [
        form,
        listed(kind, value),
        F.when(size > 64, 1).when(variety >= 6, 2).when(variety <= 3, 0).otherwise(1),
        F.when(near.rlike(rf"\b(?:{'|'.join(TELLING_WORDS)})\b"), 2).otherwise(1),
        F.when(near.rlike(rf"\b(?:{'|'.join(PUBLIC_WORDS)})\b[^a-z]*$"), 0).when(near.rlike(r"[=:]\s*[\"']?$"), 2).otherwise(1),
    ]


def features(kind: str, before: Column, value: Column) -> list[Column]:
    """The span classifier's features, as small numbers from 0."""
    letters = F.length(F.regexp_replace(value, "[^A-Za-z]", ""))
    return [
        F.lit(int(kind == "secret")),
        F.least(F.floor(F.length(value) / 6), F.lit(7)).cast("int"),
        F.when(before.rlike(r"[\"'=:]\s*$"), 0).when(before.rlike(r"\s$"), 1).when(before == "", 2).otherwise(3),
        F.when(letters == 0, 0).when(letters * 2 < F.length(value), 1).otherwise(2),
        listed(kind, value),
    ]


def estimate(patterns: dict[tuple, int]) -> dict[tuple, float]:
    """How likely each pattern of votes is personal, by expectation-maximisation.

    Starts from the mean vote, then alternates between the labelers' hit rates
    and the patterns' odds.
    """
    odds = {p: min(0.9, max(0.1, sum(p[1:]) / (2 * len(p[1:])))) for p in patterns}
    for _ in range(ROUNDS):
        said = defaultdict(lambda: [0.5, 0.5])  # of each labeler and vote: weight among not personal, personal
        all_of = [1.5, 1.5]
        for p, n in patterns.items():
            for y, share in enumerate((1 - odds[p], odds[p])):
                all_of[y] += n * share
                for labeler, vote in enumerate(p[1:]):
                    said[labeler, vote][y] += n * share
        for p in patterns:
            score = [math.log(all_of[y]) + sum(math.log(said[x][y] / all_of[y]) for x in enumerate(p[1:])) for y in (0, 1)]
            odds[p] = 1 / (1 + math.exp(max(-500, min(500, score[0] - score[1]))))
    return odds


def train(docs: DataFrame) -> list[list[float]]:
    """Log-odds of every feature value, from all candidates in ``docs``; the first list holds the prior."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))

    def described(kind: str) -> Column:
        def one(x: Column) -> Column:
            b, v = x["before"], x["value"]
            columns = [F.lit(kind), *votes(kind, b, v), *features(kind, b, v)]
            return F.struct(*(c.alias(f"_{i}") for i, c in enumerate(columns)))

        def wanted(x: Column) -> Column:
            own = _is_candidate(kind, x["before"], x["value"])
            return own if kind == "secret" else own & ~_holds("card", x["value"])

        return F.transform(F.filter(matches(text, "secret" if kind == "secret" else "card"), wanted), one)

    seen = docs.select(F.explode(F.concat(described("number"), described("secret"))).alias("x")).select("x.*")
    counts = {tuple(r)[:-1]: r["count"] for r in seen.groupBy(seen.columns).count().collect()}
    by_votes = defaultdict(int)
    for row, n in counts.items():
        by_votes[row[: 1 + LABELERS]] += n
    odds = estimate(by_votes)
    weight = [[[1.0, 1.0] for _ in range(n)] for n in FEATURES]
    total = [1.0, 1.0]
    for row, n in counts.items():
        p = odds[row[: 1 + LABELERS]]
        for y, share in enumerate((1 - p, p)):
            total[y] += n * share
            for f, value in zip(weight, row[1 + LABELERS :]):
                f[value][y] += n * share
    return [[math.log(total[1] / total[0])]] + [[math.log(v[1] / total[1]) - math.log(v[0] / total[0]) for v in f] for f in weight]


def _accepted(model: list[list[float]], kind: str, before: Column, value: Column) -> Column:
    score = F.lit(model[0][0])
    for weights, feature in zip(model[1:], features(kind, before, value)):
        score = score + F.get(F.array(*map(F.lit, weights)), feature)
    return score > 0


def _verdict(model: list[list[float]], kind: str, before: Column, value: Column) -> Column:
    """The kind of personal data that a match is, or null."""
    if kind == "secret":
        return F.when(_is_candidate(kind, before, value) & _accepted(model, kind, before, value), "secret")
    found = F.when(_holds(kind, value), kind)
    if kind == "card":
        found = found.when(_is_candidate("number", before, value) & _accepted(model, "number", before, value), "number")
    return found


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with ``spans``: structs of ``start``, ``rank``, ``end`` and ``kind``, in order.

    Positions count code points from 0; ``end`` is exclusive. A column ``spans`` is
    replaced. Null and empty texts have no span, an empty table gives an empty result and
    texts of any length are read whole. Spans of different kinds may overlap.
    """
    model = train(docs)
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    kinds = F.array(*map(F.lit, KINDS))
    empty = F.array().cast("array<struct<start:int,rank:int,end:int,kind:string>>")

    def spans(pattern: str) -> Column:
        def placed(m: Column) -> Column:
            def one(x: Column, start: Column) -> Column:
                kind = _verdict(model, pattern, x["before"], x["value"])
                return F.struct(
                    start.alias("start"),
                    F.array_position(kinds, kind).cast("int").alias("rank"),
                    (start + F.length(x["value"])).alias("end"),
                    kind.alias("kind"),
                )

            return F.when(
                F.size(m) > 0, F.filter(F.zip_with(m, _starts(m), one), lambda s: s["kind"].isNotNull())
            ).otherwise(empty)

        return let(matches(text, pattern), placed)

    return docs.withColumn("spans", F.sort_array(F.concat(*map(spans, PATTERNS))))


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced by its kind, like ``[EMAIL]``; ``n_chars`` follows if there.

    A null text stays null and an empty one empty; repeated rows and an empty table stay as they are.
    """
    model = train(docs)

    def without(text: Column, pattern: str) -> Column:
        def replaced(m: Column) -> Column:
            def one(x: Column, gap: Column) -> Column:
                kind = _verdict(model, pattern, x["before"], x["value"])
                return F.concat(gap, F.coalesce(F.concat(F.lit("["), F.upper(kind), F.lit("]")), x["value"]))

            gaps = F.split(text, PATTERNS[pattern], -1)
            whole = let(
                gaps,
                lambda g: F.concat(
                    F.array_join(F.zip_with(m, F.slice(g, F.lit(1), F.size(m)), one), ""), F.element_at(g, -1)
                ),
            )
            return F.when(F.size(m) > 0, whole).otherwise(text)

        return let(matches(text, pattern), replaced)

    def step(text: Column, pattern: str) -> Column:
        return let(text, lambda t: without(t, pattern))

    clean = F.col("text").cast("string")
    for pattern in ("email", "ip", "phone", "card", "secret"):
        clean = step(clean, pattern)
    out = docs.withColumn("text", F.when(F.col("text").isNotNull(), clean))
    return out.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else out


def mark_personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count and list the personal data of every document."""

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    fixed = F.filter("spans", lambda s: s["rank"] <= 4)
    return find_personal_data(read_table(spark, base_dir, "documents")).select(
        "doc_id",
        *map(number, KINDS[:4]),
        F.sha2(F.encode(joined(fixed), "UTF-8"), 256).alias("base_sha256"),
        joined(F.col("spans")).alias("spans"),
    )
