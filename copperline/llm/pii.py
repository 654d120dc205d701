"""Personal data in text, by fixed patterns and by patterns learned from them.

Emails, IP addresses, card numbers and phone numbers have a form that can be
checked. Other identifiers do not, but they look like known ones or stand in
the same places. Learning starts from seeds: card numbers, and values assigned
to a name such as ``token``. They induce patterns: the word before a value
with the signs between, and the value's kind of characters and length. In turn
the patterns that mostly hold seeds vouch for their other values, and these for
further patterns. Patterns that end with a high confidence find identifiers no
seed has named.

All of it is built from column expressions.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from copperline.llm.graph import shared_table
from copperline.operators.joins import lookup_join

# Possessive quantifiers and lookbehinds find the same matches as the plain
# forms, in time proportional to the text and without deep recursion.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?+[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
IP_PARTS = r"^(?:0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{0,2})(?:\.|$)){4}$"
# A run of eight or more letters, digits and underscores with a digit in it.
VALUE = r"(?<![A-Za-z0-9_])(?=[A-Za-z_]{0,80}[0-9])[A-Za-z0-9_]{8,}+"
IDENTIFIER = "identifier"
SEED_NAMES = r"^(?:token|secret|password|passwd|apikey|api_key|key)\s*[=:]"

ROUNDS = 3
CONFIDENT = 0.5
# A value nothing is known about counts this much against a pattern.
DOUBT = 0.02
# A pattern needs this many trusted values, whatever the size of the corpus.
FEWEST_VALUES = 3


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` worked out once."""
    return F.element_at(F.transform(F.array(value), body), 1)


def digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def passes_luhn(number: Column) -> Column:
    """Whether a string of digits has a right check digit."""
    def add(total: Column, at: Column) -> Column:
        digit = F.substring(F.reverse(number), at, F.lit(1)).cast("int")
        doubled = digit * 2 - F.when(digit > 4, 9).otherwise(0)
        return total + F.when(at % 2 == 0, doubled).otherwise(digit)
    return F.aggregate(F.sequence(F.lit(1), F.length(number)), F.lit(0), add) % 10 == 0


def is_card(match: Column) -> Column:
    return let(digits(match), lambda d: F.when(F.length(d).between(13, 19), passes_luhn(d)).otherwise(False))


BASE_KINDS: dict[str, tuple[str, Callable[[Column], Column]]] = {
    "email": (EMAIL, lambda m: F.lit(True)),
    "ip": (IP, lambda m: m.rlike(IP_PARTS)),
    "card": (CARD, is_card),
    "phone": (PHONE, lambda m: F.length(digits(m)).between(9, 15)),
}


def in_chunks(items: Column) -> Column:
    """A list cut into about as many lists as each has items, so that work on
    pairs of items or of lists stays small however long the list is."""
    def cut(size: Column) -> Column:
        last = F.floor(F.greatest(F.size(items) - 1, F.lit(0)) / size).cast("int")
        return F.transform(F.sequence(F.lit(0), last), lambda k: F.slice(items, k * size + 1, size))
    return let(F.greatest(F.ceil(F.sqrt(F.size(items))), F.lit(1)).cast("int"), cut)


def sums_before(lengths: Column) -> Column:
    """What comes before each of a few lengths, then their total."""
    return F.aggregate(lengths, F.array(F.lit(0)), lambda sums, length: F.concat(
        sums, F.array(F.element_at(sums, -1) + length)))


def running_sums(lengths: Column) -> Column:
    """The sum of the lengths up to each one."""
    def add(chunks: Column) -> Column:
        starts = sums_before(F.transform(chunks, lambda sums: F.element_at(sums, -1)))
        return let(starts, lambda before: F.flatten(F.transform(chunks, lambda sums, k: F.transform(
            F.slice(sums, F.lit(2), F.size(sums)), lambda s: s + before[k]))))
    return let(F.transform(let(lengths, in_chunks), sums_before), add)


def pieces(text: Column, pattern: str) -> Column:
    """The text cut at the matches of ``pattern``: ``(before, match)``, where
    ``before`` is the text since the match before. The last one has no match."""
    return F.zip_with(F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
                      lambda before, match: F.struct(before.alias("before"), match.alias("match")))


def matches(text: Column, pattern: str) -> Column:
    """The matches of ``pattern`` as ``(match, before, start, stop)``: places
    count code points, ``stop`` exclusive."""
    def place(parts: Column) -> Column:
        lengths = F.transform(parts, lambda p: F.length(p["before"]) + F.length(p["match"]))
        return let(running_sums(lengths), lambda stops: F.transform(parts, lambda p, i: F.struct(
            p["match"].alias("match"), p["before"].alias("before"),
            (stops[i] - F.length(p["match"])).alias("start"), stops[i].alias("stop"))))
    return let(F.filter(pieces(text, pattern), lambda p: p["match"].isNotNull()), place)


def base_spans(text: Column, kind: str) -> Column:
    """``(kind, start, stop)`` of the valid matches of a base kind."""
    pattern, valid = BASE_KINDS[kind]
    return F.transform(F.filter(matches(text, pattern), lambda m: valid(m["match"])),
                       lambda m: F.struct(F.lit(kind).alias("kind"), m["start"].alias("start"), m["stop"].alias("stop")))


def cue(before: Column) -> Column:
    """The word before a value and up to four signs between them."""
    return F.lower(F.regexp_extract(F.right(before, F.lit(40)), r"([\p{L}_]+[^\p{L}\p{N}_]{0,4})$", 1))


def shape(value: Column) -> Column:
    """What characters a value has, and how many."""
    kind = F.when(value.rlike("^[0-9]+$"), "digits").when(value.rlike("^[0-9A-Fa-f]+$"), "hex").otherwise("mixed")
    return F.concat(kind, F.lit(" "), F.length(value).cast("string"))


@dataclass(frozen=True)
class LearnedPatterns:
    """Cues and shapes that stand for an identifier."""

    cues: tuple[str, ...] = ()
    shapes: tuple[str, ...] = ()

    def vouch_for(self, before: Column, value: Column) -> Column:
        """Whether a value is an identifier by one of the patterns."""
        return (cue(before).isin(*self.cues) if self.cues else F.lit(False)) | (
            shape(value).isin(*self.shapes) if self.shapes else F.lit(False))


def learn_patterns(docs: DataFrame, rounds: int = ROUNDS) -> LearnedPatterns:
    """Learn from all of ``docs (text)``.

    Every distinct value with its cue and shape links two patterns. In each
    round a pattern's confidence is the weight of its trusted values against
    that of all, and a value is trusted as much as the better of its
    patterns. No values, or no seeds among them, give no patterns."""
    found = docs.select(F.explode(matches(F.col("text"), VALUE)).alias("m"))
    values = found.select(F.col("m.match").alias("value"), cue(F.col("m.before")).alias("cue"))
    values = shared_table(values.distinct().select(
        "value", "cue", shape(F.col("value")).alias("shape"),
        (F.col("cue").rlike(SEED_NAMES) | F.col("value").rlike("^[0-9]+$") & is_card(F.col("value"))).alias("seed")),
        "values")
    scores: dict[str, DataFrame] = {}
    for _ in range(rounds):
        trusted, trust = values, F.col("seed").cast("double")
        for side, table in scores.items():
            trusted = lookup_join(trusted, table, side)
            trust = F.greatest(trust, F.coalesce(f"{side}_score", F.lit(0.0)))
        trusted = trusted.select("cue", "shape", trust.alias("trust"))
        scores = {side: shared_table(pattern_scores(trusted, side), f"{side}_scores") for side in ("cue", "shape")}
    best = {side: tuple(sorted(r[side] for r in table.where(F.col(f"{side}_score") >= CONFIDENT).collect()))
            for side, table in scores.items()}
    return LearnedPatterns(best.get("cue", ()), best.get("shape", ()))


def pattern_scores(trusted: DataFrame, side: str) -> DataFrame:
    """The confidence in each cue or shape that has enough trusted values."""
    sure = F.col("trust") >= CONFIDENT
    sums = trusted.where(F.col(side) != "").groupBy(side).agg(
        F.sum(F.when(sure, F.col("trust")).otherwise(0.0)).alias("yes"),
        F.sum(F.when(sure, 0.0).otherwise(DOUBT)).alias("no"))
    return sums.where(F.col("yes") >= FEWEST_VALUES).select(
        side, (F.col("yes") / (F.col("yes") + F.col("no"))).alias(f"{side}_score"))


def find_spans(docs: DataFrame, learned: LearnedPatterns) -> DataFrame:
    """``doc_id, base, learned`` for each row of ``docs (doc_id, text)``: lists
    of ``(kind, start, stop)``. Base spans come kind by kind, then by place;
    learned ones, by place, don't overlap any of them. A null text has none."""
    text = F.coalesce(F.col("text"), F.lit(""))
    found = docs.select(
        "doc_id", *[base_spans(text, kind).alias(kind) for kind in BASE_KINDS], matches(text, VALUE).alias("values"))
    found = found.select("doc_id", F.concat(*BASE_KINDS).alias("base"), "values")
    meet = lambda a, b: (a["start"] < b["stop"]) & (b["start"] < a["stop"])
    # Lists of base spans with the part of the text that each covers, so that a
    # value is only compared with spans near it.
    chunks = let(let(F.col("base"), in_chunks), lambda lists: F.transform(
        F.filter(lists, lambda spans: F.size(spans) > 0), lambda spans: F.struct(
            F.array_min(F.transform(spans, lambda s: s["start"])).alias("start"),
            F.array_max(F.transform(spans, lambda s: s["stop"])).alias("stop"), spans.alias("spans"))))
    free = let(chunks, lambda near: F.filter("values", lambda v: learned.vouch_for(v["before"], v["match"]) & ~F.exists(
        near, lambda chunk: meet(chunk, v) & F.exists(chunk["spans"], lambda b: meet(b, v)))))
    return found.select("doc_id", "base", F.transform(free, lambda v: F.struct(
        F.lit(IDENTIFIER).alias("kind"), v["start"].alias("start"), v["stop"].alias("stop"))).alias("learned"))


def replaced(text: Column, pattern: str, valid: Callable[[Column], Column], by: str) -> Column:
    """The text with ``by`` in place of the valid matches."""
    return F.array_join(F.transform(pieces(text, pattern), lambda p: F.concat(
        p["before"], F.when(p["match"].isNull(), "").when(valid(p), by).otherwise(p["match"]))), "")


def redact(text: Column, learned: LearnedPatterns) -> Column:
    """The text with each piece of personal data replaced by its kind in
    brackets, one kind after another; null stays null."""
    checks = {kind: (pattern, lambda m, valid=valid: valid(m["match"])) for kind, (pattern, valid) in BASE_KINDS.items()}
    checks[IDENTIFIER] = (VALUE, lambda m: learned.vouch_for(m["before"], m["match"]))
    for kind, (pattern, valid) in checks.items():
        text = let(text, lambda t: replaced(t, pattern, valid, f"[{kind}]"))
    return text
