"""Secrets in texts: known credential formats and strings of high entropy."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.tables import corpus_table, text_or_empty

#: Kinds of known formats in report order: pattern, the group whose length counts, and its least length.
FORMATS = {
    "assign": (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}

#: Candidate strings for the entropy test: long runs of key characters that hold a digit.
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])[A-Za-z0-9+/_=-]{20,}"


@dataclass(frozen=True)
class CharacterClass:
    """Strings made of ``alphabet`` alone are suspect from ``least_bits`` per character on, in any window."""

    alphabet: str
    least_bits: float


#: From the narrowest alphabet to the widest; a candidate belongs to the first that covers it.
#: Fewer symbols give less entropy: 20 random digits have about 3.0 bits each, 20 of a-z and 0-9 about 3.8.
CLASSES = (
    CharacterClass("0123456789", 2.5),
    CharacterClass("0123456789abcdef", 3.1),
    CharacterClass("0123456789ABCDEF", 3.1),
    CharacterClass("abcdefghijklmnopqrstuvwxyz0123456789", 3.4),
    CharacterClass("ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789", 3.4),
    CharacterClass("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-", 3.8),
)

#: Harmless strings that look random: UUIDs, integrity hashes, placeholders and alphabets.
ALLOWED = (
    r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$",
    r"^sha(256|384|512)[-_]",
    r"(?i)example|placeholder|your[-_]|changeme",
    r"(?i)abcdefgh|0123456789",
)


def _spans(text: Column, kind: str, order: int, pattern: str) -> Column:
    """All matches of ``pattern`` as structs (start, order, end, kind, value), in code points.

    The text between matches gives the positions: each match starts where the
    gaps and matches before it end.
    """
    empty = "array<struct<start:int,order:int,end:int,kind:string,value:string>>"
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pairs = F.zip_with(F.split(text, pattern, -1), matches, lambda gap, value: F.struct(gap.alias("gap"), value.alias("value")))

    def step(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["gap"])
        end = start + F.coalesce(F.length(pair["value"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(order).alias("order"), end.alias("end"), F.lit(kind).alias("kind"), pair["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(state["found"], F.array(span)).alias("found"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast(empty).alias("found"))
    located = F.aggregate(pairs, start, step, lambda state: state["found"])
    found = F.filter(located, lambda span: span["value"].isNotNull())
    return F.when(F.size(matches) > 0, found).otherwise(F.array().cast(empty))


def _known_spans(text: Column, kind: str, order: int) -> Column:
    """Matches of one known format that are long enough."""
    pattern, group, least = FORMATS[kind]
    return F.filter(
        _spans(text, kind, order, pattern),
        lambda span: F.length(F.regexp_extract(span["value"], pattern, group)) >= least,
    )


def _n_log_n(n: Column) -> Column:
    return F.when(n > 0, n * F.log2(n)).otherwise(0.0)


def highest_window_entropy(value: Column, alphabet: str, window: int = 20) -> Column:
    """The highest Shannon entropy, in bits per character, of any ``window`` characters in a row.

    The counts of the window's characters and the sum of n log n follow the
    window: one character enters and one leaves at each step. Shorter strings
    have no window and give 0.
    """
    def step(state: Column, moved: Column) -> Column:
        entering, leaving = moved["entering"], moved["leaving"]
        rows_in = F.element_at(state["counts"], entering)
        left = F.when(leaving == entering, rows_in + 1).otherwise(F.get(state["counts"], leaving - 1))
        total = state["total"] + _n_log_n(rows_in + 1) - _n_log_n(rows_in)
        total = F.when(leaving > 0, total + _n_log_n(left - 1) - _n_log_n(left)).otherwise(total)
        bits = F.when(state["seen"] + 1 >= window, math.log2(window) - total / window).otherwise(0.0)
        counts = F.transform(state["counts"], lambda n, j: n + (j + 1 == entering).cast("int") - (j + 1 == leaving).cast("int"))
        return F.struct((state["seen"] + 1).alias("seen"), counts.alias("counts"), total.alias("total"), F.greatest(state["best"], bits).alias("best"))

    # The string as numbers of its characters in the alphabet, each beside the one that leaves the window.
    characters = F.transform(F.filter(F.split(value, ""), lambda c: c != ""), lambda c: F.instr(F.lit(alphabet), c))
    behind = F.concat(F.array_repeat(F.lit(0), window), characters)
    moves = F.zip_with(characters, F.slice(behind, F.lit(1), F.size(characters)), lambda e, l: F.struct(e.alias("entering"), l.alias("leaving")))
    start = F.struct(
        F.lit(0).alias("seen"), F.array_repeat(F.lit(0), len(alphabet)).alias("counts"), F.lit(0.0).alias("total"), F.lit(0.0).alias("best")
    )
    return F.aggregate(moves, start, step, lambda state: state["best"])


def _looks_random(value: Column, window: int) -> Column:
    out = F.lit(False)
    for kind in reversed(CLASSES):
        covered = F.length(F.translate(value, kind.alphabet, "")) == 0
        out = F.when(covered, highest_window_entropy(value, kind.alphabet, window) >= kind.least_bits).otherwise(out)
    return out


def secret_spans(text: Column, window: int = 20, allowed: tuple[str, ...] = ALLOWED) -> tuple[Column, Column]:
    """Spans of secrets in ``text``: those of known formats, and those found by entropy.

    Both are arrays of structs (start, order, end, kind, value) in text order;
    positions count code points, ends are exclusive. An entropy span never
    overlaps a span of a known format and matches no pattern in ``allowed``.
    NULL and empty texts have no spans.
    """
    text = text_or_empty(text)
    known = [_known_spans(text, kind, order) for order, kind in enumerate(FORMATS)]
    harmless = "|".join(f"({pattern})" for pattern in allowed) or "(?!)"
    random = F.filter(
        _spans(text, "entropy", len(FORMATS), CANDIDATE),
        lambda span: ~span["value"].rlike(harmless) & _looks_random(span["value"], window),
    )
    return F.array_sort(F.concat(*known)), random


def _described(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def scan_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Add to each id its arrays ``known`` and ``random`` of secret spans (see :func:`secret_spans`)."""
    known, random = secret_spans(F.col(text_col))
    return docs.select(id_col, known.alias("known"), random.alias("_random")).select(
        id_col,
        "known",
        F.filter("_random", lambda r: ~F.exists("known", lambda k: (k["start"] < r["end"]) & (k["end"] > r["start"]))).alias("random"),
    )


def secrets_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Number and place of secrets in every document, with a digest of the spans of known formats."""
    found = scan_documents(corpus_table(spark, folder, "documents"))

    def count(kind: str) -> Column:
        return F.size(F.filter("known", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *[count(kind) for kind in FORMATS],
        F.sha2(_described(F.col("known")), 256).alias("base_sha256"),
        _described(F.array_sort(F.concat("known", "random"))).alias("spans"),
    )
