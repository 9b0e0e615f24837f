"""Phrases whose words occur together more often than apart, mined set by set.

The words of all texts form a relation of occurrences, sorted by piece and
position and stored in blocks of whole texts. Each round drops occurrences of
rare phrases (a semi-join), joins the rest with their neighbours in the same
piece (a merge join, as both sides are sorted alike), and counts the longer
phrases that this gives. Only frequent ones are extended again.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import count as numbers_from

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.llm.tables import corpus_table, stored, text_or_empty
from paddock.llm.tokens import text_runs

#: A-Z in lower case, and every mark that ends a piece as a byte that no UTF-8 text holds.
LETTERS = bytes(range(256)).lower().translate(bytes.maketrans(b".,;:!?\n\x0b\x0c\r", b"\xff" * 10))
#: Characters in a block of the occurrence relation, at most (or one longer text).
CHARACTERS = 3_000_000
#: Slots of the filter that stands for a set of frequent phrases, 64 bits each: 16 MB whatever the corpus.
FILTER_SLOTS = 1 << 21

OCCURRENCES = "lang string, width long, phrases binary, codes binary"
WORDS = f"{OCCURRENCES}, words array<string>, counts array<long>"


def numbered_words(texts: list[str]) -> tuple[list[bytes], np.ndarray]:
    """Distinct words, and the number of the word at every place, from 1; the places between pieces hold 0."""
    number: dict[bytes, int] = {b"\xff": 0}
    flat = b" \xff ".join([text.encode().translate(LETTERS) for text in texts]).replace(b"\xff", b" \xff ").split()
    for word in set(flat).difference(number):
        number[word] = len(number)
    return list(number)[1:], np.fromiter(map(number.__getitem__, flat), np.int64, len(flat))


def packed(numbers: np.ndarray) -> list:
    """The numbers' width in bytes, 2 or 4, and the numbers."""
    width = 2 if numbers.max(initial=0) < 1 << 16 else 4
    return [width, numbers.astype(f"<u{width}").tobytes()]


def word_occurrences(docs: DataFrame, salt: str = "") -> DataFrame:
    """Blocks of the occurrence relation of single words, with the words and their counts.

    ``codes`` has the 64-bit hash of each of ``words`` with ``salt`` behind it;
    ``phrases`` has the number of the word at every place, 0 where there is none.
    """
    from xxhash import xxh64_intdigest

    end = salt.encode()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some, texts in text_runs(batch, CHARACTERS, rows=1000):
                langs = np.array(some.to_pylist(), object)
                for lang in dict.fromkeys(langs):
                    run = [text for text, of in zip(texts, langs, strict=True) if of == lang]
                    words, phrases = numbered_words(run)
                    codes = np.array([xxh64_intdigest(word + end, 42) for word in words], np.uint64)
                    counts = np.bincount(phrases, minlength=len(words) + 1)[1:]
                    row = [lang, *packed(phrases), codes.tobytes()]
                    lists = pa.array([words], pa.list_(pa.binary())).cast(pa.list_(pa.string())), pa.array([counts])
                    yield pa.RecordBatch.from_arrays([*(pa.array([x]) for x in row), *lists], names=["lang", "width", "phrases", "codes", "words", "counts"])

    return docs.select("lang", "text").mapInArrow(read, WORDS)


def _bits(lang: str, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The filter slot of each phrase (a row of word codes) and its three bits there."""
    from xxhash import xxh64_intdigest

    key = np.full(len(codes), xxh64_intdigest(lang), np.uint64)
    for column in codes.T:
        key = (key ^ column) * np.uint64(0x9E3779B97F4A7C15)
        key ^= key >> np.uint64(29)
    mask = np.zeros(len(codes), np.uint64)
    for shift in (0, 6, 12):
        mask |= np.uint64(1) << ((key >> np.uint64(shift)) & np.uint64(63))
    return ((key >> np.uint64(20)) % np.uint64(FILTER_SLOTS)).astype(np.int64), mask


def phrase_filter(frequent: DataFrame, length: int) -> Broadcast:
    """A filter that holds every frequent phrase, and few others, in a fixed number of bits."""
    names = [f"w{i}" for i in range(length)]

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch.column(0).to_numpy(zero_copy_only=False)
            codes = np.column_stack([batch.column(i + 1).to_numpy().view(np.uint64) for i in range(length)])
            for lang in dict.fromkeys(langs):
                slots, masks = _bits(lang, codes[langs == lang])
                yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(masks.view(np.int64))], names=["slot", "mask"])

    marked = frequent.select("lang", *names).mapInArrow(mark, "slot long, mask long").groupBy("slot").agg(F.bit_or("mask").alias("mask")).toArrow()
    bits = np.zeros(FILTER_SLOTS, np.uint64)
    bits[marked["slot"].to_numpy()] = marked["mask"].to_numpy().view(np.uint64)
    return frequent.sparkSession.sparkContext.broadcast(bits)


def _rows(batch: pa.RecordBatch) -> Iterator[dict]:
    """The blocks in a batch, one at a time."""
    for i in range(batch.num_rows):
        yield batch.slice(i, 1).to_pylist()[0]


def _extended(row: dict, length: int, frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One block's occurrences of phrases one word longer: the phrase number at every place, from 1, and each one's codes and count.

    Occurrences of rare phrases go first; the others meet the one at the next
    place, whose last word is added.
    """
    phrases = np.frombuffer(row["phrases"], f"<u{row['width']}").astype(np.int64)
    codes = np.frombuffer(row["codes"], np.uint64).reshape(-1, length)
    slots, masks = _bits(row["lang"], codes)
    phrases *= np.append(False, (frequent[slots] & masks) == masks)[phrases]
    met = np.flatnonzero((phrases[:-1] > 0) & (phrases[1:] > 0))
    pairs, number, counts = np.unique(phrases[met] * (len(codes) + 1) + phrases[met + 1], return_inverse=True, return_counts=True)
    first, second = np.divmod(pairs, len(codes) + 1)
    longer = np.zeros_like(phrases)
    longer[met] = number + 1
    return longer, np.column_stack((codes[first - 1], codes[second - 1, -1])), counts


def extended_counts(occurrences: DataFrame, length: int, frequent: Broadcast) -> DataFrame:
    """Every phrase of ``length + 1`` words made of frequent ones: ``lang``, codes ``w0``, ``w1``, ... and its count ``f``."""
    names = [f"w{i}" for i in range(length + 1)]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in _rows(batch):
                _, codes, counts = _extended(row, length, frequent.value)
                columns = [pa.array(column.view(np.int64)) for column in codes.T.copy()]
                yield pa.RecordBatch.from_arrays([pa.array([row["lang"]] * len(codes), pa.string()), *columns, pa.array(counts)], names=["lang", *names, "f"])

    schema = ", ".join(["lang string", *(f"{name} long" for name in names), "f long"])
    return occurrences.select("lang", "width", "phrases", "codes").mapInArrow(count, schema).groupBy("lang", *names).agg(F.sum("f").alias("f"))


def extended_occurrences(occurrences: DataFrame, length: int, frequent: Broadcast, longer_frequent: Broadcast) -> DataFrame:
    """The occurrence relation of frequent phrases of ``length + 1`` words."""
    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in _rows(batch):
                phrases, codes, _ = _extended(row, length, frequent.value)
                slots, masks = _bits(row["lang"], codes)
                known = (longer_frequent.value[slots] & masks) == masks
                number = np.append(0, np.cumsum(known) * known)
                out = [row["lang"], *packed(number[phrases]), codes[known].tobytes()]
                yield pa.RecordBatch.from_arrays([pa.array([x]) for x in out], names=["lang", "width", "phrases", "codes"])

    return occurrences.select("lang", "width", "phrases", "codes").mapInArrow(extend, OCCURRENCES)


def counted_words(docs: DataFrame, least: int) -> tuple[DataFrame, DataFrame]:
    """The stored occurrences of single words in ``lang`` and ``text``, and each word's code ``w0`` and count ``f``.

    Should a frequent word share its code with another, all are coded anew.
    """
    for tries in numbers_from():
        salt = " " * tries
        occurrences = stored(word_occurrences(docs, salt), "word-occurrences")
        each = occurrences.select("lang", F.inline(F.arrays_zip("words", "counts"))).groupBy("lang", F.col("words").alias("phrase"))
        counts = stored(each.agg(F.sum("counts").alias("f")), "word-counts").withColumn("w0", F.xxhash64(F.concat("phrase", F.lit(salt))))
        coded = counts.groupBy("w0").agg(F.max("f").alias("f"), F.min("phrase").alias("one"), F.max("phrase").alias("other"))
        if coded.filter((F.col("f") >= least) & (F.col("one") != F.col("other"))).isEmpty():
            return occurrences, counts


def frequent_phrases(docs: DataFrame, longest: int = 3, least: int = 10) -> tuple[DataFrame, DataFrame]:
    """All phrases of up to ``longest`` words that occur ``least`` times or more in a language, and the languages' sizes.

    The first table has ``lang``, ``phrase`` (words joined by spaces), ``length``
    and ``f``; the second ``lang`` and ``n``, the number of all word occurrences.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), text_or_empty("text").alias("text"))
    occurrences, counts = counted_words(texts, least)
    words = frequent = counts.filter(F.col("f") >= least)
    found = [words.select("lang", "phrase", F.lit(1).alias("length"), "f")]
    known = phrase_filter(words, 1)
    for length in range(1, longest):
        longer = extended_counts(occurrences, length, known).filter(F.col("f") >= least)
        frequent = stored(longer, "frequent-phrases")
        named = frequent
        for i in range(length + 1):
            named = named.join(words.select("lang", F.col("w0").alias(f"w{i}"), F.col("phrase").alias(f"word{i}")), ["lang", f"w{i}"])
        phrase = F.concat_ws(" ", *(f"word{i}" for i in range(length + 1)))
        found.append(named.select("lang", phrase.alias("phrase"), F.lit(length + 1).alias("length"), "f"))
        if length + 1 < longest:
            longer_known = phrase_filter(frequent, length + 1)
            occurrences = stored(extended_occurrences(occurrences, length, known, longer_known), "phrase-occurrences")
            known = longer_known
    return stored(reduce(DataFrame.unionByName, found), "phrases"), counts.groupBy("lang").agg(F.sum("f").alias("n"))


def collocations(docs: DataFrame, longest: int = 3, least: int = 10, covered_percent: int = 50, most: int = 2000) -> DataFrame:
    """The ``most`` strongest collocations of every language.

    A phrase that occurs a times is cut after each of its words; with l and r
    occurrences of the two parts the cut scores floor(1,000,000 a a / (l r)), and
    the lowest-scoring cut counts (ties: the first). Phrases that lie inside a
    longer one which has at least ``covered_percent`` of their occurrences are
    left out. Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``
    (word occurrences of the language) and ``score``.

    Words are runs of anything but spaces and tabs within pieces that end at
    ``. , ; : ! ?`` or a line break, with A-Z in lower case. A NULL language is
    ``und``; NULL and empty texts hold no words; repeated rows count each time;
    an empty table gives no rows; other columns are ignored. Blocks of whole
    texts bound memory by the longest text.
    """
    phrases, sizes = frequent_phrases(docs, longest, least)
    candidates = phrases.filter("length > 1").withColumnRenamed("f", "a")
    cuts = candidates.withColumn("k", F.explode(F.expr("sequence(1, length - 1)"))).select(
        "*", F.expr("substring_index(phrase, ' ', k)").alias("first"), F.expr("substring_index(phrase, ' ', k - length)").alias("rest")
    )
    for part, name in (("first", "l"), ("rest", "r")):
        cuts = cuts.join(phrases.select("lang", F.col("phrase").alias(part), F.col("f").alias(name)), ["lang", part])
    score = F.expr("(1000000 * CAST(a AS DECIMAL(38, 0)) * a) div (CAST(l AS DECIMAL(38, 0)) * r)")
    lowest = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    inner = F.expr("""flatten(transform(sequence(2, length - 1), n -> transform(sequence(1, length - n + 1),
        i -> array_join(slice(split(phrase, ' '), i, n), ' '))))""")
    inside = candidates.filter("length > 2").select("lang", F.explode(inner).alias("phrase"), F.col("a").alias("longer")).groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    free = lowest.join(inside, ["lang", "phrase"], "left").filter(F.coalesce(100 * F.col("longer") < covered_percent * F.col("a"), F.lit(True)))
    best = F.col("cut.score").desc(), F.col("a").desc(), F.col("phrase")
    # A language may hold most phrases: each of its parts names its best first.
    parts = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(64)))
    ranked = free
    for group in (parts, Window.partitionBy("lang")):
        ranked = ranked.withColumn("rank", F.row_number().over(group.orderBy(*best))).filter(F.col("rank") <= most)
    return ranked.join(sizes, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 strongest phrases of two or three words in every language of all documents."""
    return collocations(corpus_table(spark, folder, "documents"))
