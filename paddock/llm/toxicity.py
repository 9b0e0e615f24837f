"""Toxic texts by class-conditional Kneser-Ney models over character sequences.

Sequences of up to five characters are counted in toxic and in ordinary texts.
Each model discounts its counts and backs off to shorter sequences; both end at
the same model of three characters, counted over every document, so that what
neither class has seen weighs alike on both sides. The shared model cancels out
there, so only its values for sequences of labelled texts leave the executors. A text's score compares its two
log-likelihoods per character, over the whole text and in its most toxic
stretch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.tables import corpus_table, stored
from paddock.llm.tokens import batches_of_texts, runs_of_texts

ORDER = 5
CHAR_BITS = 12
#: Code points below this are one unit of ``CHAR_BITS``; the others, up to 0x10FFFF, take two.
ONE_UNIT = (1 << CHAR_BITS) - (0x110000 >> CHAR_BITS)
DISCOUNT = 0.75
#: Characters in the stretch whose mean is compared beside the whole text's.
STRETCH = 12
#: Labelled texts of each class that the class models and the final weights are fitted on, at most.
TEXTS_PER_CLASS = 30_000
#: Sequences of a text that are scored at once, to bound memory.
SEQUENCES_AT_ONCE = 1 << 20


def units(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The text's characters as units of ``CHAR_BITS``, none alike for two characters, and where each character's begin.

    Alphabets take one unit a character; Chinese characters and emoji take two, their high bits first.
    """
    codes = np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.int64)
    wide = codes >= ONE_UNIT
    begins = np.arange(len(codes)) + np.cumsum(wide) - wide
    out = np.zeros(len(codes) + wide.sum(), np.int64)
    out[begins] = np.where(wide, ONE_UNIT + (codes >> CHAR_BITS), codes)
    out[begins[wide] + 1] = codes[wide] & ((1 << CHAR_BITS) - 1)
    return out, begins


def sequences(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """All sequences of ``ORDER`` units of the texts as packed integers, and where each text's begin.

    Letters are in lower case, white space is one space, and five spaces go
    before each text, so that even an empty one has a sequence.
    """
    clean = [" " * ORDER + " ".join((text or "").lower().split()) + " " for text in texts]
    codes, begins = units("".join(clean) + " " * (ORDER - 1))
    packed = np.zeros(len(codes) - ORDER + 1, np.int64)
    for i in range(ORDER):
        packed = (packed << CHAR_BITS) | codes[i : i + len(packed)]
    return packed, begins[np.cumsum([0, *map(len, clean[:-1])])]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Partial counts of sequences in toxic, ordinary and all texts of each batch."""
    for batch in batches:
        for labels, texts in batches_of_texts(batch.column(0), batch.column(1)):
            packed, starts = sequences(texts)
            label = np.repeat(np.array([-1 if x is None else x for x in labels]), np.diff(np.append(starts, len(packed))))
            grams, place = np.unique(packed, return_inverse=True)
            toxic, ordinary = (np.bincount(place[label == x], minlength=len(grams)) for x in (1, 0))
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (grams, toxic, ordinary)], names=["gram", "toxic", "ordinary"])


def _share(keys: np.ndarray, amounts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys and the sum of each one's amounts, a column per class."""
    distinct, place = np.unique(keys, return_inverse=True)
    return distinct, np.stack([np.bincount(place, column, len(distinct)) for column in amounts.T], axis=1)


def _look_up(keys: np.ndarray, rows: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The row of each wanted key, zeros where ``keys`` (ascending) lacks it."""
    if not len(keys):
        return np.zeros((len(wanted), rows.shape[1]))
    place = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return rows[place] * (keys[place] == wanted)[:, None]


def _last(units: int, sequence: str) -> Column:
    return F.col(sequence).bitwiseAND(F.lit((1 << units * CHAR_BITS) - 1))


def shared_model(counts: DataFrame) -> DataFrame:
    """``likely``: P(last unit | the two before it) over all texts, for each ``triple`` of units in a labelled text.

    ``counts`` has one row per ``gram`` of ``ORDER`` units in any text, with its
    occurrences in ``toxic`` and ``ordinary`` ones. A triple weighs as much as
    there are different grams that end in it.
    """
    labelled = F.bool_or(F.col("toxic") + F.col("ordinary") > 0).alias("labelled")
    triples = stored(counts.groupBy(_last(3, "gram").alias("triple")).agg(F.count("*").alias("found"), labelled), "shared-triples")
    context, pair, middle = F.shiftright("triple", CHAR_BITS), _last(2, "triple"), F.shiftright("pair", CHAR_BITS)
    contexts = triples.groupBy(context.alias("context")).agg(F.sum("found").alias("total"), F.count("*").alias("kinds"))
    pairs = triples.groupBy(pair.alias("pair")).agg(F.sum("found").alias("pair_found"))
    middles = pairs.groupBy(middle.alias("middle")).agg(F.sum("pair_found").alias("middle_found"))
    wanted = triples.filter("labelled").withColumns({"context": context, "pair": pair}).withColumn("middle", middle)
    after_one = F.col("pair_found") / F.col("middle_found")
    likely = (F.col("found") - DISCOUNT + DISCOUNT * F.col("kinds") * after_one) / F.col("total")
    return wanted.join(contexts, "context").join(pairs, "pair").join(middles, "middle").select("triple", likely.alias("likely"))


class ClassModels:
    """Interpolated Kneser-Ney models of two classes, with a shared one of three characters below."""

    def __init__(self, grams: np.ndarray, counts: np.ndarray, triples: np.ndarray, likely: np.ndarray):
        """``counts`` has a column per class; ``likely`` is the shared model's value for each triple that ends a gram."""
        order = np.argsort(triples)
        self.triples = triples[order], likely[order, None]
        self.orders = []
        for order in range(ORDER, 2, -1):
            contexts, sums = _share(grams >> CHAR_BITS, np.column_stack((counts, counts > 0)))
            self.orders.insert(0, (order, grams, counts.astype(np.float32), contexts, sums.astype(np.float32)))
            grams, counts = _share(grams & ((1 << CHAR_BITS * (order - 1)) - 1), counts > 0)

    @staticmethod
    def _interpolated(own: np.ndarray, likely: np.ndarray, known: np.ndarray, counts: np.ndarray, contexts: np.ndarray, sums: np.ndarray) -> np.ndarray:
        """Discounted shares of the sequences ``own``, with what the discount leaves dealt out as ``likely`` says."""
        found = _look_up(contexts, sums, own >> CHAR_BITS)
        total, kinds = np.split(found, 2, axis=1)
        discounted = np.maximum(_look_up(known, counts, own) - DISCOUNT, 0)
        return np.where(total > 0, (discounted + DISCOUNT * kinds * likely) / np.maximum(total, 1), likely)

    def shared(self, grams: np.ndarray) -> np.ndarray:
        """P(last character | the two before it) over all texts; 1 where it would cancel out, as neither class has the three."""
        likely = _look_up(*self.triples, grams & ((1 << 3 * CHAR_BITS) - 1))
        return np.where(likely > 0, likely, 1.0)

    def log_ratio(self, grams: np.ndarray) -> np.ndarray:
        """log P(last character | others) in the first class minus that in the second."""
        likely = self.shared(grams).repeat(2, axis=1)
        for order, known, counts, contexts, sums in self.orders:
            likely = self._interpolated(grams & ((1 << CHAR_BITS * order) - 1), likely, known, counts, contexts, sums)
        return np.log(likely[:, 0] / likely[:, 1])


def text_features(texts: list[str | None], models: ClassModels) -> np.ndarray:
    """Per text: mean log ratio per character, and the highest mean of any stretch."""
    packed, starts = sequences(texts)
    ratio = np.empty(len(packed))
    for i in range(0, len(packed), SEQUENCES_AT_ONCE):
        distinct, place = np.unique(packed[i : i + SEQUENCES_AT_ONCE], return_inverse=True)
        ratio[i : i + SEQUENCES_AT_ONCE] = models.log_ratio(distinct)[place]
    sizes = np.diff(np.append(starts, len(ratio)))
    sums = np.append(0, np.cumsum(ratio))
    stretch_starts = np.maximum(np.arange(1, len(sums)) - STRETCH, np.repeat(starts, sizes))
    stretch = (sums[1:] - sums[stretch_starts]) / STRETCH
    return np.stack((np.add.reduceat(ratio, starts) / sizes, np.maximum.reduceat(stretch, starts)), axis=1)


def logistic_fit(features: np.ndarray, labels: np.ndarray, penalty: float = 1e-2, steps: int = 30) -> np.ndarray:
    """Weights of a logistic regression, the intercept last, by Newton's method."""
    x = np.column_stack((features, np.ones(len(features))))
    weights = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (p - labels) + penalty * weights
        weights -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty * np.eye(len(weights)), slope)
    return weights


def toxicity_model(docs: DataFrame, labels: DataFrame) -> Callable[[Column], Column]:
    """Fit the models and return a function from a text column to its toxicity (0 to 1, higher: more likely toxic).

    ``labels`` has ``doc_id`` and ``toxic`` (1, 0, or NULL, which is ignored) for
    the rows to learn from; at most ``TEXTS_PER_CLASS`` of each class, chosen by
    hash, are used: four fifths for the class models, one fifth for the weights
    of the two comparisons, whose intercept is then set for the classes' true shares. Without labels of both kinds in either part every
    score is 0. NULL texts count as empty, very long ones whole, and repeated
    rows each time.
    """
    sizes = {r["toxic"]: r["count"] for r in labels.filter("toxic IN (0, 1)").groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return lambda text: F.lit(0.0)
    toxic, ordinary = (
        labels.filter(F.col("toxic") == x).select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "doc_id").limit(TEXTS_PER_CLASS) for x in (1, 0)
    )
    chosen = toxic.union(ordinary)
    shift = np.log(sizes[1] / sizes[0]) - np.log(min(sizes[1], TEXTS_PER_CLASS) / min(sizes[0], TEXTS_PER_CLASS))
    chosen = stored(chosen.withColumn("weighing", F.pmod(F.xxhash64(F.lit(5), "doc_id"), F.lit(5)) == 0), "toxicity-labels")
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id", "left")
    counted = texts.select(F.when(~F.col("weighing"), F.col("toxic")).cast("int").alias("toxic"), "text").mapInArrow(_count, "gram long, toxic long, ordinary long")
    counts = stored(counted.groupBy("gram").agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary")), "sequence-counts")
    seen = counts.filter("toxic + ordinary > 0").selectExpr("gram", "CAST(toxic AS INT)", "CAST(ordinary AS INT)").orderBy("gram").toPandas()
    shared = shared_model(counts).toPandas()
    models = docs.sparkSession.sparkContext.broadcast(
        ClassModels(seen["gram"].to_numpy(), seen[["toxic", "ordinary"]].to_numpy(), shared["triple"].to_numpy(), shared["likely"].to_numpy())
    )

    @F.pandas_udf("struct<whole:double,stretch:double>")
    def features(texts: pd.Series) -> pd.DataFrame:
        parts = [text_features(some, models.value) for some in runs_of_texts(texts.tolist())]
        return pd.DataFrame(np.concatenate([np.empty((0, 2)), *parts]), columns=["whole", "stretch"])

    known = texts.filter("weighing").select(features("text").alias("f"), "toxic").select("f.*", "toxic").toPandas()
    if known["toxic"].nunique() < 2 or not (seen["toxic"].any() and seen["ordinary"].any()):
        return lambda text: F.lit(0.0)
    weights = logistic_fit(known[["whole", "stretch"]].to_numpy(), known["toxic"].to_numpy())
    weights[2] += shift

    @F.pandas_udf("double")
    def toxicity(texts: pd.Series) -> pd.Series:
        parts = [text_features(some, models.value) @ weights[:2] + weights[2] for some in runs_of_texts(texts.tolist())]
        return pd.Series(1 / (1 + np.exp(-np.clip(np.concatenate([np.empty(0), *parts]), -500, 500))))

    return toxicity


def fold(doc_id: str, folds: int) -> Column:
    """The document's fold for held-out tests: CRC-32 of the id as text, modulo ``folds``."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of four of five folds."""
    labels = corpus_table(spark, folder, "labels").filter(fold("doc_id", 5) != 0)
    docs = corpus_table(spark, folder, "documents")
    scores = stored(docs.select("doc_id", toxicity_model(docs, labels)(F.col("text")).alias("score")), "toxicity-scores")
    return scores.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
