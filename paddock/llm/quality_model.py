"""Text quality by a small convolutional network over bytes.

A text is covered by overlapping chunks of 512 bytes. Learned filters slide over
eight embedded bytes each and are max-pooled within a chunk; a hidden layer
turns the pooled values of each chunk into features, whose mean over all chunks
gives one probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.llm.tables import corpus_table, stored
from paddock.llm.tokens import batches_of_texts
from paddock.llm.toxicity import fold

HALF = 256  # a chunk is two halves in a row, and every half but the outer ones is in two chunks
WIDTH = 8
SHAPES = {"embedding": (256, 4), "filters": (4 * WIDTH, 32), "filter_bias": (32,), "hidden": (32, 16), "hidden_bias": (16,), "out": (16,), "out_bias": (1,)}
#: Labelled texts of each class that the network is fitted on, at most, and their bytes in all. Each is used whole.
TEXTS_PER_CLASS = 3000
BYTES_PER_CLASS = 24_000_000
#: Chunks whose responses are held in memory at once.
CHUNKS_AT_ONCE = 256


def padded(text: str | None) -> np.ndarray:
    """The text's bytes in rows of ``HALF``, zeros after the end, where a filter can still slide out."""
    raw = (text or "").encode()
    out = np.zeros(-(-(len(raw) + WIDTH) // HALF) * HALF, np.uint8)
    out[: len(raw)] = np.frombuffer(raw, np.uint8)
    return out.reshape(-1, HALF)


@dataclass
class Network:
    weights: dict[str, np.ndarray]

    @classmethod
    def random(cls, seed: int) -> Network:
        rng = np.random.default_rng(seed)
        scale = {name: 1.0 if name == "embedding" else (2 / shape[0]) ** 0.5 for name, shape in SHAPES.items()}
        return cls({n: (np.zeros(s) if "bias" in n else rng.normal(0, scale[n], s)).astype(np.float32) for n, s in SHAPES.items()})

    def _windows(self, data: np.ndarray) -> np.ndarray:
        """Embedded bytes under the filters at every place, for rows of bytes."""
        embedded = self.weights["embedding"][data].reshape(len(data), -1)
        return np.lib.stride_tricks.sliding_window_view(embedded, 4 * WIDTH, axis=1)[:, ::4]

    def _strongest(self, chunks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The highest response of each filter in each chunk, and where it is."""
        response = self._windows(chunks) @ self.weights["filters"]
        place = response.argmax(axis=1)
        return np.take_along_axis(response, place[:, None], 1)[:, 0] + self.weights["filter_bias"], place

    def pooled_halves(self, halves: np.ndarray, last: np.ndarray) -> np.ndarray:
        """The highest response of each filter in each half; filters may reach into the text's next half."""
        following = np.zeros((len(halves), WIDTH - 1), np.uint8)
        following[:-1] = halves[1:, : WIDTH - 1]
        following[last] = 0
        out = np.empty((len(halves), SHAPES["filters"][1]), np.float32)
        for i in range(0, len(halves), 256):
            windows = self._windows(np.concatenate((halves[i : i + 256], following[i : i + 256]), axis=1))
            out[i : i + 256] = (windows @ self.weights["filters"]).max(axis=1)
        return out + self.weights["filter_bias"]

    def logits(self, texts: list[str | None]) -> np.ndarray:
        rows = [padded(text) for text in texts]
        starts = np.cumsum([0, *map(len, rows[:-1])])
        last = np.append(starts[1:], starts[-1] + len(rows[-1])) - 1
        pooled = self.pooled_halves(np.concatenate(rows), last)
        chunks = np.maximum(pooled, np.concatenate((pooled[1:], pooled[-1:])))
        chunks[last] = pooled[last]
        counted = np.ones(len(chunks), np.float32)
        counted[last[last > starts]] = 0  # the last half is already in the chunk before it
        hidden = np.maximum(chunks @ self.weights["hidden"] + self.weights["hidden_bias"], 0) * counted[:, None]
        mean = np.add.reduceat(hidden, starts) / np.add.reduceat(counted, starts)[:, None]
        return mean @ self.weights["out"] + self.weights["out_bias"]

    def slopes(self, chunks: np.ndarray, sizes: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Slopes of the log loss for texts whose chunks (rows of bytes) follow each other, ``sizes`` of them each."""
        w, starts = self.weights, np.cumsum(sizes) - sizes
        found = [self._strongest(chunks[i : i + CHUNKS_AT_ONCE]) for i in range(0, len(chunks), CHUNKS_AT_ONCE)]
        pooled, place = (np.concatenate(parts) for parts in zip(*found, strict=True))
        hidden = np.maximum(pooled @ w["hidden"] + w["hidden_bias"], 0)
        mean = np.add.reduceat(hidden, starts) / sizes[:, None]
        error = (1 / (1 + np.exp(-np.clip(mean @ w["out"] + w["out_bias"], -30, 30))) - labels) / len(sizes)
        to_hidden = np.repeat(error[:, None] * w["out"] / sizes[:, None], sizes, axis=0) * (hidden > 0)
        to_pooled = to_hidden @ w["hidden"].T
        under = chunks[np.arange(len(chunks))[:, None, None], place[:, :, None] + np.arange(WIDTH)]  # (chunk, filter, byte)
        best = w["embedding"][under].reshape(*place.shape, -1)
        to_bytes = (to_pooled[:, :, None] * w["filters"].T).reshape(-1, 4)
        under = under.ravel()
        return {
            "embedding": np.stack([np.bincount(under, column, 256) for column in to_bytes.T], axis=1),
            "filters": np.einsum("nf,nfk->kf", to_pooled, best),
            "filter_bias": to_pooled.sum(axis=0),
            "hidden": pooled.T @ to_hidden,
            "hidden_bias": to_hidden.sum(axis=0),
            "out": mean.T @ error,
            "out_bias": error.sum(keepdims=True),
        }


def chunks_of(text: str | None) -> np.ndarray:
    """All chunks of a text in rows, each with the bytes that filters reach beyond it."""
    halves = padded(text)
    flat = np.append(halves.ravel(), np.zeros(HALF + WIDTH, np.uint8))
    return np.lib.stride_tricks.sliding_window_view(flat, 2 * HALF + WIDTH - 1)[: max(1, len(halves) - 1) * HALF : HALF]


def fit(texts: list[str | None], labels: np.ndarray, passes: int = 8, batch: int = 32, rate: float = 3e-3, seed: int = 3) -> Network:
    """Train by Adam on whole texts; the step size falls to zero."""
    network, rng = Network.random(seed), np.random.default_rng(seed)
    first = {n: np.zeros(s) for n, s in SHAPES.items()}
    second = {n: np.zeros(s) for n, s in SHAPES.items()}
    step, steps = 0, passes * -(-len(texts) // batch)
    for _ in range(passes):
        order = rng.permutation(len(texts))
        for i in range(0, len(order), batch):
            rows = order[i : i + batch]
            chunks = [chunks_of(texts[row]) for row in rows]
            step += 1
            for name, slope in network.slopes(np.concatenate(chunks), np.array([len(c) for c in chunks]), labels[rows]).items():
                first[name] = 0.9 * first[name] + 0.1 * slope
                second[name] = 0.99 * second[name] + 0.01 * slope**2
                change = first[name] / (1 - 0.9**step) / (np.sqrt(second[name] / (1 - 0.99**step)) + 1e-8)
                network.weights[name] -= (rate * (1 - step / (steps + 1)) * change).astype(np.float32)
    return network


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher: more likely good) of every row of ``docs``.

    ``labels`` has ``doc_id`` and ``quality`` (1, 0, or NULL, which is ignored)
    for the rows to learn from. The network is fitted on at most
    ``TEXTS_PER_CLASS`` whole texts of each class with ``BYTES_PER_CLASS`` in all,
    chosen by hash, and its intercept then set for the classes' true shares.
    Without labelled texts of both kinds every score is 0.5. NULL texts count as empty; repeated rows get equal scores.
    """
    known = labels.filter("quality IS NOT NULL").select("doc_id", "quality")
    sizes = {r["quality"]: r["count"] for r in known.groupBy("quality").count().collect()}
    if not (sizes.get(0) and sizes.get(1)):
        return docs.select("doc_id", F.lit(0.5).alias("score"))
    samples = []
    so_far = Window.orderBy(F.xxhash64("doc_id"), "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    for quality in (0, 1):
        chosen = known.filter(F.col("quality") == quality).orderBy(F.xxhash64("doc_id"), "doc_id").limit(TEXTS_PER_CLASS).select("doc_id")
        texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
        sized = texts.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("size"))
        fitting = sized.withColumn("total", F.sum("size").over(so_far)).filter(F.col("total") <= BYTES_PER_CLASS).select("doc_id").distinct()
        samples.append([r["text"] for r in texts.join(F.broadcast(fitting), "doc_id").orderBy("doc_id", "text").select("text").collect()])
    if not all(samples):
        return docs.select("doc_id", F.lit(0.5).alias("score"))
    network = fit(samples[0] + samples[1], np.repeat([0.0, 1.0], [len(s) for s in samples]))
    shift = np.log(sizes[1] / sizes[0]) - np.log(len(samples[1]) / len(samples[0]))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, texts in batches_of_texts(batch.column(0), batch.column(1)):
                chance = 1 / (1 + np.exp(-np.clip(network.logits(texts).astype(float) + shift, -30, 30)))
                yield pa.RecordBatch.from_arrays([pa.array(ids, batch.column(0).type), pa.array(chance)], names=["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double")


def quality_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from the labels of two of three folds."""
    labels = corpus_table(spark, folder, "labels").filter(fold("doc_id", 3) != 1)
    scores = stored(quality_scores(corpus_table(spark, folder, "documents"), labels), "quality-scores")
    return scores.select("doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
