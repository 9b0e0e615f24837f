"""Packing documents into training sequences by vector best-fit.

A sequence has three capacities: tokens, documents, and attention cost (the sum
of squared lengths, as attention stays within a document). Pieces are placed
from long to short, each into the sequence whose weighted residual capacities
have the least norm afterwards, among those that meet every constraint.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.tables import corpus_table, stored
from paddock.llm.tokens import token_ids


@dataclass(frozen=True)
class Capacity:
    """Limits of one sequence and the weight of each residual when sequences are compared.

    By default only tokens bind: a full sequence can hold a document per token
    and the attention cost of a single document that fills it.
    """

    tokens: int = 4096
    documents: int = 4096
    attention: int = 4096**2
    weights: tuple[float, float, float] = (1.0, 0.01, 0.01)


def best_fit(lengths: np.ndarray, capacity: Capacity) -> tuple[np.ndarray, np.ndarray]:
    """The sequence number and offset of each piece; ``lengths`` must descend and fit alone."""
    limits = np.array([capacity.tokens, capacity.documents, capacity.attention], float)
    weights = np.array(capacity.weights) / limits**2
    residual = np.empty((len(lengths), 3))  # of open sequences, in the first `count` rows
    number = np.empty(len(lengths), np.int64)
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    count = made = 0
    shortest = lengths[-1] if len(lengths) else 0
    for i, length in enumerate(lengths.tolist()):
        need = np.array([length, 1, length * length], float)
        after = residual[:count] - need
        fits = (after >= 0).all(axis=1).nonzero()[0]
        if len(fits):
            after = after[fits]
            best = fits[np.argmin((after * after) @ weights)]
        else:
            best, residual[count], number[count] = count, limits, made
            count, made = count + 1, made + 1
        sequence[i], offset[i] = number[best], capacity.tokens - residual[best, 0]
        residual[best] -= need
        if residual[best, 0] < shortest or residual[best, 1] < 1:  # full: the last open one takes its row
            count -= 1
            residual[best], number[best] = residual[count], number[count]
    return sequence, offset


def pack_pieces(pieces: DataFrame, capacity: Capacity = Capacity(), group_rows: int = 8192) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with ``doc_id``, ``piece``, ``length`` and ``ids_crc32``.

    Pieces are dealt by hash to groups of about ``group_rows``, which are packed
    independently; each group leaves about one sequence unfilled.
    """
    groups = max(1, math.ceil(pieces.count() / group_rows))
    columns = pieces.columns

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["length", "doc_id", "piece"], ascending=[False, True, True], kind="stable", ignore_index=True)
        sequence, offset = best_fit(group["length"].to_numpy(), capacity)
        return group[columns].assign(sequence_id=(group["_group"].to_numpy() << 32) + sequence, offset=offset)

    schema = pieces.select("*", F.lit(0).cast("long").alias("sequence_id"), F.lit(0).cast("long").alias("offset")).schema
    dealt = pieces.withColumn("_group", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups)))
    return dealt.groupBy("_group").applyInPandas(pack, schema)


def document_pieces(docs: DataFrame, tokenizer: str, end_id: int, tokens: int) -> DataFrame:
    """Token pieces of every document: whole if it fits ``tokens``, else cut into pieces of that length.

    Returns ``doc_id``, ``piece`` (from 0), ``start`` (ids before it), ``length``
    and ``ids_crc32``. NULL texts count as empty: a piece with the end id alone.
    """
    encoded = token_ids(docs, tokenizer, end_id)
    last = F.floor((F.octet_length("ids") / 4 - 1) / tokens).cast("int")
    cut = encoded.select("doc_id", "ids", F.explode(F.sequence(F.lit(0), last)).alias("piece"))
    ids = F.substring("ids", F.col("piece") * (4 * tokens) + 1, F.lit(4 * tokens))
    return cut.select(
        "doc_id",
        "piece",
        (F.col("piece").cast("long") * tokens).alias("start"),
        (F.octet_length(ids) / 4).cast("long").alias("length"),
        F.crc32(ids).alias("ids_crc32"),
    )


def pack_documents(docs: DataFrame, tokenizer: str = "word_bpe_49k.json", end_id: int = 1, capacity: Capacity = Capacity()) -> DataFrame:
    """The place of every token piece of ``docs`` in packed sequences (see :func:`pack_pieces`).

    Repeated rows are packed as often as they occur; an empty table gives no rows.
    """
    return pack_pieces(stored(document_pieces(docs, tokenizer, end_id, capacity.tokens), "token-pieces"), capacity)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of at most 4096 tokens."""
    return pack_documents(corpus_table(spark, folder, "documents"))
