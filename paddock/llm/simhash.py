"""Near-duplicate texts by SimHash and a Gray-order hierarchical index.

Fingerprints that differ in at most d of 64 bits agree on two of d + 2 blocks of
bits. Each distinct fingerprint is therefore dealt once for every two blocks, by
its value there (21 bits for d = 4), and links are searched where the values meet. There fingerprints are
sorted by Gray rank, which keeps those with common leading bits together. Upper
nodes of the index hold the bits that all their fingerprints share; two nodes
are compared by the differences on these bits alone, and all pairs below them
are dropped at once when these exceed d.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.components import component_roots
from paddock.llm.tables import corpus_table, stored

#: Bits that a level of the index adds to the common prefix of its nodes.
LEVEL_BITS = 7
#: Node pairs expanded at once, to bound memory.
PAIRS_AT_ONCE = 2_000_000


def fingerprint(text: str | None, shingle: int = 4) -> int:
    """The 64-bit SimHash of a text's shingles: XXH64 of each, majority of each bit.

    Words are runs of anything but ASCII white space, with A-Z in lower case. A
    text with fewer words than ``shingle`` is one shingle; one without words
    has fingerprint 0.
    """
    from xxhash import xxh64_intdigest

    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate(([0], ends[:-1]))
    width = min(shingle, len(words)) - 1
    starts, ends = starts[: len(words) - width], ends[width:] - 1
    ones = np.zeros(64, np.int64)
    for i in range(0, len(starts), 16384):
        spans = zip(starts[i : i + 16384].tolist(), ends[i : i + 16384].tolist(), strict=True)
        hashes = np.array([xxh64_intdigest(joined[a:b], 42) for a, b in spans], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(starts), bitorder="little").view("<u8")[0])


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """The position of each 64-bit code in the reflected Gray sequence."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class GrayIndex:
    """Levels of nodes over Gray-sorted codes; nodes of a level share a prefix, leaves are codes.

    Per level: where each node's children start in the level below, and the
    conjunction and disjunction of its codes. The bits where these agree are
    the node's shared pattern.
    """

    def __init__(self, codes: np.ndarray, root_bits: int):
        self.order = np.argsort(gray_rank(codes), kind="stable")
        self.codes = codes[self.order]
        prefixes = [root_bits, *range(root_bits + LEVEL_BITS, 40, LEVEL_BITS)]
        starts = [np.flatnonzero(np.concatenate(([True], np.diff(self.codes >> np.uint64(64 - bits)) != 0))) for bits in prefixes]
        self.levels = []
        for depth, start in enumerate(starts):
            below = starts[depth + 1] if depth + 1 < len(starts) else np.arange(len(self.codes))
            first_child = np.concatenate((np.searchsorted(below, start), [len(below)]))
            self.levels.append((start, first_child, np.bitwise_and.reduceat(self.codes, start), np.bitwise_or.reduceat(self.codes, start)))
        self.levels.append((np.arange(len(self.codes)), None, self.codes, self.codes))

    def links(self, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Positions (a, b) of codes, linked so that all codes within ``distance`` bits below one root are connected."""
        roots = np.arange(len(self.levels[0][0]))
        yield from self._links(0, roots, roots, distance)

    def _links(self, depth: int, a: np.ndarray, b: np.ndarray, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        start, first_child, every, some = self.levels[depth]
        shared = ~((every[a] ^ some[a]) | (every[b] ^ some[b]))
        near = np.bitwise_count((every[a] ^ every[b]) & shared) <= distance
        a, b = a[near], b[near]
        close = np.bitwise_count((some[a] | some[b]) & ~(every[a] & every[b])) <= distance
        yield start[a[close]], start[b[close]]  # all codes below the two nodes are near each other
        if first_child is None:
            return
        own = a[close & (a == b)]
        size = np.append(start, len(self.codes))[own + 1] - start[own]
        yield np.repeat(start[own], size), _ranges(start[own], size)
        a, b = a[~close], b[~close]
        children = np.diff(first_child)
        at_once = np.cumsum(children[a] * children[b]) // PAIRS_AT_ONCE
        for part in np.split(np.arange(len(a)), np.flatnonzero(np.diff(at_once)) + 1):
            x, y = a[part], b[part]
            pairs = children[x] * children[y]
            number, width = _ranges(np.zeros_like(pairs), pairs), np.repeat(children[y], pairs)
            child_x = np.repeat(first_child[x], pairs) + number // width
            child_y = np.repeat(first_child[y], pairs) + number % width
            once = child_x <= child_y
            yield from self._links(depth + 1, child_x[once], child_y[once], distance)


def _ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """start, start + 1, ... for each start, ``count`` numbers long."""
    before = np.cumsum(counts) - counts
    return np.arange(counts.sum()) - np.repeat(before - starts, counts)


def merge_labels(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Labels after joining the groups of each a and b; a label is the smallest position of its group."""
    while True:
        la, lb = label[a], label[b]
        apart = la != lb
        if not apart.any():
            return label
        a, b, la, lb = a[apart], b[apart], la[apart], lb[apart]
        np.minimum.at(label, np.maximum(la, lb), np.minimum(la, lb))
        while (label[label] != label).any():
            label = label[label]


def leading_blocks(codes: np.ndarray, blocks: list[tuple[int, int]]) -> np.ndarray:
    """The codes with their blocks of bits, each (first bit, end) from the top, in the given order."""
    out = np.zeros_like(codes)
    for first, end in blocks:
        size = np.uint64(end - first)
        out = (out << size) | ((codes << np.uint64(first)) >> (np.uint64(64) - size))
    return out


def near_fingerprints(fingerprints: DataFrame, distance: int = 4) -> DataFrame:
    """Links ``a``, ``b`` between distinct ``fingerprint`` values that connect all those within ``distance`` bits.

    Each task returns a link from every fingerprint to one representative of
    its group there, not all pairs.
    """
    edges = [round(64 * i / (distance + 2)) for i in range(distance + 3)]
    blocks = list(zip(edges[:-1], edges[1:], strict=True))
    chosen = list(combinations(blocks, 2))
    masks = [sum((1 << (64 - first)) - (1 << (64 - end)) for first, end in two) for two in chosen]
    signed = np.array(masks, np.uint64).view(np.int64).tolist()
    copies = F.array(*(F.struct(F.lit(i).alias("mask"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("shared")) for i, m in enumerate(signed)))
    dealt = fingerprints.select("fingerprint", F.inline(copies)).repartition("mask", "shared").select("mask", "fingerprint")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        dealt = [(batch["mask"].to_numpy(), batch["fingerprint"].to_numpy().view(np.uint64)) for batch in batches]
        for i, two in enumerate(chosen):
            mine = np.concatenate([np.empty(0, np.uint64), *(code[of == i] for of, code in dealt)])
            if len(mine) < 2:
                continue
            order = [*two, *(block for block in blocks if block not in two)]
            index = GrayIndex(leading_blocks(mine, order), root_bits=masks[i].bit_count())
            label = np.arange(len(mine))
            for a, b in index.links(distance):
                label = merge_labels(label, a, b)
            member = np.flatnonzero(label != np.arange(len(mine)))
            codes = mine[index.order].view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(codes[x]) for x in (member, label[member])], names=["a", "b"])

    return dealt.mapInArrow(search, "a long, b long")


def near_duplicates(docs: DataFrame, distance: int = 4, shingle: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Groups of near-duplicate texts: ``id_col``, ``fingerprint`` and ``component_id`` per row.

    Fingerprints link at ``distance`` differing bits or fewer; ``component_id``
    is the smallest id that links lead to (NULL only where no row has an id).
    NULL and empty texts have fingerprint 0, linked like any other. Repeated
    rows are repeated in the result, very long texts count whole, and an empty
    table gives no rows.
    """
    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(text, shingle) for text in texts], dtype="uint64").astype("int64")

    hashed = stored(docs.select(F.col(id_col).alias("id"), simhash(text_col).alias("fingerprint")), "fingerprints")
    distinct = stored(hashed.groupBy("fingerprint").agg(F.min("id").alias("first_id")), "distinct-fingerprints")
    roots = component_roots(near_fingerprints(distinct, distance))
    rooted = distinct.join(roots.withColumnRenamed("a", "fingerprint"), "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    components = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = rooted.join(components, "root").select("fingerprint", "component_id")
    return hashed.join(named, "fingerprint").select(F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, distance: int = 4, shingle: int = 4) -> DataFrame:
    """The row with the smallest ``doc_id`` of each near-duplicate group, all columns kept.

    Rows that share that id stay together; rows without an id stay where no row
    of their group has one.
    """
    kept = near_duplicates(docs, distance, shingle).filter("doc_id <=> component_id").select(F.col("doc_id").alias("_kept")).distinct()
    return docs.join(kept, docs["doc_id"].eqNullSafe(kept["_kept"]), "left_semi")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate texts over all documents: four-word shingles, at most four differing bits."""
    return near_duplicates(corpus_table(spark, folder, "documents"))
