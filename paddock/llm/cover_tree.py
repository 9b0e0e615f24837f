"""Near-duplicate vectors by a dual traversal of cover trees.

On the unit sphere a cosine of c is a distance of sqrt(2 - 2c). A cover tree
holds the vectors of one block in nested levels: the radius halves from level
to level, every vector lies within the radius of its node's centre, and a
centre stays a centre in all lower levels. Two trees are compared from the top:
a pair of nodes further apart than their covering radii and the threshold is
dropped whole, one that lies within the threshold altogether is linked whole,
and only the others are opened. Where vectors lie apart, upper levels drop
nothing; the traversal then begins at a lower one, whose nodes are compared by
matrix products. The result is exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.components import component_roots
from paddock.llm.simhash import _ranges, merge_labels
from paddock.llm.tables import corpus_table, stored
from paddock.llm.vector_search import usable

#: Vectors that the cells are chosen from, and so cells, at most.
SAMPLE = 1024
#: Node pairs compared at once, to bound memory.
PAIRS_AT_ONCE = 1_000_000
#: Nodes of either side that one matrix product compares.
TILE = 512
#: Work of opening one node pair, in comparisons by matrix product.
OPENING = 50
#: Allowance for rounding in single-precision products of unit vectors.
ROUNDING = 1e-5
#: Allowance for rounding when whole nodes are dropped or linked; single pairs are compared exactly.
SLACK = 1e-7
NO_LINKS = pa.table({name: pa.array([], pa.int64()) for name in ("key", "links", "root")})


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A column of lists as rows of doubles, shorter ones padded with zeros, each scaled by a power of two to around 1."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    sizes = column.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    out = np.zeros((len(sizes), max(sizes.max(initial=0), 1)))
    out[np.arange(out.shape[1]) < sizes[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    most = np.maximum(out.max(axis=1, keepdims=True), -out.min(axis=1, keepdims=True))
    return np.ldexp(out, -np.frexp(most)[1], out=out)


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.sqrt((vectors**2).sum(axis=1, keepdims=True))


def cover(points: np.ndarray, radius: float, at_once: int = 256) -> np.ndarray:
    """Each point's centre: points become centres in their order unless one within ``radius`` already is."""
    near, left, centre = 1 - radius**2 / 2, np.arange(len(points)), np.zeros(len(points), np.int64)
    if radius > 0.05:
        points, near = points.astype(np.float32), np.float32(near + ROUNDING)
    while len(left):
        some, left = left[:at_once], left[at_once:]
        reached = points[some] @ points[some].T >= near
        np.fill_diagonal(reached, True)
        free, new = np.ones(len(some), bool), reached.sum(axis=1) == 1
        centre[some[new]] = some[new]
        for i in np.flatnonzero(~new):
            if free[i]:
                new[i] = True
                centre[some[free & reached[i]]] = some[i]
                free &= ~reached[i]
        if len(left):
            dots = points[left] @ points[some[new]].T
            best = dots.argmax(axis=1)
            covered = dots[np.arange(len(left)), best] >= near
            centre[left[covered]] = some[new][best[covered]]
            left = left[~covered]
    return centre


def radii(distance: float) -> list[float]:
    """The levels' radii: from 1, halved until two neighbouring nodes can lie within ``distance`` altogether."""
    return [0.5**i for i in range(max(1, math.ceil(math.log2(4 / max(distance, 1e-3)))))]


def nested_levels(points: np.ndarray, distance: float) -> tuple[np.ndarray, np.ndarray]:
    """An order of the points in which every node is a run that begins with its centre, and each point's highest level as a centre."""
    order, level = np.arange(len(points)), np.full(len(points), len(radii(distance)))
    starts = np.zeros(min(1, len(points)), np.int64)
    for depth, radius in enumerate(radii(distance)):
        for start, end in zip(starts, np.append(starts[1:], len(points)), strict=True):
            if end - start > 1:
                run = order[start:end]
                centre = cover(points[run], radius)
                level[run[np.unique(centre)]] = np.minimum(level[run[np.unique(centre)]], depth)
                order[start:end] = run[np.argsort(centre, kind="stable")]
            else:
                level[order[start]] = min(level[order[start]], depth)
        starts = np.flatnonzero(level[order] <= depth)
    return order, level[order]


class CoverTree:
    """A tree over vectors in the order of :func:`nested_levels`; its last level holds every vector as a node."""

    def __init__(self, vectors: np.ndarray, level: np.ndarray, distance: float):
        self.vectors, self.points = vectors, unit(vectors)
        self.levels = []
        for depth in range(len(radii(distance)) + 1):
            start = np.flatnonzero(level <= depth)
            size = np.diff(np.append(start, len(level)))
            apart = distances(dots_of(self.points, self.points, np.arange(len(level)), np.repeat(start, size)))
            apart[start] = 0
            self.levels.append((start, size, np.maximum.reduceat(apart, start)))

    def children(self, depth: int) -> tuple[np.ndarray, np.ndarray]:
        """Each node's first child in the next level and their number."""
        start, below = self.levels[depth][0], self.levels[depth + 1][0]
        first = np.searchsorted(below, start)
        return first, np.diff(np.append(first, len(below)))


def distances(dots: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * dots, 0))


def dots_of(x: np.ndarray, y: np.ndarray, a: np.ndarray, b: np.ndarray, at_once: int = 4096) -> np.ndarray:
    """Products of rows ``a`` of x with rows ``b`` of y; few rows at a time are copied."""
    out = np.empty(len(a))
    for i in range(0, len(a), at_once):
        np.einsum("ij,ij->i", x[a[i : i + at_once]], y[b[i : i + at_once]], out=out[i : i + at_once])
    return out


def first_depth(x: CoverTree, y: CoverTree, reach: float, sample: int = 512) -> int:
    """The level at which comparing all nodes, and then opening those within reach, takes least work, by a sample of nodes.

    Where vectors lie in tight groups, that is a level of one node per group; where they lie apart, the last one.
    """
    rng, work = np.random.default_rng(0), []
    for depth, ((start_x, _, radius_x), (start_y, _, radius_y)) in enumerate(zip(x.levels, y.levels, strict=True)):
        a, b = rng.integers(len(start_x), size=sample), rng.integers(len(start_y), size=sample)
        apart, spread = distances(x.points[start_x[a]] @ y.points[start_y[b]].T), np.add.outer(radius_x[a], radius_y[b])
        opened = (apart <= spread + reach) & (apart + spread > reach)
        last = depth == len(x.levels) - 1
        pairs = 1 if last else np.multiply.outer(x.children(depth)[1][a], y.children(depth)[1][b])
        work.append(len(start_x) * len(start_y) * (1 + OPENING * (opened * pairs).mean()))
    return int(np.argmin(work))


def near_nodes(x: CoverTree, y: CoverTree, depth: int, reach: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Numbers of all node pairs of a level that can hold a linked pair, and some more.

    Nodes are compared in tiles of similar radius, by single-precision products with one bound per tile.
    """
    (start_x, _, radius_x), (start_y, _, radius_y) = x.levels[depth], y.levels[depth]
    order_x, order_y = np.argsort(radius_x, kind="stable"), np.argsort(radius_y, kind="stable")
    points_x, points_y = x.points[start_x[order_x]].astype(np.float32), y.points[start_y[order_y]].astype(np.float32)
    points_y = np.pad(points_y, ((0, -len(points_y) % 8), (0, 0)))  # comparisons are read eight at a time
    found, many = [], 0
    for i in range(0, len(order_x), TILE):
        rows = points_x[i : i + TILE]
        for j in range(i if x is y else 0, len(order_y), TILE):
            columns = points_y[j : j + TILE]
            bound = radius_x[order_x[i + len(rows) - 1]] + radius_y[order_y[min(j + TILE, len(order_y)) - 1]] + reach
            near = (rows @ columns.T >= np.float32(1 - bound**2 / 2 - ROUNDING)).ravel()
            eights = np.flatnonzero(near.view(np.uint64))
            if not len(eights):
                continue
            places = (eights[:, None] * 8 + np.arange(8)).ravel()
            places = places[near[places]]
            a, b = i + places // len(columns), j + places % len(columns)
            kept = (b < len(order_y)) & ((a <= b) if x is y else True)
            a, b = order_x[a[kept]], order_y[b[kept]]
            found.append((np.minimum(a, b), np.maximum(a, b)) if x is y else (a, b))
            many += len(a)
            if many > PAIRS_AT_ONCE:
                yield tuple(map(np.concatenate, zip(*found, strict=True)))
                found, many = [], 0
    if many:
        yield tuple(map(np.concatenate, zip(*found, strict=True)))


def linked_nodes(x: CoverTree, y: CoverTree, cosine: float) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Depth and numbers of node pairs whose vectors are all linked; together they hold every linked pair once.

    A tree against itself gives each pair in one direction, and nodes with themselves.
    """
    reach = math.sqrt(2 - 2 * cosine)
    depth = first_depth(x, y, reach)
    for a, b in near_nodes(x, y, depth, reach + SLACK):
        yield from _open(x, y, depth, a, b, cosine)


def _open(x: CoverTree, y: CoverTree, depth: int, a: np.ndarray, b: np.ndarray, cosine: float) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    reach = math.sqrt(2 - 2 * cosine)
    (start_x, _, radius_x), (start_y, _, radius_y) = x.levels[depth], y.levels[depth]
    dots = dots_of(x.points, y.points, start_x[a], start_y[b])
    if depth == len(x.levels) - 1:
        close = np.abs(dots - cosine) < 1e-12  # rounding of the unit vectors could decide these
        v, w = x.vectors[start_x[a[close]]], y.vectors[start_y[b[close]]]
        dots[close] = (v * w).sum(axis=1) / np.sqrt((v**2).sum(axis=1) * (w**2).sum(axis=1))
        linked = (dots >= cosine) | ((a == b) if x is y else False)
        yield depth, a[linked], b[linked]
        return
    apart, spread = distances(dots), radius_x[a] + radius_y[b]
    whole = apart + spread <= reach - SLACK
    yield depth, a[whole], b[whole]
    opened = ~whole & (apart <= spread + reach + SLACK)
    a, b = a[opened], b[opened]
    (first_x, many_x), (first_y, many_y) = x.children(depth), y.children(depth)
    at_once = np.cumsum(many_x[a] * many_y[b]) // PAIRS_AT_ONCE
    for part in np.split(np.arange(len(a)), np.flatnonzero(np.diff(at_once)) + 1):
        p, q = a[part], b[part]
        pairs = many_x[p] * many_y[q]
        number, width = _ranges(np.zeros_like(pairs), pairs), np.repeat(many_y[q], pairs)
        child_x, child_y = np.repeat(first_x[p], pairs) + number // width, np.repeat(first_y[q], pairs) + number % width
        if x is y:
            child_x, child_y = child_x[child_x <= child_y], child_y[child_x <= child_y]
        if len(child_x):
            yield from _open(x, y, depth + 1, child_x, child_y, cosine)


def link_totals(x: CoverTree, y: CoverTree, copies_x: np.ndarray, copies_y: np.ndarray, cosine: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """How many vectors of the other tree each one is linked to, copies counted, and a label of its group.

    The trees' vectors follow each other in the labels; a tree against itself has one set, and counts itself.
    """
    same = x is y
    n, m = len(copies_x), 0 if same else len(copies_y)
    sum_x, sum_y = np.append(0, np.cumsum(copies_x)), np.append(0, np.cumsum(copies_y))
    more_x, more_y = np.zeros(n + 1, np.int64), np.zeros(len(copies_y) + 1, np.int64)
    label = np.arange(n + m)

    def add(more: np.ndarray, start: np.ndarray, end: np.ndarray, amount: np.ndarray) -> None:
        np.add.at(more, start, amount)
        np.add.at(more, end, -amount)

    for depth, a, b in linked_nodes(x, y, cosine):
        (start_x, size_x, _), (start_y, size_y, _) = x.levels[depth], y.levels[depth]
        from_x, to_x, from_y, to_y = start_x[a], start_x[a] + size_x[a], start_y[b], start_y[b] + size_y[b]
        add(more_x, from_x, to_x, sum_y[to_y] - sum_y[from_y])
        other = (a != b) if same else np.ones(len(a), bool)
        add(more_x if same else more_y, from_y[other], to_y[other], (sum_x[to_x] - sum_x[from_x])[other])
        label = merge_labels(label, from_x, from_y if same else from_y + n)
        if same:  # members of a node linked as a whole hang on its centre; a node's centre links it to other nodes
            own = a[~other]
            label = merge_labels(label, np.repeat(start_x[own], size_x[own]), _ranges(start_x[own], size_x[own]))
    totals = np.cumsum(more_x)[:-1]
    return (totals if same else np.concatenate((totals, np.cumsum(more_y)[:-1]))), label


def cells_of(sample: np.ndarray, distance: float, most: int) -> np.ndarray:
    """Centres of the finest level of the sample's cover tree that has at most ``most`` nodes."""
    order, level = nested_levels(unit(sample), distance)
    fitting = max(depth for depth in range(-1, level.max(initial=0) + 1) if (level <= depth).sum() <= most)
    return unit(sample)[order[level <= fitting]] if fitting >= 0 else unit(sample[:1])


def _padded(points: np.ndarray, dims: int) -> np.ndarray:
    return np.pad(points, ((0, 0), (0, max(0, dims - points.shape[1]))))


def _in_cells(vectors: DataFrame, cells: np.ndarray) -> DataFrame:
    """Add the nearest cell's number and the distance to its centre."""
    known = vectors.sparkSession.sparkContext.broadcast(cells)

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = unit(matrix(batch["vector"]))
            dims = max(points.shape[1], known.value.shape[1])
            dots = _padded(points, dims) @ _padded(known.value, dims).T
            cell = dots.argmax(axis=1)
            places = pa.array(cell.astype(np.int32)), pa.array(distances(dots[np.arange(len(cell)), cell]))
            yield pa.RecordBatch.from_arrays([*batch.columns, *places], names=[*batch.schema.names, "cell", "apart"])

    return vectors.mapInArrow(nearest, f"key long, copies long, vector {vectors.schema['vector'].dataType.simpleString()}, cell int, apart double")


def _meetings(stats: pd.DataFrame, cells: np.ndarray, distance: float, block_rows: int) -> list[tuple[int, int, int, list[tuple[int, int]]]]:
    """Per cell: its first block, its number of blocks, and the (first, last) blocks of all cells that can hold a near vector."""
    stats = stats.sort_values("cell")
    centres, radius = cells[stats["cell"]], stats["radius"].to_numpy()
    parts = -(-stats["rows"].to_numpy() // block_rows)
    last = np.cumsum(parts)
    reached = distances(centres @ centres.T) <= np.add.outer(radius, radius) + distance + SLACK
    np.fill_diagonal(reached, True)
    ranges = np.column_stack((last - parts, last - 1)).tolist()
    return [
        (int(cell), int(end - n), int(n), [tuple(ranges[j]) for j in np.flatnonzero(row)])
        for cell, end, n, row in zip(stats["cell"], last, parts, reached, strict=True)
    ]


def near_vectors(vectors: DataFrame, cosine: float = 0.95, id_col: str = "vec_id", vector_col: str = "embedding", block_rows: int | None = None) -> DataFrame:
    """Groups of vectors that links of ``cosine`` or more connect.

    Returns per row ``id_col``, ``n_links`` (other rows linked directly),
    ``component_id`` (the smallest id that links lead to, its own included) and
    ``kept`` (whether that is its own).

    Vectors that are NULL, zero, or hold a NULL, NaN or infinite component link
    with nothing. Shorter vectors count as padded with zeros. Repeated vectors
    are compared once and counted as often as they occur. An empty table gives
    no rows; other columns are ignored.

    Vectors are dealt to the nearest of at most ``SAMPLE`` cells, the upper nodes
    of a tree over a sample, and cells to blocks of about ``block_rows``; every
    block meets those of all cells within reach. By default blocks grow with the
    square root of the table, up to 65,536 vectors. Where nothing can be dropped,
    the work grows with the square of the table.
    """
    spark, reach = vectors.sparkSession, math.sqrt(2 - 2 * cosine)
    vector = F.col("vector")
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
    sound = F.coalesce(usable(vector) & F.exists(vector, lambda x: x != 0), F.lit(False))
    groups = rows.filter(sound).groupBy("vector").agg(F.count("*").alias("copies"), F.min("id").alias("first_id"))
    distinct = stored(groups.withColumn("key", F.monotonically_increasing_id()), "distinct-vectors")
    total = distinct.count()
    block_rows = block_rows or min(65_536, max(4096, 64 * math.isqrt(total)))
    placed = distinct.select("key", "copies", "vector")
    sample = placed.orderBy(F.xxhash64("key"), "key").limit(SAMPLE).select("vector").toArrow()
    cells = cells_of(matrix(sample["vector"]), reach, min(SAMPLE, max(1, total // block_rows))) if total else np.zeros((1, 1))
    placed = stored(_in_cells(placed, cells), "vectors-in-cells")
    stats = placed.groupBy("cell").agg(F.max("apart").alias("radius"), F.count("*").alias("rows")).toPandas()
    meetings = spark.createDataFrame(_meetings(stats, cells, reach, block_rows), "cell int, first long, parts long, near array<struct<start:long,end:long>>")

    def grow(table: pa.Table) -> pa.Table:
        order, level = nested_levels(unit(matrix(table["vector"])), reach)
        return table.take(pa.array(order)).append_column("place", pa.array(np.arange(len(order)))).append_column("level", pa.array(level.astype(np.int32)))

    kind = distinct.schema["vector"].dataType.simpleString()
    blocks = sum(-(-n // block_rows) for n in stats["rows"].tolist())
    block = F.col("first") + F.pmod(F.xxhash64("key"), F.col("parts"))
    dealt = placed.join(F.broadcast(meetings), "cell").select("key", "copies", "vector", "cell", block.alias("block"))
    trees = dealt.repartition(max(1, min(2 * blocks, 10_000)), "block").groupBy("block").applyInArrow(
        grow, f"key long, copies long, vector {kind}, cell int, block long, place long, level int"
    )
    trees = stored(trees, "cover-trees")

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by([("block", "ascending"), ("place", "ascending")])
        block, level, copies = (table[name].to_numpy() for name in ("block", "level", "copies"))
        low, high = table["low"][0].as_py(), table["high"][0].as_py()
        cut = int(np.searchsorted(block, high))
        sides = [slice(None)] if low == high else [slice(0, cut), slice(cut, None)]
        points = matrix(table["vector"])
        held = [CoverTree(points[side], level[side], reach) for side in sides if len(level[side])]
        if len(held) < len(sides):  # a block that no vector was dealt to
            return NO_LINKS
        links, label = link_totals(held[0], held[-1], copies[sides[0]], copies[sides[-1]], cosine)
        key, found = table["key"].to_numpy(), links > 0
        return pa.table({"key": key[found], "links": links[found], "root": key[label[found]]})

    met = F.explode(F.sequence("range.start", "range.end")).alias("met")
    pairs = trees.join(F.broadcast(meetings), "cell").select("key", "copies", "vector", "block", "place", "level", F.explode("near").alias("range"))
    pairs = pairs.select("key", "copies", "vector", "block", "place", "level", met)
    pairs = pairs.select("key", "copies", "vector", "block", "place", "level", F.least("block", "met").alias("low"), F.greatest("block", "met").alias("high"))
    tasks = max(1, min(blocks * (blocks + 1), 10_000))
    found = stored(pairs.repartition(tasks, "low", "high").groupBy("low", "high").applyInArrow(compare, "key long, links long, root long"), "vector-links")

    roots = component_roots(found.select(F.col("key").alias("a"), F.col("root").alias("b"))).withColumnRenamed("a", "key")
    named = distinct.select("vector", "key", "first_id").join(roots, "key", "left").withColumn("root", F.coalesce("root", "key"))
    components = named.groupBy("root").agg(F.min("first_id").alias("component_id"))
    links = found.groupBy("key").agg((F.sum("links") - 1).alias("n_links"))
    known = named.join(components, "root").join(links, "key").select("vector", "n_links", "component_id")
    joined = rows.filter(sound).join(known, "vector").select("id", "n_links", "component_id")
    alone = rows.filter(~sound).select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    return joined.unionByName(alone).select(F.col("id").alias(id_col), "n_links", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.95 or more, over the whole table."""
    return near_vectors(corpus_table(spark, folder, "embeddings"))
