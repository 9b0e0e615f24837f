"""Stable placement of documents on shards by a hierarchical weighted hash tree.

A document descends from regions to racks to shards. At each level every child
draws a score from a hash of the document and the child's name, scaled by the
child's weight, and the best draw wins. A child whose weight grows can only win
documents, never pass them between its siblings, so a change moves documents
only into or out of the subtree it concerns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.prefix_sums import total_before
from paddock.llm.tables import corpus_table, text_or_empty

#: Region name -> rack name -> shard number -> weight.
Tree = dict[str, dict[str, dict[int, float]]]


def cluster_tree(shards: int, planned: int = 16, per_rack: int = 2, per_region: int = 4) -> Tree:
    """Equal shards laid out over racks and regions.

    The ``planned`` shards fill racks and regions in order. Each shard added
    later forms a region of its own, so it takes documents only into itself.
    """
    tree: Tree = {}
    for shard in range(shards):
        region = f"region{shard // per_region}" if shard < planned else f"added{shard}"
        tree.setdefault(region, {}).setdefault(f"rack{shard // per_rack}", {})[shard] = 1.0
    return tree


def _draw(key: Column, weights: dict[str, float]) -> Column:
    """The child with the best weighted draw: ln(u) / weight, u uniform in (0, 1) from a hash."""
    draws = []
    for name, weight in weights.items():
        uniform = (F.xxhash64(key, F.lit(name)) / F.lit(2.0**64)) + 0.5
        uniform = F.least(F.greatest(uniform, F.lit(2.0**-60)), F.lit(1 - 2.0**-53))
        draws.append(F.struct((F.log(uniform) / weight).alias("score"), F.lit(name).alias("child")))
    return (F.greatest(*draws) if len(draws) > 1 else draws[0])["child"]


def _descend(chosen: Column, branches: dict[str, Column]) -> Column:
    """The value of the branch whose name was drawn; only that branch is evaluated."""
    out = F.lit(None)
    for name, value in branches.items():
        out = F.when(chosen == name, value).otherwise(out)
    return out


def shard_of(key: Column, tree: Tree) -> Column:
    """The shard of ``key`` in ``tree``. Nodes without weight get nothing; a NULL key is a key like any other."""
    key = F.coalesce(key.cast("string"), F.lit("null"))
    regions, racks = {}, {}
    for region, rack_shards in tree.items():
        weights = {f"{region}/{rack}": sum(shards.values()) for rack, shards in rack_shards.items()}
        regions[region] = sum(weights.values())
        leaves = {
            f"{region}/{rack}": _draw(key, {f"{region}/{rack}/{s}": w for s, w in shards.items() if w > 0})
            for rack, shards in rack_shards.items()
            if sum(shards.values()) > 0
        }
        racks[region] = _descend(_draw(key, {k: w for k, w in weights.items() if w > 0}), leaves) if leaves else F.lit(None)
    leaf = _descend(_draw(key, {k: w for k, w in regions.items() if w > 0}), racks)
    return F.substring_index(leaf, "/", -1).cast("int")


def number_in_shards(rows: DataFrame, id_col: str = "doc_id", shard_col: str = "shard") -> DataFrame:
    """Add ``slot``: gapless numbers from 0 within each shard, in hash order of the id."""
    keyed = rows.withColumn("_key", F.xxhash64(id_col)).withColumn("_one", F.lit(1).cast("long"))
    return total_before(keyed, shard_col, "_key", "_one", "slot", tie=id_col).drop("_key", "_one")


def documents_on_shards(spark: SparkSession, folder: str, shards: int = 16) -> DataFrame:
    """All documents placed on ``shards`` shards, and where they lie with one shard more.

    NULL texts count as empty, with size 1 (every size is the UTF-8 length plus one).
    """
    docs = corpus_table(spark, folder, "documents")
    placed = docs.select(
        "doc_id",
        (F.octet_length(text_or_empty("text")) + 1).cast("long").alias("size"),
        F.crc32(text_or_empty("text").cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        shard_of(F.col("doc_id"), cluster_tree(shards)).alias("shard"),
        shard_of(F.col("doc_id"), cluster_tree(shards + 1)).alias("grown_shard"),
    )
    return number_in_shards(placed).select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
