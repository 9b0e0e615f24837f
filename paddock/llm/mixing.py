"""Mixing sources of documents to target weights.

Each source's documents are ordered by a hash, running totals of their sizes
are computed in parallel, and the order is cut where the source's budget ends.
A budget above the source's size repeats whole epochs first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.llm.prefix_sums import total_before
from paddock.llm.tables import corpus_table, stored, text_or_empty


def word_count(text: str | Column) -> Column:
    """Number of words: runs of anything but ASCII white space; 0 for NULL."""
    return F.regexp_count(text_or_empty(text), F.lit("[^\\x20\\x09-\\x0D]+")).cast("long")


def source_targets(sources: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, epochs: float = 2.0) -> DataFrame:
    """Add ``target`` to one row per source with ``source`` and ``source_size``.

    Sources in code-point order (NULL last) take the weights in turn and share
    ``share`` times the total size. No target exceeds ``epochs`` times its
    source's size; what a source can't take goes to the others by weight.

    With sources ordered by limit per unit of weight, the level per unit of
    weight once the first k sources are full is largest at the right k.
    """
    everything = Window.partitionBy()
    by_name = everything.orderBy(F.col("source").asc_nulls_last())
    by_limit = everything.orderBy(F.col("_limit") / F.col("_weight"), "_place")
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    full_before = F.coalesce(F.sum("_limit").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weight_from_here = F.sum("_weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    return (
        sources.withColumn("_place", F.row_number().over(by_name) - 1)
        .withColumn("_weight", F.get(cycle, F.col("_place") % len(weights)))
        .withColumn("_limit", F.col("source_size") * F.lit(float(epochs)))
        .withColumn("_budget", F.sum("source_size").over(everything) * F.lit(float(share)))
        .withColumn("_level", (F.col("_budget") - full_before) / weight_from_here)
        .withColumn("target", F.least("_limit", F.col("_weight") * F.max("_level").over(everything)))
        .drop("_place", "_weight", "_limit", "_budget", "_level")
    )


def mix_sources(docs: DataFrame, id_col: str = "doc_id", seed: int = 17, **shares) -> DataFrame:
    """Add to each document how much of it the mix takes.

    ``docs`` has ``source`` and ``size``. Adds ``source_size``, ``target``,
    ``taken`` (size taken, repeats counted; each source's sum is its target
    rounded) and ``copies`` (whole documents: how often the document appears
    when none is cut, within half a document of the target). ``shares`` are the
    options of :func:`source_targets`.

    Documents without a size are never cut. Repeated rows are documents of
    their own. The columns added replace input columns of the same name.
    """
    docs = docs.drop("source_size", "target", "taken", "copies")
    sources = docs.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sources, **shares).withColumn("_source_key", _source_key())
    keyed = docs.withColumn("_source_key", _source_key()).withColumn("_order", F.xxhash64(F.lit(seed), id_col))
    left = F.col("_rest") - F.col("_before")
    return (
        total_before(keyed, "_source_key", "_order", "size", "_before", tie=id_col)
        .join(targets.drop("source"), "_source_key")
        .withColumn("_epochs", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0))
        .withColumn("_rest", F.round(F.col("target") - F.col("_epochs") * F.col("source_size")).cast("long"))
        .withColumn("taken", F.col("_epochs") * F.col("size") + F.greatest(F.lit(0), F.least("size", left)))
        .withColumn("copies", (F.col("_epochs") + (2 * left > F.col("size")).cast("int")).cast("int"))
        .drop("_source_key", "_order", "_before", "_epochs", "_rest")
    )


def _source_key() -> Column:
    """The source as a key that is never NULL."""
    return F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit(""))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources takes.

    NULL texts have no words. Words are counted once; the counts are stored
    before sizes are summed and documents ordered.
    """
    sizes = corpus_table(spark, folder, "documents").select("doc_id", "source", word_count("text").alias("size"))
    return mix_sources(stored(sizes, "document-sizes")).select("doc_id", "size", "source_size", "target", "taken")
