"""From raw documents to packed training sequences.

Toxic documents go, then copies and near copies; the sources that remain are
mixed to target weights and packed into sequences of 4096 tokens.

    corpus_pipeline.run(spark, "/data/corpus").write.parquet("/data/packed")
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.exact_dedup import drop_duplicate_texts
from paddock.llm.mixing import mix_sources, word_count
from paddock.llm.packing import pack_documents
from paddock.llm.simhash import drop_near_duplicates
from paddock.llm.tables import corpus_table, stored
from paddock.llm.toxicity import toxicity_model


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents less likely toxic than not, by a model of the labelled ones."""
    toxicity = toxicity_model(docs, corpus_table(spark, folder, "labels"))
    return docs.filter(toxicity(F.col("text")) < 0.5)


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of texts that are equal but for white space."""
    return drop_duplicate_texts(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Whole documents as often as the mix of their sources takes them.

    A document travels as one value, so that none of its columns can clash with those of the mix.
    """
    sized = stored(docs.select("doc_id", "source", word_count("text").alias("size"), F.struct("*").alias("document")), "sized-documents")
    return mix_sources(sized).select("document", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select("document.*")


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The place of every document's tokens in packed sequences."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("source_mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``; each one's result is stored before the next reads it."""
    docs = corpus_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs
