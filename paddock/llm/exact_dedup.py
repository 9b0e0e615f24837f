"""Exact deduplication of texts that differ in white space only.

Copies can be very uneven: one boilerplate text may fill a third of a corpus.
A frequent-items pass (Misra-Gries counters) names the few digests that may be
that common; their exact counts and winners are broadcast, so these rows never
meet in one task. All other groups are small and go through a plain shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.llm.tables import corpus_table, stored, text_or_empty

WHITE_SPACE = " \t\n\x0b\x0c\r"


def text_digest(text: Column) -> Column:
    """SHA-256 of the text without its ASCII white space, in hexadecimal; NULL counts as empty."""
    return F.sha2(F.translate(text_or_empty(text), WHITE_SPACE, ""), 256)


def duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", support: float = 1 / 1024) -> DataFrame:
    """Every row's group of equal texts and the row that represents it.

    Returns ``id_col``, ``keep_id``, ``group_size``, ``kept`` and
    ``text_sha256`` per input row. The longest original text stays, then the
    smallest id (NULL last). At most ``1 / support`` digests can exceed that
    share of the rows, which bounds what is broadcast.

    NULL texts equal empty ones. Rows that repeat an id within a group are all
    marked like the first. An empty table gives no rows; other columns are
    ignored.
    """
    digests = stored(
        docs.select(
            F.col(id_col).alias("id"),
            F.length(text_or_empty(text_col)).alias("length"),
            text_digest(F.col(text_col)).alias("digest"),
        ),
        "text-digests",
    )
    rank = F.struct((-F.col("length")).alias("shortness"), F.col("id").isNull().alias("no_id"), F.col("id").alias("id"))
    candidates = digests.stat.freqItems(["digest"], support).select(F.explode("digest_freqItems").alias("digest"))
    frequent = stored(
        digests.join(F.broadcast(candidates), "digest")
        .groupBy("digest")
        .agg(F.count("*").alias("group_size"), F.min(rank)["id"].alias("keep_id"))
        .filter(F.col("group_size") > support * digests.count()),
        "frequent-texts",
    )
    common = digests.join(F.broadcast(frequent), "digest")
    group = Window.partitionBy("digest")
    rest = (
        digests.join(F.broadcast(frequent), "digest", "left_anti")
        .withColumn("group_size", F.count("*").over(group))
        .withColumn("keep_id", F.first("id").over(group.orderBy(rank)))
    )
    return common.unionByName(rest).select(
        F.col("id").alias(id_col),
        "keep_id",
        "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )


def drop_duplicate_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The input rows with one row of each group of equal texts, all columns kept, whatever their names."""
    def row_key(digest: Column) -> Column:
        return F.concat_ws(":", F.col(id_col).cast("string"), digest)

    kept = duplicate_groups(docs, id_col, text_col).filter("kept").select(row_key(F.col("text_sha256")).alias("_row_key"))
    return (
        docs.select(row_key(text_digest(F.col(text_col))).alias("_row_key"), F.struct("*").alias("document"))
        .join(kept, "_row_key", "left_semi")
        .dropDuplicates(["_row_key"])
        .select("document.*")
    )


def equal_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of equal texts over all documents, one row per document."""
    return duplicate_groups(corpus_table(spark, folder, "documents"))


#: What ``equal_documents`` returns, in DuckDB SQL.
EQUAL_DOCUMENTS_SQL = r"""
WITH normalised AS (
    SELECT doc_id, length(coalesce(text, '')) AS length,
           sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS text_sha256
    FROM documents)
SELECT doc_id, first_value(doc_id) OVER (PARTITION BY text_sha256 ORDER BY length DESC, doc_id) AS keep_id,
       count(*) OVER (PARTITION BY text_sha256) AS group_size,
       doc_id = first_value(doc_id) OVER (PARTITION BY text_sha256 ORDER BY length DESC, doc_id) AS kept, text_sha256
FROM normalised
"""
