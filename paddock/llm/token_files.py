"""Token files: concatenated ids with Elias-Fano coded document boundaries.

A file is a Parquet data set of segments in document order. Each segment holds
the ids of whole documents as one array, and where documents end as an
Elias-Fano code: about two bits a document plus the low bits, instead of a
table of 64-bit offsets. A directory of every 64th document's place in the
upper bits lets :meth:`Boundaries.end` find one boundary without decoding the
rest. Spark writes the segments, so they can lie in any store it reaches and
tasks of lost executors leave nothing behind.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.llm.tables import corpus_table, stored
from paddock.llm.tokens import batches_of_texts, text_encoder

#: Ids in a segment, at least (a segment ends with the document that reaches it).
SEGMENT_IDS = 1 << 20
SAMPLED = 64


@dataclass
class Boundaries:
    """Ascending document ends in Elias-Fano form."""

    low_width: int
    low: bytes
    high: bytes
    places: bytes

    @classmethod
    def of(cls, ends: np.ndarray) -> Boundaries:
        ends = ends.astype(np.int64)
        width = max(0, int(ends[-1] // len(ends)).bit_length() - 1)
        low = (ends[:, None] >> np.arange(width)[::-1]) & 1
        places = (ends >> width) + np.arange(len(ends))
        high = np.zeros(int(places[-1]) + 1, np.uint8)
        high[places] = 1
        return cls(width, np.packbits(low.astype(np.uint8)).tobytes(), np.packbits(high).tobytes(), places[::SAMPLED].astype("<u4").tobytes())

    def end(self, i: int) -> int:
        """Where document ``i`` ends: select the i-th set upper bit, then append the low bits."""
        block, within = divmod(i, SAMPLED)
        places = np.frombuffer(self.places, "<u4", count=min(2, len(self.places) // 4 - block), offset=4 * block)
        first = int(places[0]) // 8
        last = int(places[1]) // 8 + 1 if len(places) > 1 else len(self.high)
        bits = np.unpackbits(np.frombuffer(self.high, np.uint8, last - first, first))
        bits[: int(places[0]) % 8] = 0
        upper = 8 * first + int(bits.nonzero()[0][within]) - i
        at = i * self.low_width
        raw = int.from_bytes(self.low[at // 8 : (at + self.low_width + 7) // 8])
        spare = -(at + self.low_width) % 8
        return (upper << self.low_width) | ((raw >> spare) & ((1 << self.low_width) - 1))


SEGMENT = "part int, segment int, n_ids long, doc_ids array<{id}>, id_width int, ids binary, low_width int, low binary, high binary, places binary"


def write_token_files(docs: DataFrame, tokenizer: str, end_id: int, id_col: str = "doc_id", text_col: str = "text", label: str = "token-files") -> DataFrame:
    """Write the ids of all documents in ascending id order (NULL first) and return the stored segments.

    NULL texts count as empty: the end id alone. Repeated ids stay next to each
    other. Ids are stored in two bytes where a segment's ids allow it.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    end = np.array([end_id], "<u4").tobytes()

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer)
        part, number, doc_ids, texts, size = TaskContext.get().partitionId(), 0, [], [], 0

        def segment() -> pa.RecordBatch:
            ends = np.cumsum([len(t) // 4 for t in texts])
            ids = np.frombuffer(b"".join(texts), "<u4")
            width = 2 if ids.max() < 1 << 16 else 4
            b = Boundaries.of(ends)
            row = [part, number, len(ids), doc_ids, width, ids.astype(f"<u{width}").tobytes(), b.low_width, b.low, b.high, b.places]
            return pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip(row, types, strict=True)], names=names)

        for batch in batches:
            types = [pa.int32(), pa.int32(), pa.int64(), pa.list_(batch.column(0).type), pa.int32(), pa.binary(), pa.int32(), pa.binary(), pa.binary(), pa.binary()]
            for some_ids, some_texts in batches_of_texts(batch.column(0), batch.column(1)):
                for doc_id, ids in zip(some_ids, encoder.encode(some_texts), strict=True):
                    doc_ids.append(doc_id)
                    texts.append(ids + end)
                    size += len(ids) // 4 + 1
                    if size >= SEGMENT_IDS:
                        yield segment()
                        number, doc_ids, texts, size = number + 1, [], [], 0
        if texts:
            yield segment()

    schema = SEGMENT.format(id=id_type)
    names = [column.split()[0] for column in schema.split(", ")]
    ordered = docs.select(id_col, text_col).repartitionByRange(id_col).sortWithinPartitions(id_col)
    return stored(ordered.mapInArrow(segments, schema), label)


def read_token_files(segments: DataFrame) -> DataFrame:
    """Every document of token files: ``doc_id``, ``start`` (ids before it in all files), ``n_tokens``, ``ids_crc32``."""
    id_type = segments.schema["doc_ids"].dataType.elementType.simpleString()

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ends = Boundaries(row["low_width"], row["low"], row["high"], row["places"])
                ids = np.frombuffer(row["ids"], f"<u{row['id_width']}")
                out, start = [], 0
                for i in range(len(row["doc_ids"])):
                    end = ends.end(i)
                    out.append((start, end - start, zlib.crc32(ids[start:end].astype("<u4").tobytes())))
                    start = end
                numbers = [pa.array(column, pa.int64()) for column in zip(*out, strict=True)]
                place = [pa.array([row[name]] * len(out), pa.int32()) for name in ("part", "segment")]
                doc_ids = pa.array(row["doc_ids"], batch.schema.field("doc_ids").type.value_type)
                yield pa.RecordBatch.from_arrays([*place, doc_ids, *numbers], names=["part", "segment", "doc_id", "within", "n_tokens", "ids_crc32"])

    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy("part").orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    parts = segments.groupBy("part").agg(F.sum("n_ids").alias("n")).select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("part_start"))
    starts = (
        segments.select("part", "segment", F.coalesce(F.sum("n_ids").over(earlier), F.lit(0)).alias("segment_start"))
        .join(parts, "part")
        .select("part", "segment", (F.col("part_start") + F.col("segment_start")).alias("segment_start"))
    )
    read = segments.mapInArrow(documents, f"part int, segment int, doc_id {id_type}, within long, n_tokens long, ids_crc32 long")
    return read.join(starts, ["part", "segment"]).select("doc_id", (F.col("segment_start") + F.col("within")).alias("start"), "n_tokens", "ids_crc32")


def documents_in_token_files(spark: SparkSession, folder: str, tokenizer: str = "word_bpe_49k.json", end_id: int = 1) -> DataFrame:
    """Write all documents to token files and return where each lies in them, read back from the files."""
    return read_token_files(write_token_files(corpus_table(spark, folder, "documents"), tokenizer, end_id))
