"""Alignment of two tokenizers over the same texts.

A byte-level tokenizer (``a``) and a SentencePiece one (``b``) cut a text into
different tokens. An as-of merge per batch of texts finds, for each token's
start, the token of the other side that covers it; both directions together
give every overlap. Overlapping tokens that end at the same byte are linked,
and these ends cut both sequences into groups that hold the same bytes.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.tables import corpus_table, stored
from paddock.llm.tokens import text_runs

#: Where words begin: at a space after anything but white space. Tokens of either side never reach across.
WORD_START = re.compile(r"(?<=\S)(?= )")
#: Words that one Python worker remembers, and characters that are aligned at once (or one longer word).
REMEMBERED_WORDS = 300_000
CHARACTERS_AT_ONCE = 500_000
#: New words that are encoded as one text.
WORDS_AT_ONCE = 1000


def byte_level_characters() -> dict[str, int]:
    """The byte that each character stands for in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves; all other bytes have, in order, the characters from U+0100 on.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {chr(256 + i): byte for i, byte in enumerate(others)}


class Side:
    """One tokenizer's ids for words met so far, in flat arrays: a word's tokens lie side by side."""

    def __init__(self, encode: Callable[[list[str]], list[list[int]]], token_bytes: list[bytes]):
        self.encode, self.token_bytes = encode, token_bytes
        self.lengths = np.array([len(t) for t in token_bytes], np.int64)
        self.by_word = not any(WORD_START.search(t.decode(errors="ignore")) for t in token_bytes)
        self.clear()

    def clear(self) -> None:
        self.ids, self.first = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def learn(self, words: list[str]) -> np.ndarray:
        """Remember the tokens of new words; False where their bytes are not the word's.

        Words that do not end in white space are encoded as one text, in which
        tokens end where words do.
        """
        sound, counts, ids = np.ones(len(words), bool), np.zeros(len(words), np.int64), []
        joined = self.by_word and not any(word[-1].isspace() for word in words)
        for start in range(0, len(words), WORDS_AT_ONCE):
            some = words[start : start + WORDS_AT_ONCE]
            encoded = self.encode(["".join(some)] if joined else some)
            flat = np.concatenate([np.array(x, np.int32) for x in encoded])
            if joined and b"".join(map(self.token_bytes.__getitem__, encoded[0])) == "".join(some).encode():
                ends = np.cumsum([len(word.encode()) for word in some])
                until = np.searchsorted(np.cumsum(self.lengths[flat]), ends, "right")
                counts[start : start + len(some)] = np.diff(until, prepend=0)
            else:
                encoded = self.encode(some) if joined else encoded
                flat = np.concatenate([np.array(x, np.int32) for x in encoded])
                counts[start : start + len(some)] = [len(x) for x in encoded]
                sound[start : start + len(some)] = [b"".join([self.token_bytes[i] for i in x]) == word.encode() for word, x in zip(some, encoded, strict=True)]
            ids.append(flat)
        self.first = np.concatenate((self.first, self.first[-1] + np.cumsum(counts)))
        self.ids = np.concatenate((self.ids, *ids))
        return sound

    def tokens(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ids and ends of the tokens of words in a row, and each word's number of tokens."""
        size = self.first[words + 1] - self.first[words]
        ids = self.ids[np.arange(size.sum()) + np.repeat(self.first[words] - np.cumsum(size) + size, size)]
        return ids, np.cumsum(self.lengths[ids]), size


def byte_level_side(path: str) -> Side:
    """Any byte-level file of the ``tokenizers`` library; special tokens' strings are plain text."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    characters = byte_level_characters()
    names = [tokenizer.id_to_token(i) or "" for i in range(tokenizer.get_vocab_size())]
    token_bytes = [bytes(characters[c] for c in name) if all(c in characters for c in name) else name.encode() for name in names]
    return Side(lambda words: [e.ids for e in tokenizer.encode_batch_fast(words, add_special_tokens=False)], token_bytes)


def piece_side(path: str) -> Side:
    """Any SentencePiece model that puts a space before the text by itself."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    token_bytes = [
        bytes([int(model.id_to_piece(i)[3:-1], 16)]) if model.is_byte(i) else model.id_to_piece(i).replace("▁", " ").encode()
        for i in range(model.get_piece_size())
    ]
    space = model.piece_to_id("▁")  # the model puts none before an empty text

    def encode(words: list[str]) -> list[list[int]]:
        return [ids or [space] for ids in model.encode([word[1:] for word in words], num_threads=1)]

    return Side(encode, token_bytes)


def digits(largest: int) -> np.ndarray:
    """The decimal digits of 0 to ``largest`` as bytes, zeros behind, a row each."""
    width = len(str(largest))
    return np.array([str(i).encode() for i in range(largest + 1)], f"S{width}").view(np.uint8).reshape(-1, width)


def overlaps(start_a: np.ndarray, start_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers (a, b) of every overlapping pair of tokens, once.

    The token that starts later finds the one that covers its start. Starts
    count through all texts, so that those of one document lie together.
    """
    def covering(later: np.ndarray, other: np.ndarray) -> np.ndarray:
        tokens = pd.DataFrame({"start": other, "token": np.arange(len(other))})
        return pd.merge_asof(pd.DataFrame({"start": later}), tokens, on="start")["token"].to_numpy()

    a = covering(start_b, start_a)
    earlier = np.flatnonzero(start_a[a] < start_b)
    return np.concatenate((np.arange(len(start_a)), a[earlier])), np.concatenate((covering(start_a, start_b), earlier))


class Aligner:
    def __init__(self, a: str, b: str):
        self.a, self.b = byte_level_side(a), piece_side(b)
        self.by_word = self.a.by_word and self.b.by_word
        self.digits = digits(max(len(self.a.lengths), len(self.b.lengths)))
        self.numbers: dict[str, int] = {}
        self.sound = np.zeros(0, bool)

    def words(self, text: str) -> list[str]:
        """A space and the text, cut where no token of either side reaches across."""
        return WORD_START.split(" " + text) if self.by_word else [" " + text]

    def _numbered(self, words: list[str]) -> np.ndarray:
        if len(self.numbers) > REMEMBERED_WORDS:
            self.numbers.clear()
            self.a.clear()
            self.b.clear()
            self.sound = np.zeros(0, bool)
        new = list(set(words).difference(self.numbers))
        if new:
            plain, spaced = [word for word in new if not word[-1].isspace()], [word for word in new if word[-1].isspace()]
            new = plain + spaced
            self.numbers.update(zip(new, range(len(self.numbers), len(self.numbers) + len(new)), strict=True))
            for some in (plain, spaced):
                if some:
                    self.sound = np.append(self.sound, self.a.learn(some) & self.b.learn(some))
        return np.fromiter(map(self.numbers.__getitem__, words), np.int64, len(words))

    def align(self, texts: list[list[str]]) -> list[tuple[int, int, bytes, np.ndarray] | None]:
        """Tokens of each side, groups and links of each text, given in words; None where the tokens' bytes are not the text's.

        Groups read ``a1,a2|b1;a3|b2,b3``; a link is ``a * size of b's vocabulary + b``.
        """
        words = self._numbered([word for text in texts for word in text])
        of = np.repeat(np.arange(len(texts)), [len(text) for text in texts])
        sound = np.bincount(of[~self.sound[words]], minlength=len(texts)) == 0
        if not sound.any():
            return [None] * len(texts)
        words, of = words[sound[of]], of[sound[of]]
        (id_a, end_a, size_a), (id_b, end_b, size_b) = self.a.tokens(words), self.b.tokens(words)
        a, b = overlaps(end_a - self.a.lengths[id_a], end_b - self.b.lengths[id_b])
        linked = end_a[a] == end_b[b]
        last_a, last_b = np.zeros(len(id_a), bool), np.zeros(len(id_b), bool)
        last_a[a[linked]], last_b[b[linked]] = True, True
        link_a, link_b = last_a.nonzero()[0], last_b.nonzero()[0]
        links = id_a[link_a].astype(np.int64) * len(self.b.lengths) + id_b[link_b]
        # The groups' text has each group's tokens of a, then those of b, each with the mark that follows it.
        place_a = np.arange(len(id_a)) + np.append(0, link_b + 1)[np.cumsum(last_a) - last_a]
        place_b = np.arange(len(id_b)) + (link_a + 1)[np.cumsum(last_b) - last_b]
        letters = np.zeros((len(id_a) + len(id_b), self.digits.shape[1] + 1), np.uint8)
        for place, ids, last, mark in ((place_a, id_a, last_a, "|"), (place_b, id_b, last_b, ";")):
            letters[place, :-1] = self.digits[ids]
            letters[place, -1] = np.where(last, ord(mark), ord(","))
        stops = np.append(0, np.cumsum(np.count_nonzero(letters, axis=1)))
        written = letters[letters != 0].tobytes()
        n_a, n_b = (np.bincount(of, size, len(texts)).astype(np.int64) for size in (size_a, size_b))
        until = np.append(0, np.cumsum(n_a + n_b))
        link_until = np.append(0, np.cumsum(last_a))[np.append(0, np.cumsum(n_a))]
        return [
            (int(n_a[i]), int(n_b[i]), written[stops[until[i]] : stops[until[i + 1]] - 1], links[link_until[i] : link_until[i + 1]]) if sound[i] else None
            for i in range(len(texts))
        ]

    def align_long(self, words: list[str]) -> tuple[int, int, bytes, np.ndarray] | None:
        """One text in bounded parts: all tokens end where a word does, so the parts' groups follow each other."""
        sizes = np.cumsum([len(word) for word in words]) // CHARACTERS_AT_ONCE
        cuts = [0, *(np.flatnonzero(np.diff(sizes)) + 1).tolist(), len(words)]
        parts = []
        for start, end in zip(cuts, cuts[1:], strict=False):
            parts += self.align([words[start:end]])
            if parts[-1] is None:
                return None
        n_a, n_b, groups, links = zip(*parts, strict=True)
        return sum(n_a), sum(n_b), b";".join(groups), np.concatenate(links)


@lru_cache(maxsize=1)
def aligner(a: str, b: str) -> Aligner:
    """This worker's aligner; file names without folder are looked up in ``TOKENIZER_DIR``."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    folder = os.environ.get("TOKENIZER_DIR", "")
    return Aligner(os.path.join(folder, a), os.path.join(folder, b))


def aligned_tokens(docs: DataFrame, a: str, b: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How the tokens of two tokenizers lie over each other in every text.

    Returns per row ``id_col``, the token counts ``n_a`` and ``n_b``, ``groups``
    (ids of both sides up to each common end: ``a1,a2|b1;a3|b2,b3``) and
    ``links``, the pairs of tokens that end together, as little-endian unsigned
    64-bit numbers ``a * size of b's vocabulary + b``.

    NULL and empty texts, and texts that a tokenizer does not keep byte for
    byte, have no tokens: zeros, an empty ``groups`` and no links. Long texts
    are aligned in parts of bounded size. Repeated rows get equal results; an
    empty table gives no rows; other columns are ignored.
    """
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = aligner(a, b)
        for batch in batches:
            for ids, texts in text_runs(batch, CHARACTERS_AT_ONCE):
                full = [i for i, text in enumerate(texts) if text]
                words = [both.words(texts[i]) for i in full]
                if len(full) == 1:
                    found = [both.align_long(words[0])]
                else:
                    found = both.align(words) if full else []
                rows = [(0, 0, b"", b"")] * len(texts)
                for i, row in zip(full, found, strict=True):
                    if row is not None:
                        rows[i] = (*row[:3], row[3].astype("<u8").tobytes())
                columns = zip(*rows, strict=True)
                arrays = [pa.array(column, kind) for column, kind in zip(columns, (pa.int64(), pa.int64(), pa.binary(), pa.binary()), strict=True)]
                arrays[2] = arrays[2].cast(pa.string())
                yield pa.RecordBatch.from_arrays([ids, *arrays], names=[id_col, "n_a", "n_b", "groups", "links"])

    rows = docs.select(id_col, text_col)
    return rows.mapInArrow(align, f"{id_col} {rows.schema[id_col].dataType.simpleString()}, n_a long, n_b long, groups string, links binary")


def link_counts(aligned: DataFrame) -> DataFrame:
    """How often each ``link`` occurs in all rows (``count``)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                rows = batch.column(0).slice(start, 1000).to_pylist()
                links, counts = np.unique(np.frombuffer(b"".join(rows), "<u8"), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(links.astype(np.int64)), pa.array(counts)], names=["link", "count"])

    return aligned.select("links").mapInArrow(count, "link long, count long").groupBy("link").agg(F.sum("count").alias("count"))


def link_support(aligned: DataFrame, b_size: int) -> DataFrame:
    """Add to every row how well the corpus supports its links; the columns ``links`` and ``groups`` are kept.

    ``n_links``; ``n_best``, the links that are the most frequent one of their
    ``b`` id (ties included); ``count_sum``, the corpus-wide counts of all links
    added up. Of two tokens that end together one is the end of the other, so
    the vocabularies alone bound the number of different links, and their
    counts are broadcast.
    """
    counts = link_counts(aligned).orderBy("link").toPandas()
    link, count = counts["link"].to_numpy(np.int64), counts["count"].to_numpy(np.int64)
    highest = np.zeros(b_size, np.int64)
    np.maximum.at(highest, link % b_size, count)
    known = aligned.sparkSession.sparkContext.broadcast((link, count, count == highest[link % b_size]))

    @F.pandas_udf("n_links long, n_best long, count_sum long")
    def support(rows: pd.Series) -> pd.DataFrame:
        link, count, best = known.value
        found = [np.searchsorted(link, np.frombuffer(row, "<u8").astype(np.int64)) for row in rows]
        return pd.DataFrame({"n_links": [len(f) for f in found], "n_best": [int(best[f].sum()) for f in found], "count_sum": [int(count[f].sum()) for f in found]}, dtype="int64")

    return aligned.withColumn("_support", support("links")).select("*", "_support.*").drop("_support")


def documents_in_two_tokenizers(spark: SparkSession, folder: str, a: str = "byte_bpe_50k.json", b: str = "piece_bpe_32k.model") -> DataFrame:
    """Tokens, common groups and links of both tokenizers in every document, with the links' support in all documents."""
    aligned = aligned_tokens(corpus_table(spark, folder, "documents"), a, b)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    kept = stored(aligned.select("doc_id", "n_a", "n_b", "links", digest.alias("groups_sha256")), "aligned-tokens")
    supported = link_support(kept, len(aligner(a, b).b.lengths))
    return supported.select("doc_id", "n_a", "n_b", F.col("n_links").alias("n_groups"), "n_links", "n_best", "count_sum", "groups_sha256")
