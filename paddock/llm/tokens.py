"""Token ids of whole texts, with any tokenizer file of the ``tokenizers`` library."""

from __future__ import annotations

import os
import re
from collections.abc import Collection, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: Memory that one Python worker may use to remember encoded words.
REMEMBERED_BYTES = 150_000_000
#: Punctuation that can be encoded apart from a word before it; an apostrophe can belong to the word, a bar to a special token.
PUNCTUATION = b"!\"#$%&()*+,-./:;<=>?@[\\]^_`{}~"
#: Latin letters beyond ASCII in UTF-8, U+00C0 to U+023F.
LATIN_AT_END = re.compile(rb"\xc3[\x80-\x96\x98-\xb6\xb8-\xbf]|[\xc4-\xc8][\x80-\xbf]")


class TextEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids.

    Tokenizers that drop white space encode each word on its own, so words met
    before are looked up. Where the tokenizer allows it, words that differ only
    in A-Z and a-z are one word, and punctuation behind a word is looked up apart.
    Other tokenizers get the whole text.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.words: dict[bytes, bytes] = {}
        self.size = 0
        bar, apart = self._ids(["|", "a|b | c\n\n d"])
        self.by_word = len(bar) == 1 and apart == [i for part in self._ids(["a|b", "|", "c", "d"]) for i in part]
        self.bar = bar
        upper, lower = self._ids(["A B C D E F G H I J K L M N O P Q R S T U V W X Y Z THE", "a b c d e f g h i j k l m n o p q r s t u v w x y z the"])
        self.any_case = upper == lower
        signs = PUNCTUATION.decode()
        endings = [*signs, "...", "),", '."', "***", "-"]
        stems = ["the", "7", "é"]
        whole = self._ids([stem + ending for stem in stems for ending in endings])
        apart = dict(zip([*stems, *endings], self._ids([*stems, *endings]), strict=True))
        self.by_sign = whole == [apart[stem] + apart[ending] for stem in stems for ending in endings]

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode(self, texts: list[str | None]) -> list[bytes]:
        if not self.by_word:
            return [np.array(ids, "<u4").tobytes() for ids in self._ids([t or "" for t in texts])]
        if self.size > REMEMBERED_BYTES:
            self.words.clear()
            self.size = 0
        split = [self._words(text or "") for text in texts]
        self._learn(set().union(*split).difference(self.words))
        return [b"".join(map(self.words.__getitem__, words)) for words in split]

    def _words(self, text: str) -> list[bytes]:
        """Words in lower case where that can't matter: special tokens have bars, and some letters compose with a mark in one case alone."""
        raw = text.encode()
        plain = self.any_case and b"|" not in raw and b"\xcc" not in raw and b"\xcd" not in raw
        return (raw.lower() if plain else raw).split()

    def _learn(self, new: set[bytes]) -> None:
        """Find the ids of new words; those that end in punctuation are put together from two parts."""
        if not self.by_sign:
            self._encode_words(new)
            return
        ending = {}
        for word in new:
            stem = word.rstrip(PUNCTUATION)
            if len(stem) < len(word) and (stem[-1:].isalnum() or LATIN_AT_END.search(stem[-2:])) and b"|" not in word:
                ending[word] = stem, word[len(stem) :]
        self._encode_words(new.difference(ending).union(*ending.values()).difference(self.words))
        for word, (stem, signs) in ending.items():
            self.words[word] = self.words[stem] + self.words[signs]
        self._count(ending)

    def _encode_words(self, new: set[bytes]) -> None:
        """Encode words, a hundred at a time with bars between them."""
        plain = [w for w in new if b"|" not in w]
        lines = [plain[i : i + 100] for i in range(0, len(plain), 100)]
        for line, ids in zip(lines, self._ids([b" | ".join(line).decode() for line in lines]), strict=True):
            ids = np.array(ids + self.bar, "<u4")
            ends = np.flatnonzero(ids == self.bar[0])
            raw, start = ids.tobytes(), 0
            for word, end in zip(line, (ends * 4).tolist(), strict=True):
                self.words[word] = raw[start:end]
                start = end + 4
        barred = [w for w in new if b"|" in w]
        for word, ids in zip(barred, self._ids([w.decode() for w in barred]), strict=True):
            self.words[word] = np.array(ids, "<u4").tobytes()
        self._count(new)

    def _count(self, new: Collection[bytes]) -> None:
        self.size += sum(map(len, new)) + sum(map(len, map(self.words.__getitem__, new))) + 170 * len(new)


@lru_cache(maxsize=2)
def text_encoder(tokenizer: str) -> TextEncoder:
    """This worker's encoder; a file name without folder is looked up in ``TOKENIZER_DIR``."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return TextEncoder(os.path.join(os.environ.get("TOKENIZER_DIR", ""), tokenizer))


def runs_of_texts(texts: list[str | None], characters: int = 2_000_000) -> Iterator[list[str | None]]:
    """Cut a list of texts into runs that hold a bounded amount of text (or one longer text)."""
    start, size = 0, 0
    for i, text in enumerate(texts):
        n = len(text or "")
        if i > start and size + n > characters:
            yield texts[start:i]
            start, size = i, 0
        size += n
    if len(texts) > start:
        yield texts[start:]


def batches_of_texts(ids: pa.Array, texts: pa.Array) -> Iterator[tuple[list, list[str | None]]]:
    """The rows of an Arrow batch in runs of bounded text (see :func:`runs_of_texts`)."""
    start = 0
    for run in runs_of_texts(texts.to_pylist()):
        yield ids[start : start + len(run)].to_pylist(), run
        start += len(run)


def text_runs(batch: pa.RecordBatch, characters: int, rows: int = 500) -> Iterator[tuple[pa.Array, list[str | None]]]:
    """The first column and the texts in the second one, in runs of bounded text; few texts at a time become Python strings."""
    for first in range(0, batch.num_rows, rows):
        start = first
        for run in runs_of_texts(batch.column(1).slice(first, rows).to_pylist(), characters):
            yield batch.column(0).slice(start, len(run)), run
            start += len(run)


def token_ids(docs: DataFrame, tokenizer: str, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``ids`` (binary, little-endian unsigned 32-bit) of every row, ``end_id`` last.

    NULL texts count as empty and have the end id alone.
    """
    end = np.array([end_id], "<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer)
        for batch in batches:
            for ids, texts in batches_of_texts(batch.column(0), batch.column(1)):
                encoded = [ids_ + end for ids_ in encoder.encode(texts)]
                yield pa.RecordBatch.from_arrays([pa.array(ids, batch.column(0).type), pa.array(encoded, pa.binary())], names=[id_col, "ids"])

    rows = docs.select(id_col, text_col)
    return rows.mapInArrow(encode, f"{id_col} {rows.schema[id_col].dataType.simpleString()}, ids binary")
