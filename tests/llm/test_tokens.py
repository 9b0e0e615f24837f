"""Token files and packed sequences against the tokenizer itself."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest

from paddock.llm import packing, token_files
from paddock.llm.tokens import TextEncoder
from tests.llm.conftest import ODD_ROWS


@pytest.fixture(scope="module")
def encode():
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_remembered_words_give_the_ids_of_whole_texts(name):
    encoder = TextEncoder(os.path.join(os.environ["TOKENIZER_DIR"], name))
    rng = random.Random(1)
    parts = ["Don't", "ΑΣ", "İx", "a|b", "|", "é", "́", " ", "\n", " ", " ", "\x1c", "\x85", "<|endoftext|>", "12,5", "😀", "x" * 300, "they'll", "é"]
    texts = ["".join(rng.choices(parts, k=40)) for _ in range(60)] + ["", " "]
    want = [e.ids for e in encoder.tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode(texts)] == want
    assert encoder.by_word == name.startswith("word")


def test_known_words_need_no_encoding_in_other_case_or_before_punctuation(monkeypatch):
    encoder = TextEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    original, asked = encoder._ids, []
    encoder.encode(["word é , )."])
    monkeypatch.setattr(encoder, "_ids", lambda texts: asked.extend(texts) or original(texts))
    encoder.encode(["Word, WORD). word, é,"])
    assert asked == []
    stems = ["Word", "É", "H\u0331", "T\u0308", "h\u0331", "e\u0301", "×", "…", "rock'", "don'T", "'S", "7", "ΑΣ", "ß", "中", "a\u0344", "T\u0344", "\u212a", "<|ENDOFTEXT|>", "<|endoftext|>"]
    texts = [stem + sign for stem in stems for sign in ("", ",", ").", "'", "',", "|", "-x", "…,", "<", "<\u0338")]
    texts += [" ".join(texts[i::7]) for i in range(7)]
    want = [e.ids for e in encoder.tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode(texts)] == want


def test_boundaries_are_found_one_by_one():
    rng = random.Random(2)
    for lengths in ([1], [5], [1] * 200, [rng.randrange(1, 3000) for _ in range(1000)], [1] * 90 + [10**7] + [2] * 90):
        ends = np.cumsum(lengths)
        code = token_files.Boundaries.of(ends)
        assert [code.end(i) for i in range(len(ends))] == ends.tolist()
    ends = np.cumsum([rng.randrange(1, 3000) for _ in range(1000)])
    code = token_files.Boundaries.of(ends)
    assert len(code.low) + len(code.high) + len(code.places) < 1000 * 14 / 8


def test_token_files_hold_every_document_in_order(spark, documents, encode, monkeypatch):
    rows = [(i, f"text number {i} " * (i % 40)) for i in random.Random(4).sample(range(10, 900), 500)] + ODD_ROWS
    stored = token_files.write_token_files(documents(rows).repartition(3), "word_bpe_49k.json", 1)
    got = sorted(token_files.read_token_files(stored).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in got] == sorted((r[0] for r in rows), key=lambda i: -1 if i is None else i)
    texts, start = {r[0]: r[1] for r in rows}, 0
    for r in got:
        ids = encode(texts[r.doc_id])
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(ids), crc(ids))
        start += len(ids)
    empty = token_files.write_token_files(documents([]), "word_bpe_49k.json", 1)
    assert token_files.read_token_files(empty).count() == 0


def test_packed_pieces_fill_sequences_without_gaps(spark, documents, encode):
    rng = random.Random(6)
    rows = [(i, "some words here " * rng.randrange(900)) for i in range(20, 320)] + ODD_ROWS
    got = packing.pack_documents(documents(rows)).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in got:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    for doc_id, text in {r[0]: r[1] for r in rows}.items():
        ids = encode(text)
        want = [(i // 4096, i, len(ids[i : i + 4096]), crc(ids[i : i + 4096])) for i in range(0, len(ids), 4096)] * (2 if doc_id == 4 else 1)
        assert sorted((r.piece, r.start, r.length, r.ids_crc32) for r in pieces[doc_id]) == want
    total = 0
    for spans in sequences.values():
        end = 0
        for offset, length in sorted(spans):
            assert offset == end
            end += length
        assert end <= 4096
        total += end
    assert len(sequences) <= -(-total // 4096) + 1
    assert packing.pack_documents(documents([])).count() == 0


def test_best_fit_respects_every_capacity():
    rng = random.Random(7)
    lengths = np.array(sorted((rng.randrange(1, 100) for _ in range(500)), reverse=True))
    sequence, offset = packing.best_fit(lengths, packing.Capacity(tokens=100, documents=3, attention=6000))
    for s in set(sequence.tolist()):
        own = lengths[sequence == s]
        assert len(own) <= 3 and own.sum() <= 100 and ((own**2).sum() <= 6000 or len(own) == 1)
        assert sorted(offset[sequence == s].tolist()) == [0, *np.cumsum(own)[:-1].tolist()]
