"""Aligned tokens equal a walk over both token sequences, whole texts encoded at once."""

import hashlib
import os
from collections import Counter
from functools import cache

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from paddock.llm import alignment
from tests.llm.conftest import ODD_ROWS

A, B = "byte_bpe_50k.json", "piece_bpe_32k.model"
ODD_TEXTS = [
    " ", "  ", "a  b", "a\n\n  b", "a \n b\t c", " lead", "trail  ", "<|endoftext|> <s> x</s>", "▁x", "é😀 ñ  ", "x\x1c !\x1cy", "a\xa0 b",
    "\x00 nul", "'s 't  's", "a　 b", "é ﬁ ①", "﻿ a", "a\r\n b", "　", "don't stop",
]


@cache
def tokenizers():
    folder = os.environ["TOKENIZER_DIR"]
    a_side = Tokenizer.from_file(os.path.join(folder, A))
    a_side.encode_special_tokens = True
    return a_side, SentencePieceProcessor(model_file=os.path.join(folder, B))


def walk(text):
    """n_a, n_b, groups and linked (a, b) pairs of one text."""
    a_side, b_side = tokenizers()
    a_ids, b_ids = (a_side.encode(" " + text, add_special_tokens=False).ids, b_side.encode(text)) if text else ([], [])
    sides = alignment.aligner(A, B)
    a_bytes, b_bytes = [sides.a.token_bytes[i] for i in a_ids], [sides.b.token_bytes[i] for i in b_ids]
    if not text or not b"".join(a_bytes) == b"".join(b_bytes) == (" " + text).encode():
        return 0, 0, "", []
    groups, links, i, j, at = [], [], 0, 0, [0, 0]
    while i < len(a_ids):
        first = i, j
        while True:
            if at[0] <= at[1]:
                at[0] += len(a_bytes[i])
                i += 1
            else:
                at[1] += len(b_bytes[j])
                j += 1
            if at[0] == at[1]:
                break
        groups.append(",".join(map(str, a_ids[first[0] : i])) + "|" + ",".join(map(str, b_ids[first[1] : j])))
        links.append((a_ids[i - 1], b_ids[j - 1]))
    return len(a_ids), len(b_ids), ";".join(groups), links


def expected(rows):
    walked = [(doc_id, *walk(text)) for doc_id, text in rows]
    counts = Counter(link for row in walked for link in row[4])
    best = Counter()
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    return [
        (doc_id, n_a, n_b, len(links), len(links), sum(counts[link] == best[link[1]] for link in links), sum(counts[link] for link in links),
         hashlib.sha256(groups.encode()).hexdigest() if groups else "")
        for doc_id, n_a, n_b, groups, links in walked
    ]


@pytest.fixture(params=["by word", "whole texts", "long texts in parts", "forgetful"])
def way(request, monkeypatch):
    side = alignment.Aligner(*(os.path.join(os.environ["TOKENIZER_DIR"], name) for name in (A, B)))
    assert side.by_word
    side.by_word = request.param != "whole texts"
    monkeypatch.setattr(alignment, "CHARACTERS_AT_ONCE", 40 if "parts" in request.param else 10**6)
    monkeypatch.setattr(alignment, "REMEMBERED_WORDS", 3 if request.param == "forgetful" else 10**6)
    return side


def test_groups_and_links_of_odd_texts(way):
    texts = ODD_TEXTS + [text for _, text, _ in ODD_ROWS if text and len(text) < 5000]
    together = way.align([way.words(text) for text in texts])
    for text, one in zip(texts, together, strict=True):
        for found in (one, way.align_long(way.words(text))):
            n_a, n_b, groups, links = found or (0, 0, b"", [])
            size = len(way.b.lengths)
            assert (n_a, n_b, groups.decode(), [divmod(int(link), size) for link in links]) == walk(text), text


def test_all_documents(spark, odd):
    rows = spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect()
    found = alignment.documents_in_two_tokenizers(spark, odd)
    assert found.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    assert sorted(map(tuple, found.collect())) == sorted(expected(rows))


def test_odd_rows_and_clashing_columns(spark, documents):
    docs = documents(ODD_ROWS).withColumn("groups", F.lit(1)).withColumn("links", F.lit(1)).withColumn("n_a", F.lit("x"))
    found = alignment.aligned_tokens(docs, A, B).select("doc_id", "n_a", "n_b", "groups").collect()
    assert sorted(map(repr, map(tuple, found))) == sorted(repr((doc_id, *walk(text)[:3])) for doc_id, text, _ in ODD_ROWS)
    empty = alignment.aligned_tokens(docs.limit(0), A, B)
    assert alignment.link_support(empty, 32_000).collect() == []
