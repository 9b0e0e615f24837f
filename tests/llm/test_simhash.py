"""Near-duplicate groups against comparing all pairs of fingerprints."""

from __future__ import annotations

import os
import random
import re

import duckdb
import numpy as np
import pytest
from xxhash import xxh64_intdigest

from paddock.llm import components, simhash
from tests.llm.conftest import ODD_ROWS


def slow_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def smallest_reachable(codes, distance=4):
    """The smallest position that each code reaches over links of at most ``distance`` bits."""
    codes = np.array(codes, np.uint64)
    a, b = np.nonzero(np.bitwise_count(codes[:, None] ^ codes[None, :]) <= distance)
    return simhash.merge_labels(np.arange(len(codes)), a, b)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_groups_match_all_pairs(spark, folder):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    rows = duckdb.sql(f"SELECT doc_id, text FROM '{folder}/documents.parquet' ORDER BY doc_id").fetchall()
    got = {r.doc_id: r for r in simhash.near_duplicate_documents(spark, folder).collect()}
    codes = [slow_fingerprint(text) for _, text in rows]
    roots = smallest_reachable(codes)
    assert len(got) == len(rows)
    for (doc_id, _), code, root in zip(rows, codes, roots, strict=True):
        assert (got[doc_id].fingerprint, got[doc_id].component_id) == (f"{code:016x}", rows[root][0])


def test_index_connects_what_all_pairs_connect():
    rng = random.Random(8)
    for count, flips in ((300, 3), (1500, 6), (1500, 20)):
        centres = [rng.getrandbits(64) for _ in range(5)]
        codes = {c ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(flips))) for c in rng.choices(centres, k=count)}
        index = simhash.GrayIndex(np.array(sorted(codes), np.uint64), root_bits=0 + 1)
        label = np.arange(len(index.codes))
        for half in (0, 1):  # codes that differ in the leading bit meet in another block
            assert (np.diff(simhash.gray_rank(index.codes).astype(object)) > 0).all()
        for a, b in index.links(4):
            label = simhash.merge_labels(label, a, b)
        top = index.codes >> np.uint64(63)
        for side in (0, 1):
            own = np.flatnonzero(top == side)
            if len(own):
                assert (label[own] == own[smallest_reachable(index.codes[own])]).all()


@pytest.mark.parametrize("distance", [0, 1, 4, 7])
def test_links_connect_all_within_any_distance(spark, distance):
    rng = random.Random(distance)
    centres = [rng.getrandbits(64) for _ in range(40)]
    codes = sorted({c ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(2 * distance + 2))) for c in rng.choices(centres, k=600)})
    place = {code: i for i, code in enumerate(np.array(codes, np.uint64).view(np.int64).tolist())}
    found = simhash.near_fingerprints(spark.createDataFrame([(code,) for code in place], "fingerprint long"), distance).collect()
    a, b = (np.array([place[r[side]] for r in found], int) for side in (0, 1))
    assert (simhash.merge_labels(np.arange(len(codes)), a, b) == smallest_reachable(codes, distance)).all()


def test_components_of_chains_and_stars(spark):
    rng = random.Random(9)
    chain = [(i, i + 1) for i in range(100, 180)]
    star = [(500, i) for i in range(300, 340)]
    links = chain + star + [(7, 7), (900, 800), (800, 900)]
    rng.shuffle(links)
    got = {r.a: r.root for r in components.component_roots(spark.createDataFrame(links, "a long, b long")).collect()}
    want = {i: 100 for i in range(101, 181)} | {i: 300 for i in [*range(301, 340), 500]} | {900: 800}
    assert got == want


def test_odd_rows_and_an_empty_table(documents):
    got = {(r.doc_id, r.fingerprint): r.component_id for r in simhash.near_duplicates(documents(ODD_ROWS)).collect()}
    assert got[(1, "0" * 16)] == got[(2, "0" * 16)] == got[(3, "0" * 16)] == 1
    assert len(got) == len(ODD_ROWS) - 1
    assert simhash.near_duplicates(documents([])).count() == 0
