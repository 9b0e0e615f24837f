"""Exact deduplication, sharding, mixing and secret scans against plain Python or SQL."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import duckdb
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from paddock.llm import exact_dedup, mixing, secrets, sharding
from tests.llm.conftest import ODD_ROWS


def tuples(df):
    return [tuple(r) for r in df.collect()]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_equal_documents_match_sql(spark, folder):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    con = duckdb.connect()
    con.sql(f"CREATE VIEW documents AS SELECT * FROM '{folder}/documents.parquet'")
    got = exact_dedup.equal_documents(spark, folder)
    want = con.sql(exact_dedup.EQUAL_DOCUMENTS_SQL)
    assert sorted(tuples(got), key=repr) == sorted(want.fetchall(), key=repr)
    assert got.columns == want.columns


def test_a_text_that_fills_a_third_of_the_table_is_one_group(documents):
    rows = [(i, "same text" if i % 3 == 0 else f"text {i}") for i in range(600)] + [(900, "same  text ")]
    got = {r.doc_id: r for r in exact_dedup.duplicate_groups(documents(rows), support=0.05).collect()}
    assert len(got) == 601
    assert {got[i].keep_id for i in range(0, 600, 3)} == {900} and got[0].group_size == 201
    assert sum(r.kept for r in got.values()) == 401


def test_dropping_duplicates_keeps_one_row_of_each_group(documents):
    docs = documents(ODD_ROWS).withColumn("digest", F.lit("own column")).withColumn("kept", F.lit(1))
    left = exact_dedup.drop_duplicate_texts(docs)
    assert left.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in left.collect()) == [0, 3, 5, 6, 7, 8]
    assert exact_dedup.drop_duplicate_texts(documents([])).count() == 0


def test_new_shards_take_documents_only_into_themselves(spark):
    keys = spark.range(20_000).withColumnRenamed("id", "doc_id")
    for n in (16, 17, 20):
        before, after = (sharding.shard_of(F.col("doc_id"), sharding.cluster_tree(k)) for k in (n, n + 1))
        moved = tuples(keys.select(before.alias("a"), after.alias("b")).groupBy("a", "b").count())
        assert {b for a, b, _ in moved if a != b} == {n}
        sizes = Counter()
        for _, b, count in moved:
            sizes[b] += count
        assert max(sizes.values()) < 1.25 * 20_000 / (n + 1) and min(sizes.values()) > 0.75 * 20_000 / (n + 1)


def test_changed_weights_move_documents_only_into_or_out_of_their_subtree(spark):
    tree = {"east": {"r1": {0: 1.0, 1: 1.0}, "r2": {2: 2.0}}, "west": {"r3": {3: 1.0, 4: 3.0}}}
    heavier = {"east": {"r1": {0: 1.0, 1: 1.0}, "r2": {2: 2.0}}, "west": {"r3": {3: 1.0, 4: 6.0}}}
    keys = spark.range(20_000)
    pairs = Counter(tuples(keys.select(sharding.shard_of(F.col("id"), tree), sharding.shard_of(F.col("id"), heavier))))
    assert all(b in (3, 4) for a, b in pairs if a != b)
    share = sum(n for (a, _), n in pairs.items() if a == 4) / 20_000
    assert abs(share - 3 / 8) < 0.02


def slow_shard(doc_id, shards):
    """Descends region, rack and shard by the best weighted draw of each."""
    key = xxh64_intdigest("null" if doc_id is None else str(doc_id), 42)

    def best(weights):
        def draw(name):
            value = xxh64_intdigest(name, key)
            return math.log((value - (value >> 63 << 64)) / 2**64 + 0.5) / weights[name]

        return max(weights, key=draw)

    tree = sharding.cluster_tree(shards)
    region = best({r: sum(sum(s.values()) for s in racks.values()) for r, racks in tree.items()})
    rack = best({f"{region}/{r}": sum(s.values()) for r, s in tree[region].items()})
    return int(best({f"{rack}/{s}": w for s, w in tree[region][rack.split("/")[1]].items()}).split("/")[-1])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_documents_on_shards_match_a_plain_descent(spark, folder):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    want = []
    for doc_id, text in duckdb.sql(f"SELECT doc_id, text FROM '{folder}/documents.parquet'").fetchall():
        data = (text or "").encode()
        want.append((doc_id, len(data) + 1, zlib.crc32(data), "key", slow_shard(doc_id, 16), slow_shard(doc_id, 17)))
    got = sharding.documents_on_shards(spark, folder)
    assert sorted(tuples(got.drop("slot")), key=repr) == sorted(want, key=repr)
    slots = defaultdict(list)
    for r in got.collect():
        slots[r.shard].append(r.slot)
    assert all(sorted(numbers) == list(range(len(numbers))) for numbers in slots.values())


def test_slots_are_gapless_on_every_shard(spark, documents):
    placed = documents(ODD_ROWS + [(i, "t") for i in range(100, 900)]).withColumn("shard", sharding.shard_of(F.col("doc_id"), sharding.cluster_tree(5)))
    by_shard = defaultdict(list)
    for r in sharding.number_in_shards(placed).collect():
        by_shard[r.shard].append(r.slot)
    assert sum(map(len, by_shard.values())) == 810
    assert all(sorted(slots) == list(range(len(slots))) for slots in by_shard.values())
    assert sharding.number_in_shards(placed.limit(0)).count() == 0


def reference_targets(sizes, weights=(3, 1, 2), share=1.5):
    """Share out the budget again and again until no source is above twice its size."""
    order = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: weights[i % 3] for i, s in enumerate(order)}
    target, full, budget = {}, set(), share * sum(sizes.values())
    while True:
        open_ones = [s for s in order if s not in full]
        rest = budget - sum(2 * sizes[s] for s in full)
        for s in order:
            target[s] = 2.0 * sizes[s] if s in full else rest * weight[s] / sum(weight[x] for x in open_ones)
        above = {s for s in open_ones if target[s] > 2 * sizes[s]}
        if not above:
            return target
        full |= above


def test_mix_meets_every_target(spark, documents):
    rng = random.Random(5)
    rows = [(i, "w " * rng.randrange(60), rng.choice(["a", "a", "a", "a", "b", "é", "😀", "d", "Z", None])) for i in range(2000)]
    docs = documents(rows + [(5000, None, "nothing")]).withColumn("size", mixing.word_count("text"))
    got = mixing.mix_sources(docs).collect()
    assert len(got) == 2001
    sizes = Counter()
    for i, text, source in rows + [(5000, "", "nothing")]:
        sizes[source] += len(text.split())
    want, taken, copied = reference_targets(sizes), Counter(), Counter()
    for r in got:
        assert r.source_size == sizes[r.source] and math.isclose(r.target, want[r.source], abs_tol=1e-6)
        assert 0 <= r.taken <= 2 * r.size
        taken[r.source] += r.taken
        copied[r.source] += r.copies * r.size
    assert all(abs(taken[s] - want[s]) <= 1 and abs(copied[s] - want[s]) <= 31 for s in sizes)
    assert sorted(got, key=repr) == sorted(mixing.mix_sources(docs.repartition(7)).collect(), key=repr)


def test_mix_of_odd_and_empty_tables(documents):
    docs = documents(ODD_ROWS).withColumn("size", mixing.word_count("text")).withColumn("target", F.lit("own"))
    assert mixing.mix_sources(docs).count() == len(ODD_ROWS)
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def known_spans(text):
    """Spans of known formats, found with Python's own matcher."""
    out = []
    assign = r"""(?ai:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))"""
    for order, (kind, pattern, group, least) in enumerate([("assign", assign, 2, 6), ("access", r"AKIA[A-Z0-9]+", 0, 20), ("hex", r"[0-9a-f]+", 0, 24)]):
        out += [(m.start(), order, m.end(), kind) for m in re.finditer(pattern, text) if len(m[group]) >= least]
    return ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in sorted(out))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_known_secrets_match_a_plain_scan(spark, folder):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    texts = {r[0]: r[1] or "" for r in duckdb.sql(f"SELECT doc_id, text FROM '{folder}/documents.parquet'").fetchall()}
    got = secrets.secrets_in_documents(spark, folder).collect()
    assert len(got) == len(texts)
    for r in got:
        spans = known_spans(texts[r.doc_id])
        assert r.base_sha256 == hashlib.sha256(spans.encode()).hexdigest()
        assert [s for s in r.spans.split(",") if s and not s.startswith("entropy")] == [s for s in spans.split(",") if s]
        assert (r.n_assign, r.n_access, r.n_hex) == tuple(spans.count(k + ":") for k in ("assign", "access", "hex"))


def test_spans_of_invented_secrets(documents):
    # All credentials here are made up for this test.
    key = "zK8vQ2mX9pL4tR7wB1nC5yH3"
    texts = [
        "secret=token:abcdefgh", "😀 Token = 'abc123' x", "api_key:" + "password=ab", "deadbeef" * 3 + " " + "deadbeef" * 2,
        f"see {key} here", "id 123e4567-e89b-12d3-a456-426614174000", "sha256-" + key, "aaaaaaaaaaaaaaaaaaaaaaaaaaa1", f"token={key}", None, "",
    ]
    got = {r.doc_id: r for r in secrets.scan_documents(documents(list(enumerate(texts)))).collect()}
    for i, text in enumerate(texts):
        assert ",".join(f"{s.kind}:{s.start}:{s.end}" for s in got[i].known) == known_spans(text or "")
    assert [i for i in got if got[i].random] == [4]
    assert (got[4].random[0].start, got[4].random[0].end) == (4, 4 + len(key))


@pytest.mark.parametrize("alphabet", ["0123456789", "abcdefghijklmnopqrstuvwxyz0123456789", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"])
def test_random_keys_of_small_alphabets_are_found(documents, alphabet):
    # All keys here are made up for this test.
    rng = random.Random(8)
    keys = ["".join(rng.choices(alphabet, k=20 + i % 4)) for i in range(500)]
    keys = [key for key in keys if set(key) & set("0123456789")]
    got = secrets.scan_documents(documents([(i, f"see {key} here") for i, key in enumerate(keys)])).filter("size(random) = 1").count()
    assert got >= 0.97 * len(keys)


def test_window_entropy_matches_counting_each_window(spark):
    rng = random.Random(3)
    values = ["".join(rng.choice("0123456789abcdef"[: rng.randrange(1, 17)]) for _ in range(n)) for n in (5, 20, 21, 33, 80, 200)]

    def bits(window):
        return -sum(n / len(window) * math.log2(n / len(window)) for n in Counter(window).values())

    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = df.select("v", secrets.highest_window_entropy(F.col("v"), "0123456789abcdef").alias("bits")).collect()
    for r in got:
        assert math.isclose(r.bits, max((bits(r.v[i : i + 20]) for i in range(len(r.v) - 19)), default=0.0), abs_tol=1e-9)
