"""Vector search, text classifiers and the whole pipeline."""

from __future__ import annotations

import os
import random
from collections import Counter

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from paddock.llm import quality_model, toxicity, vector_search
from tests.llm.conftest import ODD_ROWS


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_nearest_embeddings_match_sql(spark, folder):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    con = duckdb.connect()
    con.sql(f"CREATE VIEW embeddings AS SELECT * FROM '{folder}/embeddings.parquet'")
    got = vector_search.nearest_embeddings(spark, folder)
    assert sorted(map(tuple, got.collect())) == sorted(con.sql(vector_search.NEAREST_EMBEDDINGS_SQL).fetchall())


def test_search_of_ties_zeros_short_vectors_and_few_rows(spark):
    rng = random.Random(1)
    rows = [(i, [rng.randrange(-3, 4) for _ in range(rng.choice([3, 8]))]) for i in range(300)] + [(7, [1, 1]), (400, [0] * 8), (401, [])]
    vectors = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    full = [(i, np.array(v + [0] * (8 - len(v)))) for i, v in rows]
    asked = vectors.filter("vec_id IN (3, 50, 400)")
    for k, block in ((4, 50), (500, 1000)):
        got = sorted(map(tuple, vector_search.top_k(vectors, asked, k, block).collect()))
        want = []
        for q, x in full:
            if q in (3, 50, 400):
                best = sorted((-int(x @ y), i) for i, y in full if i != q)[:k]
                want += [(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)]
        assert [(q, r, s) for q, r, _, s in got] == [(q, r, s) for q, r, _, s in sorted(want)]
        assert sorted((q, i) for q, _, i, _ in got) == sorted((q, i) for q, _, i, _ in want)
    assert vector_search.top_k(vectors.limit(0), asked, 5).count() == 0


def invented_texts(n, bad_word, seed):
    """Made-up word sequences; every fifth text holds ``bad_word`` a few times."""
    rng = random.Random(seed)
    words = ["".join(rng.choice("aeiou") + rng.choice("lmnrst") for _ in range(rng.randrange(1, 4))) for _ in range(400)]
    out = []
    for i in range(n):
        text = rng.choices(words, k=rng.randrange(20, 200))
        for _ in range(3 if i % 5 == 0 else 0):
            text.insert(rng.randrange(len(text)), bad_word)
        out.append((i, " ".join(text)))
    return out


def test_toxic_words_are_learned_from_labels(spark, documents):
    rows = invented_texts(1200, "vuxqa", 2)
    docs = documents(rows + [(2000 + i, t) for i, t, *_ in ODD_ROWS if i])
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(0, 1200) if i % 3] + [(1, None)], "doc_id long, toxic int")
    score = toxicity.toxicity_model(docs, labels)
    got = {r.doc_id: r.score for r in docs.select("doc_id", score(F.col("text")).alias("score")).collect()}
    held_out = [i for i in range(0, 1200, 3)]
    assert np.mean([(got[i] >= 0.5) == (i % 5 == 0) for i in held_out]) > 0.97
    assert all(0 <= s <= 1 for s in got.values()) and np.isclose(got[2001], got[2002]) and got[2001] < 0.5
    unlabelled = toxicity.toxicity_model(docs, labels.limit(0))
    assert docs.filter(unlabelled(F.col("text")) > 0).count() == 0


def test_characters_of_all_scripts_stay_apart():
    texts = ["где", "345", "一二", "丁亂", "😀", "ab"]
    packed, starts = toxicity.sequences(texts)
    parts = [set(part.tolist()) for part in np.split(packed, starts[1:])]
    whole = toxicity.sequences(["一二 где 😀"])[0]
    # In common are at most the spaces before the text, and those with the high bits that 一 and 丁 share.
    assert all(len(a & b) <= 1 + (i == 3 and j == 2) for i, a in enumerate(parts) for j, b in enumerate(parts[:i]))
    assert len(whole) == toxicity.ORDER + 4 + 1 + 3 + 1 + 2 + 1 and (whole >= 0).all()
    out, begins = toxicity.units("".join(chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000))
    second = np.where(np.diff(begins, append=len(out)) == 2, out[np.minimum(begins + 1, len(out) - 1)], -1)
    assert len(np.unique(out[begins] * 8192 + second)) == 0x110000 - 0x800


def slow_log_ratios(text, toxic, ordinary, others):
    """log P(toxic) - log P(ordinary) of each character but the padding, by Kneser-Ney's formulas on strings."""
    n, d = toxicity.ORDER, toxicity.DISCOUNT

    def grams(texts):
        padded = [" " * n + t + " " for t in texts]
        joined = "".join(padded) + " " * (n - 1)
        return Counter(joined[i : i + n] for i in range(sum(map(len, padded))))

    def shorter(counts):
        return Counter(gram[1:] for gram in counts)

    def likely(levels, gram, below):
        """Interpolates the level of ``gram``'s length with ``below`` of the gram without its first character."""
        counts = levels[len(gram)]
        after = [c for g, c in counts.items() if g[:-1] == gram[:-1]]
        return (max(counts[gram] - d, 0) + d * len(after) * below) / sum(after) if after else below

    everything = Counter(gram[-3:] for gram in grams(toxic + ordinary + others))
    pairs = Counter()
    for gram, count in everything.items():
        pairs[gram[1:]] += count
    out = []
    text = " " * n + text + " " * n
    for i in range(len(text) - n + 1):
        gram = text[i : i + n]
        first = sum(c for g, c in pairs.items() if g[0] == gram[-2])
        p = likely({3: everything}, gram[-3:], max(pairs[gram[-2:]] / first if first else 0, 1e-6))
        ratio = []
        for texts in (toxic, ordinary):
            levels = {n: grams(texts)}
            for size in range(n - 1, 2, -1):
                levels[size] = shorter(levels[size + 1])
            q = p
            for size in range(3, n + 1):
                q = likely(levels, gram[-size:], q)
            ratio.append(np.log(q))
        out.append(ratio[0] - ratio[1])
    return np.array(out)


def test_log_ratios_match_the_formulas_on_strings(spark):
    toxic, ordinary, others = ["bad worm", "a bad bad ape"], ["a good worm", "an ape"], ["worms and apes do good", "zebra"]
    rows = Counter()
    for column, texts in enumerate((toxic, ordinary, others)):
        for gram in toxicity.sequences(texts)[0].tolist():
            rows[gram, column] += 1
    table = [(gram, rows[gram, 0], rows[gram, 1]) for gram in sorted({gram for gram, _ in rows})]
    shared = toxicity.shared_model(spark.createDataFrame(table, "gram long, toxic long, ordinary long")).toPandas()
    seen = np.array([row for row in table if row[1] + row[2]])
    models = toxicity.ClassModels(seen[:, 0], seen[:, 1:], shared["triple"].to_numpy(), shared["likely"].to_numpy())
    for text in ("bad ape", "good apes", "zebra", "quite new", ""):
        packed, _ = toxicity.sequences([text])
        want = slow_log_ratios(text, toxic, ordinary, others)[: len(packed)]
        assert np.allclose(models.log_ratio(packed), want, atol=1e-5)


def test_a_long_text_scored_in_parts_has_the_same_features(monkeypatch):
    grams, counts = np.unique(toxicity.sequences(["some words and others"])[0], return_counts=True)
    triples = np.unique(grams & ((1 << 3 * toxicity.CHAR_BITS) - 1))
    models = toxicity.ClassModels(grams, np.column_stack((counts, counts[::-1])), triples, np.full(len(triples), 0.1))
    texts = ["others and words " * 50, None, "some"]
    whole = toxicity.text_features(texts, models)
    monkeypatch.setattr(toxicity, "SEQUENCES_AT_ONCE", 7)
    assert np.allclose(toxicity.text_features(texts, models), whole)


def test_rare_toxic_texts_are_all_learned_from(spark, documents, monkeypatch):
    monkeypatch.setattr(toxicity, "TEXTS_PER_CLASS", 240)
    docs = documents(invented_texts(2400, "vuxqa", 6))
    labels = spark.createDataFrame([(i, int(i % 10 == 0)) for i in range(2400) if i % 5 or i % 10 == 0], "doc_id long, toxic int")
    fitted = []
    fit = toxicity.logistic_fit
    monkeypatch.setattr(toxicity, "logistic_fit", lambda x, y: fitted.append(y) or fit(x, y))
    toxicity.toxicity_model(docs, labels)
    assert 0.35 < np.mean(fitted[0]) < 0.65 and len(fitted[0]) > 60


def test_network_slopes_match_differences():
    rng = np.random.default_rng(4)
    network = quality_model.Network.random(1)
    network.weights = {n: w.astype(np.float64) for n, w in network.weights.items()}
    chunks, sizes, labels = rng.integers(97, 110, (6, 40)).astype(np.uint8), np.array([1, 3, 2]), np.array([0.0, 1.0, 1.0])

    def loss():
        w = network.weights
        pooled = (network._windows(chunks) @ w["filters"]).max(axis=1) + w["filter_bias"]
        hidden = np.maximum(pooled @ w["hidden"] + w["hidden_bias"], 0)
        z = np.array([part.mean(axis=0) for part in np.split(hidden, [1, 4])]) @ w["out"] + w["out_bias"]
        return np.mean(np.logaddexp(0, z) - labels * z)

    for name, slope in network.slopes(chunks, sizes, labels).items():
        place = np.unravel_index(np.abs(slope).argmax(), slope.shape)
        network.weights[name][place] += 1e-6
        above = loss()
        network.weights[name][place] -= 2e-6
        assert np.isclose((above - loss()) / 2e-6, slope[place], rtol=1e-3)
        network.weights[name][place] += 1e-6


def test_the_score_of_a_whole_text_is_that_of_all_its_chunks():
    network, rng = quality_model.Network.random(2), np.random.default_rng(0)
    texts = ["", None, "short", *("".join(map(chr, rng.integers(97, 123, n))) for n in (248, 249, 512, 513, 5000))]
    w = network.weights
    for text, logit in zip(texts, network.logits(texts)):
        pooled = np.stack([(network._windows(chunk[None])[0] @ w["filters"]).max(axis=0) for chunk in quality_model.chunks_of(text)]) + w["filter_bias"]
        hidden = np.maximum(pooled @ w["hidden"] + w["hidden_bias"], 0).mean(axis=0)
        assert np.isclose(hidden @ w["out"] + w["out_bias"][0], logit, atol=1e-4)


def test_a_passage_deep_in_a_long_text_is_learned():
    rng = np.random.default_rng(5)
    filler = ["".join(rng.choice(list("abcdefgh "), 3000)) for _ in range(300)]
    texts = [text[:1400] + "QZ#QZ#QZ#" * 30 * (i % 2) + text[1400:] for i, text in enumerate(filler)]
    network = quality_model.fit(texts[:240], np.arange(240) % 2 * 1.0, passes=30, rate=1e-2)
    assert ((network.logits(texts[240:]) > 0) == np.arange(60) % 2).mean() > 0.95


def test_quality_of_held_out_texts(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    scored = quality_model.quality_of_documents(spark, folder).join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id")
    held_out = scored.filter("held_out AND quality IS NOT NULL").toPandas()
    good, bad = (held_out[held_out["quality"] == q]["score"].to_numpy() for q in (1, 0))
    assert (good[:, None] > bad).mean() > 0.85


def test_quality_of_odd_rows(spark, documents):
    labels = spark.createDataFrame([(2, 1), (4, 0), (7, 1), (8, 0)], "doc_id long, quality int")
    got = quality_model.quality_scores(documents(ODD_ROWS), labels).collect()
    assert len(got) == len(ODD_ROWS) and all(0 <= r.score <= 1 for r in got)
    assert {r.score for r in quality_model.quality_scores(documents(ODD_ROWS), labels.limit(0)).collect()} == {0.5}


def test_pipeline_on_odd_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    before = docs.count()
    for name, stage in corpus_pipeline.STAGES:
        after = stage(spark, docs, folder)
        if name == "packing":
            assert {"doc_id", "sequence_id", "offset"} <= set(after.columns)
        else:
            assert after.columns == docs.columns
        docs = corpus_pipeline.stored(after, name)
        count = docs.count()
        if name in ("exact_dedup", "near_dedup", "toxicity"):
            assert 0.8 * before < count <= before
        before = count


def test_every_stage_keeps_columns_that_its_own_names_clash_with(spark, documents):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    names = "size target copies taken source_size rank digest fingerprint document _kept _row_key _group _order piece ids length start offset id kept".split()
    docs = documents(ODD_ROWS).withColumns({name: F.concat(F.lit(name), F.col("doc_id").cast("string")) for name in names})
    for name, stage in corpus_pipeline.STAGES:
        rows = stage(spark, docs, folder)
        if name == "packing":
            assert rows.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()
        else:
            assert rows.columns == docs.columns and 0 < rows.count()
            assert rows.distinct().exceptAll(docs.distinct()).isEmpty()


def test_every_stage_takes_odd_rows_and_an_empty_table(spark, documents):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    for docs in (documents(ODD_ROWS), documents([])):
        for _, stage in corpus_pipeline.STAGES:
            assert (stage(spark, docs, folder).count() > 0) == (docs.count() > 0)
