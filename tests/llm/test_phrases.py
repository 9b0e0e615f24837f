"""Collocations equal a count of all phrases in plain Python."""

import re
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from paddock.llm import phrases
from tests.llm.conftest import DOCUMENT, ODD_ROWS

CAPITALS = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def brute_force(rows, least, most=2000):
    counts, sizes, out = defaultdict(Counter), Counter(), []
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0a-\x0d]", (text or "").translate(CAPITALS)):
            words = re.findall(r"[^ \t]+", piece)
            sizes[lang or "und"] += len(words)
            for k in (1, 2, 3):
                counts[lang or "und"].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    for lang, f in counts.items():
        candidates = {phrase: a for phrase, a in f.items() if len(phrase) > 1 and a >= least}
        longer = Counter()
        for phrase, a in candidates.items():
            if len(phrase) == 3:
                for inner in (phrase[:2], phrase[1:]):
                    longer[inner] = max(longer[inner], a)
        rows = []
        for phrase, a in candidates.items():
            if not longer[phrase] or 100 * longer[phrase] < 50 * a:
                score, _, left, right = min((10**6 * a * a // (f[phrase[:k]] * f[phrase[k:]]), k, f[phrase[:k]], f[phrase[k:]]) for k in range(1, len(phrase)))
                rows.append((-score, -a, " ".join(phrase).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(rows)[:most], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, sizes[lang], -score))
    return sorted(out)


def collected(frame):
    return sorted(map(tuple, frame.collect()))


def test_all_documents_equal_brute_force(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    assert collected(phrases.document_collocations(spark, odd)) == brute_force(docs.select("lang", "text").collect(), 10)


def test_odd_rows_repeats_overlaps_and_clashing_columns(spark):
    texts = [t for _, t, _ in ODD_ROWS] + ["a a a a.a a,b\tB  b!\x0bÄ ä Ä\x00 x", "New York new york; NEW YORK\nnew\ryork", "to be or not to be"] * 3
    rows = [(i, text, [None, "und", "de"][i % 3], "s", 0) for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, DOCUMENT).withColumn("phrase", F.lit(1)).withColumn("places", F.lit("x")).withColumn("f", F.lit(None))
    assert collected(phrases.collocations(docs, least=2)) == brute_force([(r[2], r[1]) for r in rows], 2)
    assert phrases.collocations(docs.limit(0)).collect() == []


def test_a_full_filter_changes_nothing(spark, monkeypatch):
    full = spark.sparkContext.broadcast(np.full(phrases.FILTER_SLOTS, -1).view(np.uint64))
    monkeypatch.setattr(phrases, "phrase_filter", lambda *_: full)
    docs = spark.createDataFrame([("en", "a b c a b d a b c, b c a b"), ("de", "a b c x y")] * 3, "lang string, text string")
    assert collected(phrases.collocations(docs, least=4)) == brute_force([tuple(r) for r in docs.collect()], 4)


def test_words_are_coded_anew_when_a_frequent_one_shares_its_code(spark, monkeypatch):
    hashed = F.xxhash64

    def clashing(text):  # without a salt all words look alike
        return F.when(hashed(text) == hashed("phrase"), F.lit(1).cast("long")).otherwise(hashed(text))

    monkeypatch.setattr(phrases.F, "xxhash64", clashing)
    occurrences, counts = phrases.counted_words(spark.createDataFrame([("en", "a b a b")], "lang string, text string"), 2)
    assert counts.select("w0").distinct().count() == 2 and occurrences.count() == 1


def test_counts_beyond_64_bit_products(spark, monkeypatch):
    big = 3_000_000_000
    table = spark.createDataFrame([("en", "a", 1, big + 1), ("en", "b", 1, big + 7), ("en", "a b", 2, big)], "lang string, phrase string, length int, f long")
    monkeypatch.setattr(phrases, "frequent_phrases", lambda *_: (table, spark.createDataFrame([("en", 3 * big)], "lang string, n long")))
    assert phrases.collocations(table).first()["score"] == 10**6 * big * big // ((big + 1) * (big + 7))
