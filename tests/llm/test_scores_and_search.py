"""Toxicity scores, hard negatives and ranked search against plain versions and held-out labels."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shopcast.llm import hard_negatives, ranked_search, toxicity

#: Invented swear words, so that no real one is needed here.
BAD = ["grobnik", "fulchard", "zemptor"]


@pytest.fixture(scope="module")
def labelled():
    """Texts made up for the tests; toxic ones hold a few of the swear words, some with endings."""
    draw = random.Random(3)
    words = ["".join(draw.choices("aeinorstlm", k=draw.randint(2, 8))) for _ in range(800)]
    rows = []
    for i in range(900):
        text, bad = draw.choices(words, k=draw.randint(20, 120)), i % 3 == 0
        for _ in range(3 if bad else 0):
            text.insert(draw.randrange(len(text)), draw.choice(BAD) + draw.choice(["", "", "en", "ist"]))
        rows.append((i, " ".join(w + ("." if draw.random() < 0.1 else "") for w in text), int(bad)))
    return rows


def test_toxic_texts_are_told_from_others_on_held_out_rows(spark, labelled):
    documents = spark.createDataFrame([(i, t, 7.0) for i, t, _ in labelled], "doc_id long, text string, score double")
    labels = spark.createDataFrame([(i, y) for i, _, y in labelled if i % 5], "doc_id long, toxic int")
    got = {r.doc_id: r.score for r in toxicity.score(documents, toxicity.fit(documents, labels)).collect()}
    held = [(got[i] >= 0.5) == y for i, _, y in labelled if i % 5 == 0]
    assert len(got) == len(labelled) and np.mean(held) > 0.97
    assert all(0 <= s <= 1 for s in got.values())


def test_altered_spellings_score_higher(labelled):
    scorer = toxicity.Scorer(toxicity.learn([t for _, t, _ in labelled], np.array([y for _, _, y in labelled])))
    plain, clean, *altered = scorer.of_texts(
        pa.array(["a grobnik", "ronil sate", "a g-r-o-b-n-i-k", "g r o b n i k", "GROBNIK!!", "a grobbnik", "a grobnikolen"])
    )
    assert plain > 0.9 > 0.1 > clean
    assert min(altered) > 0.5


def test_words_score_alike_from_memory(labelled, monkeypatch):
    model = toxicity.learn([t for _, t, _ in labelled], np.array([y for _, _, y in labelled]))
    texts = pa.array([t for _, t, _ in labelled])
    want = toxicity.Scorer(model).of_texts(texts)
    monkeypatch.setattr(toxicity, "CACHE_WORDS", 50)
    scorer = toxicity.Scorer(model)
    assert np.allclose(np.concatenate([scorer.of_texts(texts.slice(i, 90)) for i in range(0, 900, 90)]), want)


def test_toxicity_of_odd_rows(documents, odd, nothing, spark, labelled):
    model = toxicity.learn([t for _, t, _ in labelled], np.array([y for _, _, y in labelled]))
    for rows in (documents, odd, nothing):
        got = toxicity.score(rows, model).collect()
        assert len(got) == rows.count()
        assert len({r.score for r in got if not (r.text or "").strip()}) <= 1
    none = spark.createDataFrame([], "doc_id long, toxic int")
    assert toxicity.fit(odd, none) is None
    assert {r.score for r in toxicity.score(odd, None).collect()} == {0.0}


def plain_negatives(rows, positives=5, negatives=10):
    rows = [r for r in {r[0]: r for r in sorted(rows, key=str, reverse=True) if None not in r}.values()]
    width = max(len(v) for _, _, v in rows)
    vectors = {i: np.array(v + [0] * (width - len(v))) for i, _, v in rows}
    for a, label, _ in rows:
        if a % 10 == 0:
            ranked = sorted(((-int(vectors[a] @ vectors[i]), i, n) for i, n, _ in rows if i != a), key=lambda x: x[:2])
            for score, p, _ in [x for x in ranked if x[2] == label][:positives]:
                fits = [(s, i) for s, i, n in ranked if n != label and -30 * score <= -100 * s <= -90 * score]
                yield from ((a, p, k + 1, i, -score, -s) for k, (s, i) in enumerate(fits[:negatives]))


@pytest.mark.parametrize("spread", [3, 60])
def test_hard_negatives_by_all_pairs(spark, monkeypatch, spread):
    """Tight and wide groups, many equal vectors, nulls and short vectors; small steps, so lists end early."""
    monkeypatch.setattr(hard_negatives, "STEP", 16)
    draw = np.random.default_rng(spread)
    middle = draw.integers(-200, 200, (6, 12))
    rows = [(i, int(i % 4), (middle[i % 6] + draw.integers(-spread, spread, 12)).tolist()) for i in range(400)]
    rows += [(400 + i, i % 3, middle[0].tolist()) for i in range(80)]
    rows += [(500, 1, []), (501, None, [1]), (502, 1, None), (510, 2, [0] * 12), (511, 2, [5, 5])]
    table = spark.createDataFrame(rows + rows[:3], "id long, label int, vector array<long>")
    got = [tuple(r) for r in hard_negatives.mine(table, "id % 10 = 0").collect()]
    assert sorted(got) == sorted(plain_negatives(rows)) and len(got) > 500


def test_lists_end_before_their_last_row():
    draw = np.random.default_rng(2)
    vectors = np.concatenate([draw.integers(90, 110, (5000, 8)), draw.integers(-110, -90, (40000, 8))])
    block = hard_negatives.Block(np.arange(45000), np.zeros(45000, int), vectors)
    some = {"ids": np.array([0]), "labels": np.array([0]), "vectors": vectors[:1], "owner": np.array([0])}
    reads = []
    block.labels = type("Counted", (), {"__getitem__": lambda self, i: reads.append(len(i)) or np.zeros(len(i), int)})()
    found = block.best({**some, "low": np.array([-(1 << 62)]), "high": np.array([1 << 62])}, vectors[0], True, 5)
    assert len(found) == 5 and sum(reads) < 10000


def test_no_anchors_no_negatives(spark):
    assert hard_negatives.mine(spark.createDataFrame([], "id long, label int, vector array<long>"), "true").count() == 0


def terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_ranking(documents, items, k=10):
    counts = [(i, Counter(terms(t))) for i, t in documents]
    n, total = sum(bool(c) for _, c in counts), sum(sum(c.values()) for _, c in counts)
    holders = Counter(t for _, c in counts for t in c)
    for item, text in set(items):
        scores = []
        for i, c in counts:
            m = 25 + 75 * sum(c.values()) * n // max(total, 1)
            parts = [math.floor(1000 * math.log((2 * n + 2) / (2 * holders[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in terms(text)]
            scores.append((-sum(parts), -1 if i is None else i))
        yield from ((item, r + 1, i, -s) for r, (s, i) in enumerate(sorted(scores)[:k]) if s < 0)


@pytest.mark.parametrize("held", [1 << 22, 50])
def test_ranking_by_scoring_every_document(spark, documents, rows, monkeypatch, held):
    monkeypatch.setattr(ranked_search, "HELD_ENTRIES", held)
    monkeypatch.setattr(ranked_search, "FIRST_STEP", 2)
    items = [(i, (t or "")[40:300]) for i, t in rows[::3]] + [(900, None), (901, "a A a"), (901, "a A a"), (902, "?!"), (903, "nowhere")]
    got = ranked_search.search(documents, spark.createDataFrame(items, "item_id long, text string").withColumn("doc_id", F.lit("clash"))).collect()
    assert sorted(map(tuple, got)) == sorted(plain_ranking(rows, items))


def test_large_item_tables_are_searched_in_blocks(spark, documents, rows, monkeypatch):
    monkeypatch.setattr(ranked_search, "BLOCK_BYTES", 2000)
    items = [(i, t[:400]) for i, t in rows[:12]]
    got = ranked_search.search(documents, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted(map(tuple, got)) == sorted(plain_ranking(rows, items))


def test_ranking_of_nothing(odd, nothing):
    items = odd.withColumnRenamed("doc_id", "item_id")
    assert ranked_search.search(nothing, items).count() == ranked_search.search(odd, nothing.withColumnRenamed("doc_id", "item_id")).count() == 0
    assert ranked_search.search(odd, items).count() > 0
