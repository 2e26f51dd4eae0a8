import random
from collections import Counter

import numpy as np
import pytest

from badgelog.llm import near_dedup, quality_model, vector_search


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_banded_alignment_counts_edits():
    rng = random.Random(7)
    for _ in range(500):
        a = np.array(rng.choices(range(4), k=rng.randint(0, 12)), np.uint64)
        b = np.array(rng.choices(range(4), k=rng.randint(0, 12)), np.uint64)
        most = rng.randint(0, 8)
        want = distance(a, b)
        assert near_dedup.edits(a, b, most) == (want if want <= most else None)


def shingle_classes(texts):
    """Classes by comparing all pairs: the smallest number of each text's class."""
    runs = []
    for text in texts:
        words = (text or "").split()
        runs.append(Counter(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))))
    root = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            shared = sum((runs[i] & runs[j]).values())
            if shared >= 0.8 * (sum(runs[i].values()) + sum(runs[j].values()) - shared):
                a, b = root[i], root[j]
                root = [min(a, b) if r in (a, b) else r for r in root]
    return root


def near_copies():
    """Made-up texts: groups of edited copies, exact copies, and texts that share a long passage."""
    rng = random.Random(8)
    words = lambda n: [f"w{rng.randrange(3000)}" for _ in range(n)]
    passage, texts = words(60), []
    for _ in range(12):
        origin = words(rng.randint(30, 300))
        for _ in range(8):
            copy = list(origin)
            for _ in range(rng.randint(0, max(1, len(copy) // 60))):
                copy[rng.randrange(len(copy))] = f"x{rng.randrange(9999)}"
            texts.append(" ".join(copy))
        texts.append(" ".join(passage + words(60)))
    return texts + texts[:10]


def test_classes_match_a_comparison_of_all_pairs(spark):
    texts = near_copies()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r["class_id"] for r in near_dedup.duplicate_classes(docs).collect()}
    assert [got[i] for i in range(len(texts))] == shingle_classes(texts)
    kept = near_dedup.without_duplicates(docs).collect()
    assert sorted(r["doc_id"] for r in kept) == sorted(set(got.values()))


def test_copies_that_are_only_like_their_original_are_one_class(spark):
    # Made-up texts: each copy has its own ten changed words, so two copies differ too much from one another.
    rng = random.Random(12)
    origins = [[f"w{rng.randrange(9000)}" for _ in range(500)] for _ in range(2)]
    texts = [" ".join(o) for o in origins]
    for i in range(600):
        copy = list(origins[i % 2])
        for place in rng.sample(range(500), 10):
            copy[place] = f"x{i}-{place}"
        texts.append(" ".join(copy))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r["class_id"] for r in near_dedup.duplicate_classes(docs).collect()}
    assert got == {i: i % 2 for i in range(len(texts))}


def test_letters_that_fill_in_one_form_stay_apart(spark):
    # Made-up letters: four of five passages are the same, the others are each letter's own; some are sent twice,
    # with a word or two changed.
    rng = random.Random(14)
    words = lambda n: [f"w{rng.randrange(9000)}" for _ in range(n)]
    form = [words(24) for _ in range(10)]
    letters = []
    for _ in range(800):
        letters.append([w for passage in form for w in (*passage, *words(6))])
    for i in range(0, 800, 20):
        again = list(letters[i])
        again[rng.randrange(len(again))] = "changed"
        letters.append(again)
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(letters)], "doc_id long, text string")
    got = {r["doc_id"]: r["class_id"] for r in near_dedup.duplicate_classes(docs).collect()}
    assert got == {i: i if i < 800 else (i - 800) * 20 for i in range(len(letters))}


def test_near_duplicates_of_odd_documents(odd_docs, no_docs):
    classes = near_dedup.duplicate_classes(odd_docs)
    assert classes.count() == odd_docs.count()
    kept = near_dedup.without_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns
    words = lambda rows: [" ".join((r["text"] or "").split()) for r in rows.collect()]
    assert sorted(words(kept)) == sorted(set(words(odd_docs)))
    assert near_dedup.duplicate_classes(no_docs).count() == near_dedup.without_duplicates(no_docs).count() == 0


def test_quality_is_learned_from_labels(spark, odd_docs, no_docs):
    rng = random.Random(9)
    word = lambda: "".join(rng.choices("abcdefgh", k=rng.randint(2, 8)))
    good = [" ".join(word() for _ in range(80)) for _ in range(300)]
    bad = [" ".join(word().upper() + "!!" if i % 2 else word() + "$$" for i in range(80)) for _ in range(100)]
    docs = spark.createDataFrame(list(enumerate(good + bad)), "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 300)) for i in range(400)], "doc_id long, quality int")
    scored = quality_model.score_documents(docs, labels).collect()
    left_out = [r for r in scored if r["held_out"]]
    assert 40 < len(left_out) < 140
    assert np.mean([r["predicted"] == int(r["doc_id"] < 300) for r in left_out]) > 0.95
    odd = quality_model.score_documents(odd_docs, labels).collect()
    assert len(odd) == odd_docs.count() and all(0 <= r["score"] <= 1 for r in odd)
    assert quality_model.good_documents(odd_docs, labels.limit(0)).columns == odd_docs.columns
    assert quality_model.score_documents(no_docs, labels).count() == 0


def test_cells_come_by_summed_distance():
    rng = np.random.default_rng(10)
    first, second = rng.random(7), rng.random(5)
    order = [first[i] + second[j] for i, j in vector_search.cells_by_distance(first, second)]
    assert len(order) == 35 and order == sorted(order)


def test_neighbours_match_brute_force(spark):
    rng = np.random.default_rng(11)
    points = np.concatenate([rng.normal(size=(700, 8)), np.ones((60, 8))]).astype("float32").round(2)
    rows = [(i, [float(x) for x in p]) for i, p in enumerate(points)]
    odd = [(900, None), (901, [0.0] * 8), (902, [1.0] * 7 + [float("nan")]), (903, [1.0] * 7 + [None]), (904, [1.0]), rows[5]]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found = vector_search.nearest(vectors, vectors.where("vec_id % 20 = 0"), k=10, candidates=300, share=0.3)
    got, hits = {}, 0
    for r in found.collect():
        got.setdefault(r["query_id"], {})[r["rank"]] = (r["score"], r["vec_id"])
    assert set(got) == set(range(0, 760, 20))
    exact = points.astype("float64")
    for query, ranked in got.items():
        far = np.sqrt(((exact - exact[query]) ** 2).sum(axis=1))
        want = sorted((far[i], i) for i in range(760) if i != query)[:10]
        ranked = [ranked[k] for k in range(1, 11)]
        assert ranked == sorted(ranked)
        assert all(score == pytest.approx(far[i], abs=1e-12) for score, i in ranked)
        hits += len({i for _, i in want} & {i for _, i in ranked})
    assert hits >= 0.9 * 10 * len(got)
    assert vector_search.nearest(vectors.limit(0), vectors.limit(0)).count() == 0
