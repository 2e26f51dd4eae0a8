import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from badgelog.llm import mixing, packing


def highest_quotients(votes, seats, most):
    given = dict.fromkeys(votes, 0)
    for _ in range(min(seats, sum(most.values()))):
        open_ = [k for k in votes if given[k] < most[k]]
        given[max(open_, key=lambda k: (votes[k] / (2 * given[k] + 1)))] += 1
    return given


def test_seats_go_to_the_highest_quotients():
    rng = random.Random(1)
    for _ in range(200):
        votes = {k: rng.random() * 10 ** rng.randint(0, 3) + 0.01 for k in range(rng.randint(1, 9))}
        most = {k: rng.randint(0, 60) for k in votes}
        seats = rng.randint(0, 150)
        assert mixing.apportion(votes, seats, most) == highest_quotients(votes, seats, most)


def test_targets_stop_at_twice_the_source_and_share_the_rest():
    targets = mixing.source_targets({"a": 10, "b": 1000, None: 1000, "c": 1000})
    assert targets["a"] == 20
    assert sum(targets.values()) == pytest.approx(1.5 * 3010)
    assert targets[None] == 2000 and targets["b"] / targets["c"] == pytest.approx(2)


def test_mix_takes_each_source_near_its_target(spark):
    rng = random.Random(2)
    rows = [(i, "w " * rng.randint(0, 400), rng.choice(["a", "a", "a", "b", "c", None])) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mixing.mix_sizes(docs).collect()
    assert len(mixed) == 600 and all(0 <= r["taken"] <= 2 * r["size"] for r in mixed)
    for source in ("a", "b", "c", None):
        own = [r for r in mixed if r["source"] == source]
        assert own[0]["source_size"] == sum(r["size"] for r in own)
        assert sum(r["taken"] for r in own) == pytest.approx(own[0]["target"], abs=2 * mixing.BLOCK_WORDS + 2)
    assert sorted(map(repr, mixed)) == sorted(map(repr, mixing.mix_sizes(docs).collect()))
    texts = mixing.mix_documents(docs)
    assert texts.columns == docs.columns
    assert texts.agg(F.sum(mixing.word_count(F.col("text")))).first()[0] == sum(r["taken"] for r in mixed)


def test_mix_of_odd_documents(odd_docs, no_docs):
    assert mixing.mix_sizes(odd_docs).count() == odd_docs.count()
    assert mixing.mix_documents(odd_docs).columns == odd_docs.columns
    assert mixing.mix_sizes(no_docs).count() == mixing.mix_documents(no_docs).count() == 0


def test_open_sequences_take_the_fullest_that_fits():
    rng = random.Random(3)
    for most in (1, 3, 50):
        sequences, free, made = packing.OpenSequences(100, most), {}, 0
        for _ in range(2000):
            size = rng.randint(1, 100)
            number, at = sequences.place(size)
            fits = [f for f in free.values() if f >= size]
            if fits:
                assert free[number] == min(fits)
            else:
                assert number == made
                made, free[number] = made + 1, 100
            assert at == 100 - free[number]
            left = free.pop(number) - size
            if left and len(free) == most:
                fullest = min(free.values())
                closed = [k for k, f in free.items() if f == fullest and k not in sequences.by_free[f]]
                assert len(closed) == 1
                del free[closed[0]]
            if left:
                free[number] = left


def test_pieces_hold_the_tokenizers_ids_without_gaps(odd_docs, no_docs):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = packing.pack_documents(odd_docs, with_ids=True).collect()
    got = {}
    for row in rows:
        ids = np.array(row["ids"], "<u4")
        assert zlib.crc32(ids.tobytes()) == row["ids_crc32"] and len(ids) == row["length"] <= 1024
        got.setdefault(row["doc_id"], []).append((row["piece"], row["start"], row["ids"]))
    for doc in odd_docs.where("doc_id <> 8 or doc_id is null").collect():
        pieces = sorted(got[doc["doc_id"]])
        assert [p[0] for p in pieces] == list(range(len(pieces)))
        ids = [i for p in pieces for i in p[2]]
        assert ids == tokenizer.encode(doc["text"] or "", add_special_tokens=False).ids + [packing.END]
        assert all(len(p[2]) == 1024 for p in pieces[1:])
    sequences = {}
    for row in rows:
        sequences.setdefault(row["sequence_id"], []).append((row["offset"], row["length"]))
    for parts in sequences.values():
        parts.sort()
        assert [o for o, _ in parts] == [sum(n for _, n in parts[:i]) for i in range(len(parts))]
        assert sum(n for _, n in parts) <= 1024
    assert packing.pack_documents(no_docs).count() == 0
