import random

from corpus_pipeline import STAGES, run


def test_each_stage_feeds_the_next(spark, odd_docs, tmp_path):
    rng = random.Random(13)
    word = lambda: "".join(rng.choices("abcdefgh", k=rng.randint(2, 8)))
    good = [" ".join(word() for _ in range(120)) for _ in range(150)]
    bad = [" ".join(word().upper() + "!!" for _ in range(80)) for _ in range(60)]
    texts = good + good[:20] + ["mail jo@example.com " + good[0]] + bad        # a made-up address
    docs = spark.createDataFrame([(i, t, "en", f"s{i % 3}", len(t)) for i, t in enumerate(texts)],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    labels = spark.createDataFrame([(i, int(i < 171)) for i in range(len(texts))], "doc_id long, quality int")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    kept = docs
    for name, stage in STAGES[:-1]:
        before, kept = kept, stage(spark, kept, str(tmp_path)).cache()
        assert kept.columns == docs.columns, name
        if name == "good_quality":
            ids = {r["doc_id"] for r in kept.collect()}
            assert set(range(171)) <= ids and len(ids) < 180
        if name == "one_of_each":
            assert kept.count() < before.count() - 19
    assert kept.where("text like '%@%'").count() == 0
    pieces = run(spark, str(tmp_path))
    assert pieces.where("length > 1024 or size(ids) <> length").count() == 0 and pieces.count() > 50
