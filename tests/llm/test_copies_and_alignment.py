import hashlib
import os
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from badgelog.llm import exact_dedup, middle_filling, queries, tokenizer_alignment

#: Made-up texts with markers, cut characters and white space at the ends.
MORE_TEXTS = ["a <P> b", "ends with <", "P> begins", "<S", "  lead and trail \n", "é ü 漢字 emoji 😀 mixed text",
              "one two three four five six seven eight nine ten", "double  spaces   here", "\x00 nul and \x1c separators"]


@pytest.fixture(scope="module")
def folder(spark, odd_docs, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    more = [(100 + i, t) for i, t in enumerate(MORE_TEXTS * 6)]
    docs = odd_docs.unionByName(spark.createDataFrame(more, "doc_id long, text string"), allowMissingColumns=True)
    docs.repartition(3).write.parquet(f"{path}/documents.parquet")
    return str(path)


def rows_at(spark, folder):
    return [(r["doc_id"], r["text"] or "") for r in spark.read.parquet(f"{folder}/documents.parquet").collect()]


def check_copies(got, rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[text].append(-1 if doc_id is None else doc_id)
    want = Counter()
    for ids in groups.values():
        keep = None if max(ids) == -1 else max(ids)
        want.update((None if i == -1 else i, keep, len(ids)) for i in ids)
    assert Counter((r["doc_id"], r["keep_id"], r["group_size"]) for r in got) == want
    kept = [r for r in got if r["kept"]]
    assert len(kept) == len(groups) and all(r["doc_id"] == r["keep_id"] for r in kept)


def test_exact_copies_are_found_by_content(spark, folder):
    got = queries.exact_duplicates(spark, folder).collect()
    rows = rows_at(spark, folder)
    check_copies(got, rows)
    digests = Counter(hashlib.sha256(t.encode()).hexdigest() for _, t in rows)
    assert Counter(r["text_sha256"] for r in got) == digests


def test_texts_under_one_digest_are_told_apart_by_their_bytes(spark, folder, tmp_path):
    weak = lambda text: F.length(text).cast("string")
    exact_dedup.run_dedup_stream(spark, folder, str(tmp_path), digest=weak)
    check_copies(exact_dedup.duplicates(spark, folder, str(tmp_path), digest=weak).collect(), rows_at(spark, folder))


def test_copies_are_found_across_micro_batches_and_runs(spark, tmp_path):
    data, out = f"{tmp_path}/data", f"{tmp_path}/state"
    docs = lambda ids: spark.createDataFrame([(i, f"text {i % 7}") for i in ids], "doc_id long, text string")
    rows = []
    for ids in (range(0, 20), range(20, 30)):
        docs(ids).repartition(4).write.mode("append").parquet(f"{data}/documents.parquet")
        rows += [(i, f"text {i % 7}") for i in ids]
        exact_dedup.run_dedup_stream(spark, data, out, max_files_per_trigger=2)
        check_copies(exact_dedup.duplicates(spark, data, out).collect(), rows)


def alignment_by_hand(texts):
    """Groups and links of every text, by looking at each pair of tokens."""
    pair = tokenizer_alignment.TokenPair(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"),
                                         tokenizer_alignment.piece_file())
    from tokenizers import Tokenizer
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    plain.encode_special_tokens = True
    found = []
    for text in texts:
        spans = []
        for ids, table in ((plain.encode(" " + text, add_special_tokens=False).ids, pair.a_bytes),
                           (pair.b.encode(text), pair.b_bytes)):
            at, out = 0, []
            for i in ids:
                out.append((at, at + len(table[i]), i))
                at += len(table[i])
            spans.append(out if b"".join(table[i] for i in ids) == (" " + text).encode() else [])
        a, b = spans if text and all(spans) else ([], [])
        links = [(x[2], y[2]) for x in a for y in b if x[0] < y[1] and y[0] < x[1]]
        groups, start = [], 0
        for end in sorted({x[1] for x in a} & {y[1] for y in b}):
            inside = [",".join(str(x[2]) for x in side if start < x[1] <= end) for side in (a, b)]
            groups.append("|".join(inside))
            start = end
        found.append((len(a), len(b), groups, links))
    held = Counter(link for f in found for link in set(f[3]))
    most = defaultdict(int)
    for (a, _), n in held.items():
        most[a] = max(most[a], n)
    digest = lambda groups: hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""
    return [(a, b, len(groups), len(links), sum(held[link] == most[link[0]] for link in links),
             sum(held[link] for link in links), digest(groups)) for a, b, groups, links in found]


def test_alignment_matches_a_comparison_of_all_token_pairs(spark, folder):
    rows = [(i, t) for i, t in rows_at(spark, folder) if len(t) < 1000]
    got = tokenizer_alignment.alignment_counts(spark.createDataFrame(rows, "doc_id long, text string"))
    columns = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    want = Counter((i, *r) for (i, _), r in zip(rows, alignment_by_hand([t for _, t in rows])))
    assert Counter(tuple(r[c] for c in ["doc_id", *columns]) for r in got.collect()) == want


def test_alignment_of_odd_tables(spark, odd_docs, no_docs):
    assert tokenizer_alignment.alignment_counts(odd_docs).count() == odd_docs.count()
    assert tokenizer_alignment.alignment_counts(no_docs).count() == 0
    listed = tokenizer_alignment.aligned(odd_docs, with_groups=True).where("doc_id = 3").first()
    assert re.fullmatch(r"[0-9,]+\|[0-9,]+(;[0-9,]+\|[0-9,]+)*", listed["groups"])


def rearranged_by_hand(doc_id, text):
    tokens = re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text)
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[i:i + 8], 16) for i in range(0, 32, 8))
    n = len(tokens)
    one, two = sorted((h1 % (n + 1), h2 % (n + 1)))
    if not text or re.search("<[PSM]>", text) or h3 % 100 >= 50:
        return doc_id, n, "plain", None, None, text
    prefix, middle, suffix = ("".join(t) for t in (tokens[:one], tokens[one:two], tokens[two:]))
    if h4 % 100 < 80:
        return doc_id, n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return doc_id, n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_texts_are_rearranged_and_restored(spark, folder, no_docs, monkeypatch):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    outputs = middle_filling.rearranged(docs)
    rows = rows_at(spark, folder)
    assert Counter(map(tuple, outputs.collect())) == Counter(rearranged_by_hand(*r) for r in rows)
    back = middle_filling.restored(outputs).select("doc_id", "restored").collect()
    assert Counter(map(tuple, back)) == Counter(rows)
    assert middle_filling.restored(middle_filling.rearranged(no_docs)).count() == 0


def test_rearranged_sample_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    got = {r["doc_id"]: r for r in queries.middle_filling_report(spark, sf001).collect()}
    for r in docs.select("doc_id", "text").collect():
        want, digest = rearranged_by_hand(r["doc_id"], r["text"] or ""), lambda t: hashlib.sha256(t.encode()).hexdigest()
        row = got[r["doc_id"]]
        assert tuple(row)[:5] == want[:5]
        assert (row["output_sha256"], row["restored_sha256"]) == (digest(want[5]), digest(r["text"] or ""))
