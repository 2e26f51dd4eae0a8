import re
import time
from collections import Counter

import pytest

from badgelog.llm import license_scan, personal_data, quality_rules

# Identifiers and notices below are made up for these tests.
EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def counted(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = Counter(zip(words, words[1:], words[2:]))
    places = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(places), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)))


def test_word_statistics_match_a_plain_count(odd_docs, no_docs):
    fields = ("n_words", "word_chars", "n_repeat_words", "n_symbols", "n_dup_lines")
    got = quality_rules.judged(odd_docs).collect()
    assert sorted(tuple(r[f] for f in fields) for r in got) == sorted(counted(r["text"]) for r in odd_docs.collect())
    assert all(not (r["base_failed"] and r["kept"]) for r in got)
    assert quality_rules.judged(no_docs).count() == 0


def test_unusual_text_is_dropped_and_usual_text_kept(spark):
    import random
    rng = random.Random(4)
    common = quality_rules.COMMON_WORDS["en"]
    usual = lambda: " ".join(rng.choice(common) if rng.random() < 0.5 else "".join(rng.choices("abcdefgh", k=6))
                             for _ in range(200))
    rows = [(i, usual(), "en") for i in range(60)] + [(99, usual().upper().replace(" ", "!! "), "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert [r["doc_id"] for r in quality_rules.judged(docs).where("not kept").collect()] == [99]


def test_long_text_without_common_words_is_dropped(spark):
    import random
    rng = random.Random(13)
    common = quality_rules.COMMON_WORDS["en"]
    text = lambda share: " ".join(rng.choice(common) if rng.random() < share else "".join(rng.choices("abcdefgh", k=4))
                                  for _ in range(400))
    docs = spark.createDataFrame([(i, text(0.25), "en") for i in range(60)] + [(99, text(0), "en")],
                                 "doc_id long, text string, lang string")
    assert [r["doc_id"] for r in quality_rules.judged(docs).where("not kept").collect()] == [99]


def test_license_phrases_and_notices(spark, odd_docs, no_docs):
    texts = ["All Rights Reserved. all rights reserved", "under CC-BY terms", "rights reserved",
             "Intro.\nLicensed under the Apache License, Version 2.0.\nMore", "apache under license",
             "Released under the MIT license", "GNU general-public license, CC BY"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: tuple(r)[1:] for r in license_scan.scan(docs).collect()}
    assert got[0] == (6, 2, 0, 3, "reserved", "reserved", 1.0)
    assert got[1][1:6] == (1, 1, 1, "cc-by", "cc-by")
    assert got[2] == (2, 0, None, None, "", "", 0.0)
    assert got[3][4:] == ("", "apache-2.0", 1.0)
    assert got[4][5] == "" and got[5][5] == "mit" and got[6][4] == "cc-by,gpl"
    assert license_scan.scan(odd_docs).count() == odd_docs.count()
    assert license_scan.scan(no_docs).count() == 0


def test_wrapped_notices_are_found(spark):
    texts = ["""/*
 * Permission is hereby granted, free of charge, to any
 * person obtaining a copy of this software and associated
 * documentation files (the "Software"), to deal in the Software""",
             """# Redistribution and use in source and binary forms, with or
# without modification, are permitted provided that the
# following conditions are met:""",
             """This Source Code Form is subject to the terms
of the Mozilla Public
License, v. 2.0. If a copy""",
             # The words of a notice, but far apart.
             "\n".join(f"{w} one two three four five six" for w in "released under the mit license".split())]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r["doc_id"]: r["labels"] for r in license_scan.scan(docs).collect()} == {0: "mit", 1: "bsd", 2: "mpl-2.0", 3: ""}


def test_notice_join_finds_exactly_the_blocks_over_the_threshold(spark):
    import random
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(14)]
    templates = {"a": [" ".join(vocabulary[:6])], "b": [" ".join(vocabulary[4:14])], "c": ["w0 w13"]}
    texts = ["\n".join(" ".join(rng.choices(vocabulary, k=rng.randint(0, 14))) for _ in range(6)) for _ in range(80)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {(r["doc_id"], r["block_no"], r["label"]) for r in license_scan.template_matches(docs, templates, 0.6).collect()}
    want = {(d, n, label) for d, t in enumerate(texts) for n, block in enumerate(t.split("\n"))
            for label, (words,) in templates.items()
            if len(set(words.split()) & set(block.split())) >= 0.6 * len(set(words.split()))}
    assert got == want and want


def test_plain_identifiers_match_the_patterns():
    import random
    rng = random.Random(6)
    pieces = ["a.b", "@", "x-y", ".com", " ", "+1", "555", "-", "(", ")", "1.2.3.4", "999.1.1.1", "4111 1111 1111 1111", "\n"]
    for _ in range(3000):
        text = "".join(rng.choices(pieces, k=12))
        spans = personal_data.plain_spans(text)
        assert [s[1:] for s in spans if s[0] == "email"] == [m.span() for m in EMAIL.finditer(text)]
        assert [s[1:] for s in spans if s[0] == "phone"] == [
            m.span() for m in PHONE.finditer(text) if 10 <= len(re.sub(r"\D", "", m.group())) <= 15]


@pytest.mark.parametrize("text, found", [
    ("mail jo (at) example [dot] com now", ["jo (at) example [dot] com"]),
    ("jo at mail dot example dot org", ["jo at mail dot example dot org"]),
    ("jо＠example.com", ["jо＠example.com"]),
    ("call plus one six four eight five five five three two one nine", ["plus one six four eight five five five three two one nine"]),
    ("10 dot 0 dot 0 dot 7", ["10 dot 0 dot 0 dot 7"]),
    ("jo​@exa­mple.com", ["jo​@exa­mple.com"]),
    ("+1 415 five five five 1234", ["+1 415 five five five 1234"]),
    ("at one nine two dot one six eight dot one dot one now", ["one nine two dot one six eight dot one dot one"]),
    ("call +1 415 555 1234 one more time", ["+1 415 555 1234"]),
    ("see you at the red dot on one of two maps", []),
])
def test_disguised_identifiers_are_reported_in_the_source_text(text, found):
    assert [text[a:b] for _, a, b in personal_data.all_spans(text)[1]] == found
    assert all(x not in personal_data.redacted(text) for x in found)


def test_endless_runs_take_linear_time():
    start = time.process_time()
    for run in ("a", "1", "+", "a@", " ", "one ", "1.", "(at"):
        personal_data.all_spans(run * 200_000)
    assert time.process_time() - start < 20


def test_personal_data_of_odd_documents(odd_docs, no_docs):
    ids = lambda rows: sorted(repr(r["doc_id"]) for r in rows.collect())
    assert ids(personal_data.find_personal_data(odd_docs)) == ids(odd_docs)
    redacted = personal_data.redact_documents(odd_docs)
    assert redacted.columns == odd_docs.columns
    assert sorted(map(repr, redacted.collect())) == sorted(map(repr, odd_docs.collect()))
    assert personal_data.find_personal_data(no_docs).count() == 0
