"""License notices: known phrases, and a set-similarity join with notice templates.

A text block (a sentence or line) matches a template if it holds at least
``CONTAINMENT`` of the template's distinct words.  The join finds every such
block exactly.  Words are ordered by the number of documents that hold them,
rarest first; a matching block must share one of the template's first few words
(prefix filter), hold enough template words (length filter), and still be able
to reach the threshold from the places of the shared word (positional filter).
Only then are the two sets compared.

Notices are often wrapped.  A scan therefore joins whole sentences, over line
ends, and then asks for enough of the template in one line or in a run of words
not much longer than the template.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: What separates words in lower-cased text: all ASCII but digits and letters.
BREAKS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
BLOCK_END = r"\n|(?<=[.!?;])\s"
#: Ends of sentences and paragraphs; a line with comment marks alone is empty.
SENTENCE_END = r"\n[ \t\r*#/;%-]*\n|(?<=[.!?;])\s"
CONTAINMENT = 0.8

PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}
#: One sentence of each notice, as words.
TEMPLATES = {
    "apache-2.0": ["licensed under the apache license version 2 0"],
    "bsd": ["redistribution and use in source and binary forms with or without modification are"
            " permitted provided that the following conditions are met"],
    "cc-by": ["this work is licensed under a creative commons attribution 4 0 international license"],
    "cc-by-nc": ["licensed under cc by nc 4 0",
                 "this work is licensed under a creative commons attribution noncommercial 4 0"
                 " international license"],
    "gpl": ["this program is free software you can redistribute it and or modify it under the terms"
            " of the gnu general public license as published by the free software foundation",
            "this work is licensed under the gnu general public license version 3"],
    "mit": ["released under the mit license",
            "permission is hereby granted free of charge to any person obtaining a copy of this"
            " software and associated documentation files"],
    "mpl-2.0": ["this source code form is subject to the terms of the mozilla public license v 2 0"],
}


def words_of(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(text), BREAKS), "")


def _strings(values: Sequence[str]) -> Column:
    return F.array(*map(F.lit, values))


def document_frequency(docs: DataFrame, words: Sequence[str]) -> dict[str, int]:
    """How many documents hold each of ``words``: one number for each, over all documents."""
    held = docs.select(F.explode(F.array_intersect(words_of(F.col("text")), _strings(words))).alias("word"))
    found = {r["word"]: r["n"] for r in held.groupBy("word").agg(F.count("*").alias("n")).collect()}
    return {w: found.get(w, 0) for w in words}


def _joined(docs: DataFrame, templates: Mapping[str, Sequence[str]], containment: float, ends: str) -> DataFrame:
    """Text blocks between ``ends`` and the templates (label, _template, _need) of which they hold enough."""
    sets = [(label, sorted(set(t.split()))) for label, texts in templates.items() for t in texts]
    frequency = document_frequency(docs, sorted({w for _, words in sets for w in words}))
    order = sorted(frequency, key=lambda w: (frequency[w], w))
    rank = {w: i for i, w in enumerate(order)}
    prefixes = []
    for label, words in sets:
        words = sorted(words, key=rank.__getitem__)
        need = math.ceil(containment * len(words) - 1e-9)
        prefixes += [(w, label, words, need, len(words) - i) for i, w in
                     enumerate(words[:len(words) - need + 1])]
    prefix = docs.sparkSession.createDataFrame(
        prefixes, "_word string, label string, _template array<string>, _need int, _left int")
    least = min(p[3] for p in prefixes)
    others = [c for c in docs.columns if c != "text"]
    # Known words of a block in global order: the order of the first array stays.
    known = F.array_intersect(_strings(order), words_of(F.col("block")))
    blocks = (docs.select(F.struct(*others).alias("_doc"), F.posexplode(F.split("text", ends))
                          .alias("block_no", "block"))
              .withColumn("_known", known).where(F.size("_known") >= least))
    shared = F.size(F.array_intersect("_known", "_template"))
    return (blocks.select("*", F.posexplode("_known").alias("_at", "_word"))
            .join(F.broadcast(prefix), "_word")
            .where(F.size("_known") >= F.col("_need"))
            # Words shared before this one are also words of the prefix.
            .where(F.least(F.col("_left"), F.size("_known") - F.col("_at"))
                   + F.least(F.size("_template") - F.col("_left"), F.col("_at")) >= F.col("_need"))
            .where(shared >= F.col("_need"))
            .select("_doc.*", "block_no", "block", "label", "_template", "_need", shared.alias("_shared"))
            .distinct())


def template_matches(docs: DataFrame, templates: Mapping[str, Sequence[str]] = TEMPLATES,
                     containment: float = CONTAINMENT) -> DataFrame:
    """Every text block that holds enough of a template.

    Keeps the columns of ``docs`` but text, and adds block_no, block, label and
    contained (the share of the template's words in the block).  Null and empty
    texts match nothing.
    """
    contained = (F.col("_shared") / F.size("_template")).alias("contained")
    return (_joined(docs, templates, containment, BLOCK_END)
            .select(*[c for c in docs.columns if c != "text"], "block_no", "block", "label", contained).distinct())


def notices(docs: DataFrame, templates: Mapping[str, Sequence[str]] = TEMPLATES,
            containment: float = CONTAINMENT) -> DataFrame:
    """Notices in one line or wrapped over several: the columns of ``docs`` but text, label and contained."""
    held = lambda words: F.size(F.array_intersect(F.col("_template"), words))
    length = F.ceil(F.size("_template") / F.lit(containment)).cast("int")
    runs = lambda w: F.transform(F.sequence(F.lit(0), F.greatest(F.size(w) - length, F.lit(0))),
                                 lambda i: held(F.slice(w, i + 1, length)))
    lines = F.transform(F.split("block", "\n"), lambda line: held(words_of(line)))
    across = F.flatten(F.transform(F.array(words_of(F.col("block"))), runs))
    return (_joined(docs, templates, containment, SENTENCE_END)
            .withColumn("_most", F.array_max(F.concat(lines, across))).where("_most >= _need")
            .select(*[c for c in docs.columns if c != "text"], "label",
                    (F.col("_most") / F.size("_template")).alias("contained")))


def _places(words: Column, phrase: str) -> Column:
    first, *rest = phrase.split()
    same = lambda w, i: [F.get(w, i + k + 1) == x for k, x in enumerate(rest)]

    def found(w: Column) -> Column:
        at = F.transform(w, lambda x, i: F.when(x == first, i))
        return F.filter(F.array_compact(at), lambda i: F.forall(F.array(*same(w, i)), lambda ok: F.coalesce(ok, F.lit(False))))
    return F.when(F.array_contains(words, phrase.split()[-1]),
                  F.get(F.transform(F.array(words), found), F.lit(0))).otherwise(F.array().cast("array<int>"))


def scan(docs: DataFrame, phrases: Mapping[str, str] = PHRASES,
         templates: Mapping[str, Sequence[str]] = TEMPLATES,
         containment: float = CONTAINMENT) -> DataFrame:
    """License phrases and notices of each document (doc_id, text).

    Returns doc_id, n_words, n_base (places of phrases), first_word and last_word
    (their smallest and largest start, from 0), base_labels, labels (of phrases and
    templates) and score: 1 for a phrase, else the largest contained share of a
    matching template, else 0.  A null text is empty.  Equal rows get equal results.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    keyed = docs.select("doc_id", text.alias("text"), F.sha2(text, 256).alias("_key"))
    counted = keyed.select("doc_id", "_key", words_of(F.col("text")).alias("_words"))
    starts = {p: f"_places_{i}" for i, p in enumerate(phrases)}
    counted = counted.select("doc_id", "_key", F.size("_words").cast("long").alias("n_words"),
                             *[_places(F.col("_words"), p).alias(c) for p, c in starts.items()])
    places = F.flatten(F.array(*starts.values()))
    base = F.array_compact(F.array(*[F.when(F.size(c) > 0, F.lit(phrases[p])) for p, c in starts.items()]))
    noticed = (notices(keyed, templates, containment).groupBy("_key")
               .agg(F.collect_set("label").alias("_noticed"), F.max("contained").alias("_contained")))
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return (counted.join(noticed, "_key", "left").select(
        "doc_id", "n_words", F.size(places).cast("long").alias("n_base"),
        F.array_min(places).cast("long").alias("first_word"),
        F.array_max(places).cast("long").alias("last_word"),
        joined(base).alias("base_labels"),
        joined(F.concat(base, F.coalesce("_noticed", F.array().cast("array<string>")))).alias("labels"),
        F.when(F.size(places) > 0, 1.0).otherwise(F.coalesce("_contained", F.lit(0.0))).alias("score")))
