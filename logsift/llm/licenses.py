"""Finds licence texts and notices in documents by a positional index of their rare words.

Every licence text is indexed by the words that the fewest documents hold.  The
index words of a document each say where the text would have to start.  Where
enough of them agree, the text's key phrases decide.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logsift.llm.frames import read_documents
from logsift.llm.text_columns import let

# What stands between words: ASCII characters other than letters and digits.
GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Phrases that name a licence wherever they stand.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

# Label, text, and the phrases without which a document does not hold it.
LICENSE_TEXTS = [
    ("apache", "licensed under the apache license version 2 0", ["apache license"]),
    (
        "apache",
        "you may not use this file except in compliance with the license you may obtain a copy of the license at"
        " http www apache org licenses license 2 0",
        ["except in compliance with the license", "apache org licenses"],
    ),
    ("bsd", "released under the bsd license", ["bsd license"]),
    (
        "bsd",
        "redistribution and use in source and binary forms with or without modification are permitted provided that the"
        " following conditions are met",
        ["redistribution and use", "following conditions are met"],
    ),
    ("cc-by-nc", "licensed under cc by nc 4 0", ["cc by nc"]),
    (
        "gpl",
        "this work is licensed under the gnu general public license version 3",
        ["gnu general public license"],
    ),
    (
        "gpl",
        "you can redistribute it and or modify it under the terms of the gnu general public license as published by the"
        " free software foundation",
        ["redistribute it and or modify it", "gnu general public license"],
    ),
    (
        "isc",
        "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted",
        ["with or without fee is hereby granted"],
    ),
    ("mit", "released under the mit license", ["mit license"]),
    (
        "mit",
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated"
        " documentation files the software to deal in the software without restriction",
        ["permission is hereby granted free of charge", "without restriction"],
    ),
    (
        "mpl",
        "this source code form is subject to the terms of the mozilla public license v 2 0",
        ["mozilla public license"],
    ),
]

# A key phrase may stand so many words outside the place where its text was found.
SLACK = 8


def words_of(text: Column) -> Column:
    """Lower-case words of a text: letters, digits and everything outside ASCII.  Only A to Z are lower-cased."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    lowered = F.translate(F.coalesce(text, F.lit("")), upper, upper.lower())
    return F.array_remove(F.split(lowered, GAP), "")


def _constant(value: object, kind: str) -> Column:
    """A nested constant, written once in the plan."""
    return F.from_json(F.lit(json.dumps(value)), kind)


def rare_words(docs: DataFrame, texts: Sequence[tuple[str, str, list[str]]], per_text: int) -> list[list[str]]:
    """For each licence text, its ``per_text`` words that the fewest documents hold (highest IDF).

    Every document counts.  What comes to the driver is one count for each
    distinct word of the licence texts.
    """
    vocabulary = sorted({word for _, text, _ in texts for word in text.split()})
    held = F.array_intersect(_constant(vocabulary, "array<string>"), words_of(F.col("text")))
    counts = dict(docs.select(F.explode(held).alias("word")).groupBy("word").count().collect())
    return [sorted(set(text.split()), key=lambda w: (counts.get(w, 0), w))[:per_text] for _, text, _ in texts]


def _phrase_places(words: Column, phrases: Mapping[str, str]) -> Column:
    """(start, label) of every place where all words of a phrase stand in a row."""

    def places(phrase: str, label: str) -> Column:
        parts = phrase.split()

        def at(word: Column, i: Column) -> Column:
            found = word == parts[0]
            for offset, part in enumerate(parts[1:], 1):
                found = found & F.coalesce(F.get(words, i + offset) == part, F.lit(False))
            return F.when(found, i)

        starts = F.filter(F.transform(words, at), lambda i: i.isNotNull())
        found = F.transform(starts, lambda i: F.struct(i.cast("bigint").alias("start"), F.lit(label).alias("label")))
        nothing = F.array().cast("array<struct<start:bigint,label:string>>")
        return F.when(F.array_contains(words, parts[0]), found).otherwise(nothing)

    return F.concat(*[places(phrase, label) for phrase, label in phrases.items()])


def _text_matches(
    words: Column, texts: Sequence[tuple[str, str, list[str]]], rare: list[list[str]], agreeing: float
) -> Column:
    """(label, share) of each licence text that a document holds; share is the part of its words in place.

    Each occurrence of an index word gives a start for every text that has it.
    A text is a candidate where so many starts are equal.
    """
    index = sorted({word for found in rare for word in found})
    postings: list[list[dict]] = [[] for _ in index]
    for number, (_, text, _) in enumerate(texts):
        places = [(i, word) for i, word in enumerate(text.split()) if word in rare[number]]
        needed = max(1, round(agreeing * len(places)))
        for i, word in places:
            postings[index.index(word)].append({"number": number, "place": i, "needed": needed})
    posted = _constant(postings, "array<array<struct<number:int,place:int,needed:int>>>")
    bodies = _constant(
        [{"label": label, "words": text.split(), "keys": [f" {key} " for key in keys]} for label, text, keys in texts],
        "array<struct<label:string,words:array<string>,keys:array<string>>>",
    )
    index_words = _constant(index, "array<string>")

    def starts() -> Column:
        known = F.filter(
            F.transform(words, lambda w, i: F.struct(i.alias("at"), F.array_position(index_words, w).cast("int").alias("word"))),
            lambda p: p["word"] > 0,
        )
        start = lambda p: F.transform(
            F.element_at(posted, p["word"]),
            lambda q: F.struct(q["number"].alias("number"), (p["at"] - q["place"]).alias("start"), q["needed"].alias("needed")),
        )
        return F.sort_array(F.flatten(F.transform(known, start)))

    def candidates(found: Column) -> Column:
        # In a sorted list, ``needed`` equal entries stand in a row.
        return F.array_distinct(F.filter(found, lambda s, i: F.coalesce(F.get(found, i + s["needed"] - 1) == s, F.lit(False))))

    def checked(match: Column) -> Column:
        def held(body: Column) -> Column:
            first = F.greatest(match["start"] - SLACK, F.lit(0))
            size = match["start"] + F.size(body["words"]) + SLACK - first
            near = F.concat(F.lit(" "), F.array_join(F.slice(words, first + 1, F.greatest(size, F.lit(0))), " "), F.lit(" "))
            keys = let(near, lambda text: F.forall(body["keys"], lambda key: F.contains(text, key)))
            in_place = F.filter(
                body["words"],
                lambda w, i: F.coalesce(F.get(words, match["start"] + i) == w, F.lit(False)),
            )
            return F.when(keys, F.struct(body["label"].alias("label"), (F.size(in_place) / F.size(body["words"])).alias("share")))

        return let(F.get(bodies, match["number"]), held)

    nothing = F.array().cast("array<struct<label:string,share:double>>")
    matches = let(starts(), lambda found: F.filter(F.transform(candidates(found), checked), lambda m: m.isNotNull()))
    return F.when(F.arrays_overlap(words, index_words), matches).otherwise(nothing)


def find_licenses(
    docs: DataFrame,
    phrases: Mapping[str, str] = PHRASES,
    texts: Sequence[tuple[str, str, list[str]]] = LICENSE_TEXTS,
    rare_per_text: int = 6,
    agreeing: float = 0.6,
) -> DataFrame:
    """``docs`` with ``n_words``, ``phrase_places`` and ``license_texts``.

    ``phrase_places`` has start (in words) and label of every place of one of
    the ``phrases``.  ``license_texts`` has label and share of each licence
    text found; the share of its words in place is 1 for an exact copy.  A text
    is found if ``agreeing`` of its ``rare_per_text`` rarest words point to one
    start and all its key phrases are there, so a few changed words do no harm.
    A null or empty text has no words and no licence.  Each row is decided on
    its own, so repeated rows, null ids and documents of any length need no
    special treatment; columns with the new names are replaced.
    """
    rare = rare_words(docs, texts, rare_per_text)
    found = let(
        words_of(F.col("text")),
        lambda words: F.struct(
            F.size(words).cast("bigint").alias("n_words"),
            _phrase_places(words, phrases).alias("phrase_places"),
            _text_matches(words, texts, rare, agreeing).alias("license_texts"),
        ),
    )
    return docs.withColumn("license_texts", found).withColumns(
        {name: F.col("license_texts")[name] for name in ("n_words", "phrase_places", "license_texts")}
    )


def document_licenses(spark, data_dir: str) -> DataFrame:
    """Licence phrases and texts of every document.

    ``score`` is how exactly the best match stands in the document: 1 for a
    phrase or an unchanged text, 0 for none.
    """
    found = find_licenses(read_documents(spark, data_dir).select("doc_id", "text"))
    listed = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    base = F.transform("phrase_places", lambda p: p["label"])
    exact = F.when(F.size(base) > 0, F.lit(1.0)).otherwise(F.lit(0.0))
    return found.select(
        "doc_id",
        "n_words",
        F.size(base).cast("bigint").alias("n_base"),
        F.array_min(F.transform("phrase_places", lambda p: p["start"])).alias("first_word"),
        F.array_max(F.transform("phrase_places", lambda p: p["start"])).alias("last_word"),
        listed(base).alias("base_labels"),
        listed(F.concat(base, F.transform("license_texts", lambda m: m["label"]))).alias("labels"),
        F.greatest(exact, F.array_max(F.transform("license_texts", lambda m: m["share"]))).alias("score"),
    )
