"""Licence scanning against a plain loop over the words."""

from __future__ import annotations

import re

import pytest

from logsift.llm import licenses

DOCS = "doc_id BIGINT, text STRING, n_words STRING, license_texts STRING"
MIT = next(text for label, text, _ in licenses.LICENSE_TEXTS if label == "mit" and len(text) > 99)


def plain_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_places(words):
    return sorted(
        (i, label)
        for phrase, label in licenses.PHRASES.items()
        for i in range(len(words))
        if words[i : i + len(phrase.split())] == phrase.split()
    )


TEXTS = [
    "CC BY cc-by CC-BY-NC 4.0; General Public License. All rights reserved, all Rights reserved",
    "Öl by the general public public license, CC BY and cc\x00by",
    "Released under the MIT License.",
    "released under the license of MIT",
    "filler " * 30 + MIT.replace("copy of this", "copy of (this)").upper() + " more text",
    "filler " * 3 + MIT.replace("any person", "each human being") + " and on",
    MIT.replace("without restriction", "with restrictions"),
    " ".join(MIT.split()[::-1]),
    "cc",
    "by",
    "",
    None,
    "\n.\t",
    "license " * 5000 + "licensed under the apache license, version 2.0 " + "mit " * 30_000,
]


@pytest.fixture(scope="module")
def found(spark):
    rows = [(i, text, "a", "b") for i, text in enumerate(TEXTS)]
    return {r.doc_id: r for r in licenses.find_licenses(spark.createDataFrame(rows, DOCS)).collect()}


def test_words_and_phrases_match_a_plain_loop(found):
    assert len(found) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        words = plain_words(text)
        assert found[i].n_words == len(words)
        assert sorted(map(tuple, found[i].phrase_places)) == plain_places(words)


def test_licence_texts_are_found_with_small_changes_and_only_with_their_key_phrases(found):
    labels = {i: sorted({m.label for m in r.license_texts}) for i, r in found.items() if r.license_texts}
    assert labels == {0: ["cc-by-nc"], 2: ["mit"], 4: ["mit"], 5: ["mit"], 13: ["apache"]}
    assert {m.share for m in found[4].license_texts} == {1.0}
    assert all(0.5 < m.share < 1 for m in found[5].license_texts)


def test_an_empty_table_gives_no_rows(spark):
    assert licenses.find_licenses(spark.createDataFrame([], DOCS)).count() == 0


def test_the_query_lists_labels_once_and_in_order(spark, tmp_path):
    rows = [(i, text, "a", "b") for i, text in enumerate(TEXTS)]
    spark.createDataFrame(rows, DOCS).write.parquet(str(tmp_path / "documents.parquet"))
    got = {r.doc_id: r for r in licenses.document_licenses(spark, str(tmp_path)).collect()}
    first = got[0]
    assert (first.n_base, first.first_word, first.last_word, first.base_labels) == (6, 0, 15, "cc-by,gpl,reserved")
    assert (got[2].labels, got[2].base_labels, got[2].score, got[2].first_word) == ("mit", "", 1.0, None)
    assert (got[11].n_words, got[11].labels, got[11].score) == (0, "", 0.0)
