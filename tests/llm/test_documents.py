"""Operators on single documents: packing, secrets, quality, language and toxicity."""

from __future__ import annotations

import os
import random
import re
import struct
from collections import Counter, defaultdict

import numpy as np
import pytest
import zstandard
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from logsift.llm import language, packing, quality, secret_scan, toxicity

DOCS = "doc_id BIGINT, text STRING, score STRING, secrets STRING"


def table(spark, texts):
    return spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], DOCS)


def test_packing_keeps_every_id_once(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, rng = Tokenizer.from_file(path), random.Random(2)
    words = ["Red", "fox's", "über", "naïve,", "ΟΔΟΣ", "漢字", "x1!?", "<|endoftext|>", "don't", "ét́"]
    texts = [" ".join(rng.choices(words, k=rng.randint(0, 150))) for _ in range(80)] + [None, "", "red " * 700]
    rows = packing.pack_documents(table(spark, texts), path, end_id=1, sequence_tokens=256, open_sequences=4).collect()
    pieces, places = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append((r.start, struct.unpack(f"<{r.length}I", r.ids)))
        places[r.sequence_id].append((r.offset, r.length))
    for i, text in enumerate(texts):
        joined = [t for _, ids in sorted(pieces[i]) for t in ids]
        assert joined == tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
    for parts in places.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 256 and end & (end - 1) == 0


def test_known_secrets_and_random_strings(spark, test_data_root):
    # Made-up credentials for the test.
    key, odd = "0123456789abcdef" * 2, "q8Zr2VxK0bT7mWc4Jd9sYf3H"
    texts = [f"é token = \"{key}\" and {odd} end", "secret=a, token: abcdef", "AKIA" + "B2" * 9, None, "", "ordinary words only"]
    texts += [f"the password: {random.Random(i).randbytes(12).hex()} was shared internationally" for i in range(40)]
    texts += [f"AKIA{''.join(random.Random(i).choices('ABCDEFGHIJKLMNOPQRSTUVWXYZ234567', k=16))}" for i in range(40)]
    texts += ["api_key=" + "".join(random.Random(i).choices("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789", k=30)) for i in range(400)]
    texts += ["Internationally distributed userAccountSettings and quarterly_report_version2 share questions", "-" * 50]
    df = table(spark, texts)
    stored = spark.read.parquet(f"{test_data_root}/sf0.01/documents.parquet").selectExpr("doc_id + 1000", "text")
    ratios = secret_scan.trained_ratios(df.select("doc_id", "text").union(stored))
    found = secret_scan.find_secrets(df, ratios)
    spans = {r.doc_id: r.spans for r in found.select("doc_id", secret_scan.span_list(F.col("secrets")).alias("spans")).collect()}
    assert spans[0] == "assign:2:43,hex:11:43,random:49:73"
    assert [spans[i] for i in range(1, 6)] == ["assign:10:23", "access:0:22", "", "", ""]
    assert spans[len(texts) - 1] == spans[len(texts) - 2] == ""
    clean = {r.doc_id: r.text for r in secret_scan.redact(df, ratios).collect()}
    assert clean[0] == 'é <secret>" and <secret> end' and clean[3] is None and clean[5] == texts[5]


def test_random_keys_of_every_alphabet_and_behind_paths(spark, test_data_root):
    # Made-up keys for the test.
    capitals, digits = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789"
    mixed = capitals + capitals.lower() + digits
    rng = random.Random(12)
    kinds = [(digits + "ABCDEF", 32, ""), (capitals + digits, 32, ""), (mixed, 24, "services/export/customers/"), (mixed + "+/", 40, "")]
    keys = [(path, "".join(rng.choices(letters, k=size))) for letters, size, path in kinds for _ in range(100)]
    plain = ["userAccountSettingsRepository", "MAX_CONNECTION_RETRY_COUNT", "services/export/customers/reports", "quarterly_report_version2"]
    joined = "AKIA" + "B2" * 8 + "/" + "".join(rng.choices(mixed, k=40))
    df = table(spark, [f"see {path}{key} there" for path, key in keys] + plain + [f"see {joined} there"])
    stored = spark.read.parquet(f"{test_data_root}/sf0.1/documents.parquet")
    found = secret_scan.redact(df, secret_scan.trained_ratios(stored))
    texts = [r.text for r in found.orderBy("doc_id").collect()]
    assert texts[len(keys) :] == plain + ["see <secret>/<secret> there"]
    for i in range(0, len(keys), 100):
        assert sum(key not in text for (_, key), text in zip(keys[i : i + 100], texts[i : i + 100])) >= 97
    assert sum(text == "see services/export/customers/<secret> there" for text in texts[200:300]) >= 95


def plain_spans(text):
    """Spans of the known forms by Python's regular expressions."""
    found = []
    for place, (kind, pattern, group, least) in enumerate(secret_scan.KNOWN_FORMS):
        found += [(m.start(), place, m.end(), kind) for m in re.finditer(pattern, text or "") if len(m[group]) >= least]
    return sorted(found)


def test_known_forms_match_plain_expressions_in_long_texts(spark):
    rng = random.Random(3)
    # Made-up credentials for the test, in texts long enough for many blocks.
    parts = ["token", "Secret", "password", " ", "  ", "   ", ":", "=", '"', "'", "abcdef1", "AKIA" + "Q7" * 10, "0a" * 14, "é", "\n", ",", "a b", "." * 9]
    texts = ["".join(rng.choices(parts, k=size)) for size in [5, 50, 3000, 9000]] + [None, "", "\n" * 5000, "token " + " " * 3000 + "= abcdefgh"]
    texts += [" ".join(["deadbeef" * 4] * 900), "=".join(["token"] * 2000)]
    df = table(spark, texts)
    learned = secret_scan.trained_ratios(df.where("doc_id < 0"))
    found = {r.doc_id: r for r in secret_scan.find_secrets(df, learned).collect()}
    clean = {r.doc_id: r.text for r in secret_scan.redact(df, learned).collect()}
    for i, text in enumerate(texts):
        spans = plain_spans(text)
        assert [(s.start, s.place, s.stop, s.kind) for s in found[i].secrets] == spans
        expected, at = "", 0
        for start, _, stop, _ in spans:
            if start >= at:
                expected += text[at:start] + "<secret>"
            at = max(at, stop)
        assert clean[i] == (None if text is None else expected + text[at:])


def test_without_labelled_secrets_no_identifier_is_masked(spark):
    df = table(spark, ["see userAccountSettingsRepository and services/export/customers/reports"] * 30)
    assert secret_scan.find_secrets(df, secret_scan.trained_ratios(df)).where("size(secrets) > 0").count() == 0


def brute_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    times = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(5)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)


def test_quality_counts_match_brute_force(spark):
    rng = random.Random(4)
    texts = [" ".join(rng.choices(["a", "b", "é#", "c\n", "\x0bd", " "], k=rng.randint(0, 60))) for _ in range(80)]
    texts += [None, "", "a b c d e", "a b c d e a b c d e", "x\nx\n x\n\n\n", "word " * 5000]
    df = table(spark, texts)
    got = {r.doc_id: r for r in quality.rate_documents(df, quality.target_ratios(df, df.limit(0))).collect()}
    for i, text in enumerate(texts):
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == brute_counts(text)
        assert r.base_failed == (r.n_words < 10 or 100 * r.n_repeat_words > 20 * r.n_words)


def test_quality_prefers_text_like_the_trusted(spark):
    rng = random.Random(6)
    good = [" ".join(rng.choices([f"w{i}" for i in range(20)], k=50)) for _ in range(100)]
    junk = [" ".join(rng.choices([f"$$z{i}" for i in range(20)], k=50)) for _ in range(30)]
    df = table(spark, good + junk)
    rated = quality.rate_documents(df, quality.target_ratios(df, df.where("doc_id < 100"))).collect()
    assert all(r.kept == (r.doc_id < 100) for r in rated)


def test_language_by_compression(spark):
    vocabulary = {"aa": "the red fox runs over fields", "bb": "der rote fuchs läuft über felder", "cc": "le renard rouge court partout"}
    rng = random.Random(8)
    rows = [(i, " ".join(rng.choices(vocabulary[lang].split(), k=30)), lang) for i, lang in enumerate(list(vocabulary) * 20)]
    docs = spark.createDataFrame([*rows, (90, None, "aa"), (91, "12 !?", "bb"), (92, "fox", None), (93, "½ ² ①", "aa")], "doc_id BIGINT, text STRING, lang STRING")
    known = language.language_dictionaries(docs)
    assert sorted(known) == ["aa", "bb", "cc"]
    got = {r.doc_id: r for r in language.identify_language(docs, known).collect()}
    assert all(got[i].lang_pred == lang for i, _, lang in rows)
    assert all(got[i].lang_pred == "und" and got[i].rejected for i in (90, 91, 93))
    assert language.identify_language(docs, {}).where("rejected").count() == docs.count()


def test_long_texts_are_compressed_whole(spark):
    rng = random.Random(5)
    made_up = lambda letters: [" ".join("".join(rng.choices(letters, k=rng.randint(2, 9))) for _ in range(400)) for _ in range(2)]
    known = {"aa": made_up("abcde")[0].encode(), "bb": made_up("cdefg")[0].encode()}
    texts = [" ".join(rng.choices(known[lang].decode().split(), k=size)) for lang in known for size in (5, 300, 6000)]
    texts.append(texts[0] * 300 + texts[5])  # only the end of this text tells its language

    def size(text, dictionary):
        plain = zstandard.ZstdCompressionParameters.from_level(4, format=zstandard.FORMAT_ZSTD1_MAGICLESS, write_content_size=False)
        held = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        blocks = [text[i : i + language.BLOCK_CHARS].encode() for i in range(0, len(text), language.BLOCK_CHARS)]
        return sum(len(zstandard.ZstdCompressor(dict_data=held, compression_params=plain).compress(b)) for b in blocks)

    got = {r.doc_id: r for r in language.identify_language(table(spark, texts), known).collect()}
    for i, text in enumerate(texts):
        least, other = sorted((size(text, dictionary), lang) for lang, dictionary in known.items())
        assert got[i].lang_pred == least[1] and got[i].score == pytest.approx(1 - least[0] / other[0], abs=0.01)


def test_toxic_words_are_learned_and_located(spark):
    rng = random.Random(9)
    plain = lambda n: rng.choices([f"w{i}" for i in range(80)], k=n)
    # "grr" and "bah" stand for toxic words, made up for the test.
    mean = lambda: [*plain(9), "Grr", *plain(5), "bah", *plain(7)]
    rows = [(" ".join(mean()), 1) for _ in range(60)] + [(" ".join(plain(25)), 0) for _ in range(200)]
    model = toxicity.train_toxicity_model(rows)
    assert sorted(model.words) == ["bah", "grr"]
    docs = table(spark, ["you Grr, you", " ".join(plain(3000)), None, "", "İİİ Grr"])
    got = {r.doc_id: r for r in toxicity.score_toxicity(docs, model).collect()}
    assert [(s.start, s.end) for s in got[4].toxic_spans] == [(4, 7)]
    assert got[0].toxicity > 0.5 and [(s.start, s.end) for s in got[0].toxic_spans] == [(4, 7)]
    assert [got[i].toxicity for i in (1, 2, 3)] == [0, 0, 0]
    assert toxicity.train_toxicity_model([]).words == {}


@pytest.mark.parametrize("places", [[0], [3], [2, 3, 9], [0, 11]])
def test_stretches_equal_forward_backward_over_every_token(places):
    model = toxicity.ToxicityModel({}, -1.2, np.array([[0.8, -0.3], [-0.4, 0.6]]))
    scores = np.full((1, 12), model.other)
    weights = [1.5 + i for i in range(len(places))]
    scores[0, places] = weights
    every, _ = toxicity._expectations(scores, model.moves)
    assert np.allclose(every[0, places], toxicity.toxic_marginals(places, weights, 12, model))
