"""Toxic spans and document scores from a linear-chain conditional random field.

Labels exist for whole documents only.  Words that occur in many different
contexts of toxic documents, and hardly elsewhere, label the tokens the field is
trained on.  The field has two states, plain and toxic; it weighs each listed
word and how states follow each other.
"""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logsift.llm.frames import append_columns, in_training_fold, read_documents, sample_rows
from logsift.sources.tables import read_table

_WORD = re.compile(r"\w+")
# Tokens on each side of a listed word that training looks at.
CONTEXT = 6


def lowered_words(text: str | None) -> list[str]:
    """The words of a text, each in lower case; lower-casing may lengthen a word but never moves the next."""
    found = _WORD.findall(text or "")
    return "\n".join(found).lower().split("\n") if found else []


@dataclass(frozen=True)
class ToxicityModel:
    """Log-weights of the toxic state by word, for all other words, and for state changes."""

    words: dict[str, float]
    other: float
    moves: np.ndarray


def _token_labels(texts: list[list[str]], toxic: list[int], min_contexts: int, min_share: float) -> set[str]:
    """Words with enough different neighbours in toxic documents and few in others.

    Counting neighbours and not occurrences keeps one document that was copied
    many times from making its words look toxic.
    """
    seen: dict[int, dict[str, set]] = {0: defaultdict(set), 1: defaultdict(set)}
    for label in (1, 0):  # plain documents only have to be searched for words of the toxic ones
        for words in (w for w, t in zip(texts, toxic) if t == label):
            for before, word, after in zip(["", *words], words, [*words[1:], ""]):
                if label or word in seen[1]:
                    seen[label][word].add((before, after))
        if label:
            seen[1] = {w: c for w, c in seen[1].items() if len(c) >= min_contexts}
    share = sum(toxic) / max(1, len(toxic))
    # The share of toxic contexts if both kinds of documents were equally frequent.
    odds = {
        w: (len(c) / share) / (len(c) / share + len(seen[0][w]) / (1 - share))
        for w, c in seen[1].items()
        if 0 < share < 1
    }
    return {w for w, o in odds.items() if o >= min_share}


def train_toxicity_model(
    rows: list[tuple[str | None, int]],
    min_contexts: int = 10,
    min_share: float = 0.95,
    steps: int = 200,
    rate: float = 0.5,
    penalty: float = 1e-3,
) -> ToxicityModel:
    """Fit the field to (text, toxic 0 or 1) rows by gradient ascent on the token labels' likelihood.

    Each listed word is seen with its neighbours; stretches of equal length
    without one show what plain text looks like.  Without both labels the
    model lists no word and scores everything 0.
    """
    texts = [lowered_words(text) for text, _ in rows]
    toxic = [int(label) for _, label in rows]
    listed = sorted(_token_labels(texts, toxic, min_contexts, min_share))
    number = {w: i + 1 for i, w in enumerate(listed)}
    size = 2 * CONTEXT + 1
    windows, labels = [], []
    for words, label in zip(texts, toxic):
        ids = np.array([0] * CONTEXT + [number.get(w, 0) for w in words] + [0] * CONTEXT)
        at = np.flatnonzero(ids)
        plain = np.arange(CONTEXT, len(ids) - CONTEXT, 20 * size)
        for i in np.unique(np.concatenate([at, plain])):
            windows.append(ids[i - CONTEXT : i + CONTEXT + 1])
            labels.append((windows[-1] > 0) * label)
    weights, moves = np.zeros(len(listed) + 1), np.zeros((2, 2))
    if listed:
        both, times = np.unique(np.hstack([windows, labels]), axis=0, return_counts=True)
        x, y, each = both[:, :size], both[:, size:], times[:, None]
        seen = np.bincount(x.ravel(), np.broadcast_to(each, x.shape).ravel(), len(weights)).clip(1)
        real = np.array([[(each * (y[:, :-1] == a) * (y[:, 1:] == b)).sum() for b in (0, 1)] for a in (0, 1)])
        for _ in range(steps):
            toxic_now, pairs = _expectations(weights[x], moves)
            slope = np.bincount(x.ravel(), (each * (y - toxic_now)).ravel(), len(weights))
            weights += rate * (slope / seen - penalty * weights)
            moves += rate * ((real - (times[:, None, None] * pairs).sum(axis=0)) / seen.sum() - penalty * moves)
    return ToxicityModel(dict(zip(listed, weights[1:].tolist())), float(weights[0]), moves)


def _expectations(scores: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over rows of equal length: toxic marginals and expected state changes."""
    emit = np.stack([np.ones_like(scores), np.exp(scores)], axis=2)
    step, length = np.exp(moves), scores.shape[1]
    ahead, back = np.empty_like(emit), np.ones_like(emit)
    ahead[:, 0] = emit[:, 0] / emit[:, 0].sum(axis=1, keepdims=True)
    for i in range(1, length):
        ahead[:, i] = (ahead[:, i - 1] @ step) * emit[:, i]
        ahead[:, i] /= ahead[:, i].sum(axis=1, keepdims=True)
    for i in range(length - 2, -1, -1):
        back[:, i] = (back[:, i + 1] * emit[:, i + 1]) @ step.T
        back[:, i] /= back[:, i].sum(axis=1, keepdims=True)
    both = ahead * back
    pairs = ahead[:, :-1, :, None] * step * (emit * back)[:, 1:, None, :]
    pairs /= pairs.sum(axis=(2, 3), keepdims=True)
    return both[:, :, 1] / both.sum(axis=2), pairs.sum(axis=1)


def toxic_marginals(places: list[int], weights: list[float], total: int, model: ToxicityModel) -> list[float]:
    """Probability of the toxic state at the listed words of a text of ``total`` tokens.

    Between listed words every token has the same factor, so a stretch of any
    length is one power of a two-by-two matrix.  The result is that of
    forward-backward over every token.
    """
    plain = np.exp(model.moves) * np.array([1.0, np.exp(model.other)])
    values, vectors = np.linalg.eig(plain)
    values, inverse = values / np.abs(values).max(), np.linalg.inv(vectors)

    def stretch(tokens: int) -> np.ndarray:
        return (vectors * values**tokens) @ inverse

    step = np.exp(model.moves)
    emits = [np.array([1.0, np.exp(w)]) for w in weights]
    first = np.array([1.0, np.exp(model.other)]) @ stretch(places[0] - 1) @ step if places[0] else np.ones(2)
    ahead = [first * emits[0]]
    for i in range(1, len(places)):
        now = ahead[-1] / ahead[-1].sum() @ stretch(places[i] - places[i - 1] - 1) @ step * emits[i]
        ahead.append(now)
    back = [stretch(total - places[-1] - 1) @ np.ones(2)]
    for i in range(len(places) - 1, 0, -1):
        now = stretch(places[i] - places[i - 1] - 1) @ step @ (emits[i] * back[-1] / back[-1].sum())
        back.append(now)
    both = [a * b for a, b in zip(ahead, reversed(back))]
    return [float(b[1] / b.sum()) for b in both]


def score_toxicity(docs: DataFrame, model: ToxicityModel, keep: list[str] | None = None) -> DataFrame:
    """The ``keep`` columns (all by default) with toxicity and toxic_spans.

    ``toxicity`` is the probability that at least one listed word is toxic,
    taking the words' marginals as independent.  ``toxic_spans`` has the
    character offsets (end exclusive) of words more likely toxic than not.
    Null and empty texts score 0 and have no spans.
    """

    def classify(text: str | None) -> tuple[float, list[dict]]:
        words = lowered_words(text)
        places = [i for i, w in enumerate(words) if w in model.words]
        if not places:
            return 0.0, []
        toxic = toxic_marginals(places, [model.words[words[i]] for i in places], len(words), model)
        offsets = [m.span() for m in _WORD.finditer(text)] if max(toxic) > 0.5 else []
        spans = [dict(start=offsets[i][0], end=offsets[i][1]) for i, p in zip(places, toxic) if p > 0.5]
        return float(1 - np.prod([1 - p for p in toxic])), spans

    spans_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        found = [classify(t.as_py()) for t in batch["text"]]
        return [pa.array([f[0] for f in found], pa.float64()), pa.array([f[1] for f in found], spans_type)]

    fields = "toxicity DOUBLE, toxic_spans ARRAY<STRUCT<start: BIGINT, end: BIGINT>>"
    return append_columns(docs, docs.columns if keep is None else keep, fields, compute)


def document_toxicity(spark, data_dir: str, labelled_rows: int = 5000, labelled_bytes: int = 100_000_000) -> DataFrame:
    """Toxicity of every document, learned from labels of four fifths of the documents.

    At most ``labelled_rows`` labelled documents are used, and no more than
    have ``labelled_bytes`` of text together.  Training and scoring both see
    whole texts.
    """
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    training = in_training_fold(F.col("doc_id"))
    labels = read_table(spark, data_dir, "labels").where(training & F.col("toxic").isNotNull())
    sample = F.broadcast(sample_rows(labels.select("doc_id", "toxic"), "doc_id", labelled_rows))
    so_far = F.sum(F.coalesce(F.octet_length("text"), F.lit(0))).over(Window.orderBy(F.xxhash64("doc_id"), "doc_id"))
    sizes = docs.join(sample, "doc_id").select("doc_id", so_far.alias("bytes")).where(F.col("bytes") <= labelled_bytes)
    rows = docs.join(sample.join(sizes, "doc_id"), "doc_id").select("text", "toxic", "doc_id")
    model = train_toxicity_model([(r.text, r.toxic) for r in sorted(rows.collect(), key=lambda r: r.doc_id)])
    scored = score_toxicity(docs, model, keep=["doc_id"])
    return scored.select(
        "doc_id",
        (~training).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
        "toxic_spans",
    )
