"""Text quality from weak labels, without hand-labelled data.

Several heuristic labellers vote good, bad or nothing on every text. Expectation-maximisation
over the counts of vote patterns estimates how often each labeller is right, which
gives each pattern a probability of good quality. These probabilities then train a
linear scorer over hashed features of the text, which also judges texts on which the
labellers say little.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm.words import Words, shingle_sets, split_words, text_slices

TRAINING_ROWS = 8192
BUCKETS = 512
MIN_SCORE = 0.5
LABELLERS = ("few symbols", "few capitals", "little repetition", "usual word length", "words are words", "has sentences")

_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True
_SPOKEN = _LETTER.copy()
_SPOKEN[48:58] = True
_CAPITAL = np.zeros(256, bool)
_CAPITAL[65:91] = True
_SYMBOL = np.zeros(256, bool)
_SYMBOL[[b for b in range(33, 127) if not chr(b).isalnum() and chr(b) not in ".,;:'\"-()?"]] = True
_CLOSES = np.zeros(256, bool)
_CLOSES[list(b".,!?")] = True
# Byte classes whose trigrams describe the look of a text in any language.
_CLASS = np.arange(256)
_CLASS[97:123], _CLASS[128:256], _CLASS[65:91], _CLASS[48:58] = 97, 97, 65, 48


def _measures(words: Words) -> np.ndarray:
    """Per text: words, symbol share, capital share, distinct shingle share, word length, share of
    words without letters and digits, share of words that end a clause."""
    n, data = words.n_docs, words.data
    count = words.counts()
    some = np.maximum(count, 1)

    def share(kind: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How many bytes of a kind each text has, and each word."""
        sums = np.concatenate([[0], np.cumsum(kind[data], dtype=np.int64)])
        return np.diff(sums[words.bounds]), sums[words.end] - sums[words.start]

    letters, _ = share(_LETTER)
    total = np.bincount(words.doc, words.end - words.start, n)
    measures = np.zeros((n, 7))
    measures[:, 0] = count
    measures[:, 1] = share(_SYMBOL)[0] / np.maximum(total, 1)
    measures[:, 2] = share(_CAPITAL)[0] / np.maximum(letters, 1)
    measures[:, 3] = np.bincount(shingle_sets(words, 3)[0], minlength=n) / np.maximum(count - 2, 1)
    measures[:, 4] = total / some
    measures[:, 5] = np.bincount(words.doc, share(_SPOKEN)[1] == 0, n) / some
    measures[:, 6] = np.bincount(words.doc, _CLOSES[data[words.end - 1]], n) / some

    return measures


def _features(words: Words, measures: np.ndarray) -> np.ndarray:
    """Hashed features: trigrams of byte classes, and the measures in steps."""
    n, data = words.n_docs, words.data
    features = np.zeros((n, BUCKETS), np.float32)
    if len(data) > 2:
        kind = _CLASS[data]
        gram = (kind[:-2] * 961 + kind[1:-1] * 31 + kind[2:]) * 40503 % 65536 * (BUCKETS - 64) >> 16
        doc = np.repeat(np.arange(n) * BUCKETS, np.diff(words.bounds))[:-2]
        features += np.bincount(doc + gram, minlength=n * BUCKETS).reshape(n, BUCKETS)
        features = np.sqrt(features / np.maximum(features.sum(axis=1, keepdims=True), 1))
    # The measures fill the last 64 buckets.
    steps = np.minimum(measures[:, 1:] / [0.05, 0.1, 0.125, 2, 0.05, 0.05], 7).astype(np.int64)
    at = BUCKETS - 64 + np.arange(6) * 8 + steps
    features[np.arange(n)[:, None], at] = 1
    features[:, -1] = 1
    return features


def _votes(m: np.ndarray) -> np.ndarray:
    """One vote per text and labeller: 1 good, -1 bad, 0 none. Texts under ten words get few votes."""
    long = m[:, 0] >= 10
    vote = lambda bad, good: np.where(bad, -1, np.where(good, 1, 0))
    return np.stack([
        vote(m[:, 1] > 0.08, m[:, 1] < 0.02),
        vote(long & (m[:, 2] > 0.4), m[:, 2] < 0.15),
        vote(long & (m[:, 3] < 0.6), long & (m[:, 3] > 0.9)),
        vote((m[:, 4] > 15) | (long & (m[:, 4] < 2)), (m[:, 4] > 3) & (m[:, 4] < 10)),
        vote(m[:, 5] > 0.2, m[:, 5] < 0.05),
        vote(long & (m[:, 6] < 0.01), long & (m[:, 6] > 0.02) & (m[:, 6] < 0.5)),
    ], axis=1).astype(np.int64)


def _pattern(votes: np.ndarray) -> np.ndarray:
    return (votes + 1) @ 3 ** np.arange(len(LABELLERS))


def estimate_accuracies(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> tuple[np.ndarray, np.ndarray]:
    """Expectation-maximisation over vote patterns and how many texts show each.

    Texts are good, or bad in one of several ways, one for each labeller: a labeller that knows
    one kind of bad text calls the other kinds good. Returns how often each labeller gives each
    vote (bad, none, good) on each class, class 0 being good, and each pattern's probability of good.
    A text is bad in a way only if the labeller for it says so.
    """
    votes = patterns[:, None] // 3 ** np.arange(len(LABELLERS)) % 3
    given = np.eye(3)[votes]
    bad = votes == 0
    possible = np.column_stack([np.ones(len(votes), bool), bad])
    member = np.column_stack([~bad.any(axis=1), bad]).astype(float) + 1e-3
    for _ in range(rounds):
        member /= member.sum(axis=1, keepdims=True)
        weight = member * counts[:, None]
        size = weight.sum(axis=0) + 1
        rates = (np.einsum("pc,plv->clv", weight, given) + 1e-2) / (weight.sum(axis=0) + 3e-2)[:, None, None]
        score = np.log(size / size.sum()) + np.einsum("plv,clv->pc", given, np.log(rates))
        member = np.where(possible, np.exp(score - np.where(possible, score, -np.inf).max(axis=1, keepdims=True)), 0)
    return rates, member[:, 0] / member.sum(axis=1)


def _fit_linear(features: np.ndarray, good: np.ndarray) -> np.ndarray:
    """Logistic regression on probabilities, both classes weighing the same."""
    weight = good / max(good.sum(), 1e-9) + (1 - good) / max((1 - good).sum(), 1e-9)
    w, speed = np.zeros(features.shape[1]), np.zeros(features.shape[1])
    for _ in range(600):
        miss = weight * (good - 1 / (1 + np.exp(-(features @ w))))
        speed = 0.9 * speed + features.T @ miss - 1e-5 * w
        w += speed
    return w


def fit(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id", training_rows: int = TRAINING_ROWS) -> np.ndarray:
    """Weights of the linear scorer. Votes of all texts are counted; the scorer itself is fitted on at
    most ``training_rows`` texts, chosen by a hash of their id."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(3 ** len(LABELLERS), np.int64)
        for batch in batches:
            for part in text_slices(batch, "text"):
                seen += np.bincount(_pattern(_votes(_measures(split_words(part["text"])))), minlength=len(seen))
        used = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(seen[used])], ["pattern", "n"])

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                words = split_words(part["text"])
                measures = _measures(words)
                features = _features(words, measures)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(_pattern(_votes(measures))), pa.array([f.tobytes() for f in features], pa.binary())],
                    ["pattern", "features"])

    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("text is not null")
    seen = docs.select("text").mapInArrow(count, "pattern long, n long").groupBy("pattern").agg(F.sum("n").alias("n")).toArrow()
    if not seen.num_rows:
        return np.zeros(BUCKETS)
    order = np.argsort(seen["pattern"].to_numpy())
    patterns, counts = seen["pattern"].to_numpy()[order], seen["n"].to_numpy()[order]
    _, good = estimate_accuracies(patterns, counts)
    chosen = docs.select("id").orderBy(F.xxhash64("id"), "id").limit(training_rows)
    rows = docs.join(F.broadcast(chosen), "id", "left_semi").select("text").mapInArrow(
        sample, "pattern long, features binary").toArrow()
    features = np.frombuffer(b"".join(rows["features"].to_pylist()), np.float32).reshape(-1, BUCKETS)
    return _fit_linear(features, good[np.searchsorted(patterns, rows["pattern"].to_numpy())])


def score_quality(docs: DataFrame, weights: np.ndarray, text_col: str = "text", min_score: float = MIN_SCORE) -> DataFrame:
    """``docs`` with ``quality`` (0 to 1) and ``accepted``.

    Null texts and texts without words score 0 and are not accepted. Columns of these two names that
    are already there are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(weights)
    docs = docs.drop("quality", "accepted")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, text_col):
                words = split_words(part[text_col])
                measures = _measures(words)
                score = np.where(measures[:, 0] > 0, 1 / (1 + np.exp(-(_features(words, measures) @ shared.value))), 0.0)
                yield from part.append_column("quality", pa.array(score)).append_column(
                    "accepted", pa.array(score >= min_score)).to_batches()

    return docs.mapInArrow(run, docs.withColumn("quality", F.lit(0.0)).withColumn("accepted", F.lit(True)).schema)
