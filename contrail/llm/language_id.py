"""Language identification: multinomial naive Bayes over hashed character n-grams.

Training counts every n-gram of every labelled text inside the tasks and sums the
counts per language and bucket in Spark. The log-probability matrix has a fixed number of
buckets and a row per language, so it is small enough to send to all tasks, which score
whole texts in numpy.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm.words import mix, text_slices

BUCKETS = 1 << 13
ORDERS = (1, 2, 3)
UNKNOWN = "und"
MOST_LANGUAGES = 1000


@dataclass
class LanguageModel:
    """``log_probability[bucket, language]`` and the log share of each language's texts."""

    languages: list[str]
    log_probability: np.ndarray
    log_prior: np.ndarray


def _letters() -> np.ndarray:
    """For each code point: itself if it is a letter, else a blank."""
    points = np.arange(0x110000, dtype=np.uint32)
    points[~np.array([chr(c).isalpha() for c in range(0x110000)])] = 0x20
    return points


def _ngrams(texts: list[str | None], letters: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of all n-grams of lower-cased texts, the text each is from, and which texts have letters.

    Every run of other characters counts as one blank; n-grams of blanks alone are left out.
    """
    texts = [(t or "").lower() for t in texts]
    size = np.array([len(t) for t in texts], np.int64)
    char = letters[np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)]
    doc = np.repeat(np.arange(len(texts)), size)
    blank = char == 0x20
    keep = ~blank
    keep[1:] |= ~blank[:-1] | (doc[1:] != doc[:-1])
    char, doc, blank = char[keep].astype(np.uint64), doc[keep], blank[keep]
    buckets, owners = [], []
    for n in ORDERS:
        m = max(0, len(char) - n + 1)
        value = np.full(m, n, np.uint64)
        for k in range(n):
            value = value * np.uint64(0x9E3779B97F4A7C15) + char[k:k + m]
        ok = doc[:m] == doc[n - 1:n - 1 + m]
        if n == 1:
            ok &= ~blank
        buckets.append((mix(value) % np.uint64(BUCKETS)).astype(np.int64)[ok])
        owners.append(doc[:m][ok])
    return np.concatenate(buckets), np.concatenate(owners), np.bincount(doc[~blank], minlength=len(texts)) > 0


def fit(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Learn from all rows with a text and a language."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters = _letters()
        seen: dict[str, np.ndarray] = {}
        for batch in batches:
            for part in text_slices(batch, "text"):
                bucket, doc, _ = _ngrams(part["text"].to_pylist(), letters)
                lang = part["lang"].to_pylist()
                names = sorted(set(lang))
                code = np.array([names.index(x) for x in lang])
                counts = np.bincount(code[doc] * (BUCKETS + 1) + bucket, minlength=len(names) * (BUCKETS + 1)).reshape(-1, BUCKETS + 1)
                counts[:, BUCKETS] = np.bincount(code, minlength=len(names))
                for name, row in zip(names, counts):
                    seen[name] = seen.get(name, 0) + row
        for name, row in seen.items():
            used = np.flatnonzero(row)
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(used), pa.string()), pa.array(used.astype(np.int32)), pa.array(row[used].astype(np.int64))],
                ["lang", "bucket", "n"])

    rows = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where(
        "text is not null and lang is not null").mapInArrow(count, "lang string, bucket int, n long").groupBy(
        "lang", "bucket").agg(F.sum("n").alias("n"))
    # At most one row per bucket and language.
    table = rows.limit(MOST_LANGUAGES * (BUCKETS + 1) + 1).toArrow()
    languages = sorted(set(table["lang"].to_pylist()))
    if len(languages) > MOST_LANGUAGES:
        raise ValueError(f"{lang_col} has over {MOST_LANGUAGES} values")
    counts = np.zeros((BUCKETS + 1, len(languages)))
    if languages:
        code = pc.index_in(table["lang"], value_set=pa.array(languages)).to_numpy()
        counts[table["bucket"].to_numpy(), code] = table["n"].to_numpy()
    smooth = counts[:BUCKETS] + 0.5
    return LanguageModel(languages, np.log(smooth / smooth.sum(axis=0)), np.log(counts[BUCKETS] / max(1.0, counts[BUCKETS].sum())))


def predict(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the posterior probability of that language.

    Texts that are null or have no letter get ``und`` and score 0. Columns of these two names
    that ``docs`` already has are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vars(model))
    docs = docs.drop("lang_pred", "score")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters, model = _letters(), LanguageModel(**shared.value)
        for batch in batches:
            for part in text_slices(batch, text_col):
                n = part.num_rows
                lang, score = [UNKNOWN] * n, np.zeros(n)
                bucket, doc, known = _ngrams(part[text_col].to_pylist(), letters)
                if model.languages:
                    total = np.stack([np.bincount(doc, model.log_probability[bucket, k], minlength=n)
                                      for k in range(len(model.languages))], axis=1) + model.log_prior
                    best = total.argmax(axis=1)
                    share = 1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1)
                    score = np.where(known, share, 0.0)
                    lang = [model.languages[b] if ok else UNKNOWN for b, ok in zip(best, known)]
                yield from part.append_column("lang_pred", pa.array(lang, pa.string())).append_column(
                    "score", pa.array(score)).to_batches()

    return docs.mapInArrow(run, docs.withColumn("lang_pred", F.lit("")).withColumn("score", F.lit(0.0)).schema)
