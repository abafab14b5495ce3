"""Spelling variants of words, by asymmetric q-chunks.

Two words are near when one inserted, deleted or replaced letter turns one into the other. One of them gives
two disjoint chunks, each half as long as the word; the other gives its positional grams of that length.
A single edit leaves one of the chunks whole and moves it by one place at most, so near words meet in a join on
chunk and gram whose places differ by no more than one. Only these candidates are compared letter by letter.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.llm.words import text_slices
from contrail.session import checkpoint_root

LEAST_LETTERS = 5
LEAST_COUNT = 3
FORM_RATIO = 2
# UTF-8 writes the letters from U+00C0 to U+00FF as this byte and one more.
_ACCENTED = 0xC3
_LETTER = np.zeros(256, bool)
_LETTER[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1), _ACCENTED]] = True


def letter_runs(texts: pa.ChunkedArray, least: int) -> pa.Array:
    """Maximal runs of the letters A-Z, a-z and U+00C0 to U+00FF of at least ``least`` letters, with A-Z lower-cased."""
    # Texts are joined by line ends, so no run crosses from one into the next.
    data = np.frombuffer(b"\n".join([b"", *(t.encode().lower() for t in texts.to_pylist() if t), b""]), np.uint8)
    lead = data == _ACCENTED
    inside = _LETTER[data]
    inside[1:] |= lead[:-1]
    edge = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    start, end = edge[::2], edge[1::2]
    leads = np.cumsum(lead)
    long_enough = end - start - (leads[end - 1] - leads[start - 1]) >= least
    start, end = start[long_enough], end[long_enough]
    sizes = end - start
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
    letters = data[np.repeat(start - offsets[:-1], sizes) + np.arange(offsets[-1])]
    return pa.Array.from_buffers(pa.large_string(), len(start), [None, pa.py_buffer(offsets), pa.py_buffer(letters)])


def _counted(least: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                words = pc.value_counts(letter_runs(part["text"], least))
                yield pa.RecordBatch.from_arrays([words.field(0).cast(pa.string()), words.field(1)], ["word", "n"])
    return run


def word_counts(docs: DataFrame, text_col: str = "text", least_letters: int = LEAST_LETTERS) -> DataFrame:
    """``word, n``: how often every run of letters occurs in all texts."""
    return docs.select(F.col(text_col).alias("text")).mapInArrow(_counted(least_letters), "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _half(length: Column) -> Column:
    return F.floor(length / 2).cast("int")


def _key(length: Column, chunk: int, text: Column) -> Column:
    return F.xxhash64(length, F.lit(chunk), text)


def _chunks(word: str) -> Column:
    """Keys of the two chunks of a word: its first and its last letters."""
    length = F.length(word)
    return F.array(_key(length, 0, F.substring(word, F.lit(1), _half(length))),
                   _key(length, 1, F.substring(word, length - _half(length) + 1, _half(length))))


def _grams(word: str) -> Column:
    """Keys of the grams of a word that could be a chunk of a word one letter shorter, equally long or one longer.

    Grams more than one place away from where such a chunk stands could join nothing and are left out, so the number of grams
    does not grow with the word.
    """
    keys = []
    for more in (-1, 0, 1):
        length = F.length(word) + more
        size = _half(length)
        for chunk, place in ((0, F.lit(0)), (1, length - size)):
            for shift in (-1, 0, 1):
                at = place + shift
                keys.append(F.when((at >= 0) & (at + size <= F.length(word)), _key(length, chunk, F.substring(word, at + 1, size))))
    return F.array_distinct(F.array_compact(F.array(*keys)))


def near_words(words: DataFrame) -> DataFrame:
    """``word, near, near_n``: every ordered pair of words one edit apart, from distinct ``word, n``."""
    one = words.select("word", F.explode(_chunks("word")).alias("key"))
    other = words.select(F.col("word").alias("near"), F.col("n").alias("near_n"), F.explode(_grams("word")).alias("key"))
    return one.join(other, (one.key == other.key) & (F.levenshtein("word", "near", 1) == 1)).select("word", "near", "near_n").distinct()


def _ends(forms: DataFrame) -> DataFrame:
    """``word, root``: the last word reached from each ``word`` over ``form``.

    Each step doubles the distance looked ahead, and forms grow in frequency, so a few steps reach every end.
    """
    ends = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        ahead = ends.select(F.col("word").alias("root"), F.col("root").alias("next"))
        ends = ends.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).checkpoint()
        if ends.where("moved").isEmpty():
            return ends.select("word", "root")
        ends = ends.drop("moved")


def spelling_variants(docs: DataFrame, text_col: str = "text", least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT,
                      form_ratio: int = FORM_RATIO) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` of every word of ``docs``.

    A word is a run of at least ``least_letters`` letters (A-Z, a-z, U+00C0 to U+00FF; A-Z lower-cased) that occurs ``n >=
    least_count`` times. ``form`` is the most frequent of its ``n_near`` near words (the first in code-point order, on a tie), if that
    occurs at least ``form_ratio`` times as often; else null. ``root`` ends the chain of forms; a word without a form is its own root.
    Null and empty texts have no words; repeated rows count as often as they occur. Other columns are ignored.
    """
    checkpoint_root(docs.sparkSession)
    words = word_counts(docs, text_col, least_letters).where(F.col("n") >= least_count).checkpoint()
    best = near_words(words).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near"))).alias("best"))
    is_form = -F.col("best.less") >= form_ratio * F.col("n")
    found = words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(is_form, F.col("best.near")).alias("form"),
        F.when(is_form, -F.col("best.less")).alias("form_n")).checkpoint()
    return found.join(_ends(found.where("form is not null")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
