"""Benchmark items inside training texts, also with other numbers, names or units.

Words are brought to a canonical form in which numbers, names and units become typed
placeholders. Windows of canonical words from texts and benchmark items meet in a hash join,
and so do windows of the lower-cased words as they are, whatever their capitals tell.
Windows with the item's own words always count. Those with placeholders count when these are filled
consistently: within one aligned copy, equal words of the item stand for equal words of the text.
So a question that was asked again with new values is found, while a loose likeness is not.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm.words import Words, mix, split_words, text_slices, window_hashes, window_starts, word_hashes

WINDOW_WORDS = 8
LEAST_LITERALS = 4
FILTER_BITS = 26
# Share of all lower-case words from which on a word is common, so at most 100,000 words are.
COMMON_SHARE = 1e-5
LEAST_COMMON = 10

# Units of measure and money that may change with a number.
UNITS = ("mm cm m km in ft yd mi mile miles inch inches foot feet meter meters metre metres kilometer kilometers kilometre "
         "kilometres mg g kg t lb lbs oz gram grams kilogram kilograms pound pounds ounce ounces ton tons ml l liter liters "
         "litre litres gallon gallons s sec second seconds min minute minutes h hr hour hours day days week weeks month months "
         "year years mph kmh percent % c f degrees usd eur gbp dollar dollars euro euros cent cents").split()
_NUMBER, _NAME, _UNIT = (np.uint64(k) for k in (1, 2, 3))
_DIGIT = np.zeros(256, bool)
_DIGIT[48:58] = True
_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True
_STOPS = np.zeros(256, bool)
_STOPS[list(b".!?:\"'")] = True


_SOLID = _DIGIT | _LETTER
_SOLID[ord("%")] = True


def _trimmed(words: Words) -> tuple[Words, np.ndarray]:
    """Words without punctuation around them, and where each ended with it."""
    start, end = words.start.copy(), words.end.copy()
    while len(loose := np.flatnonzero((start < end) & ~_SOLID[words.data[np.minimum(start, len(words.data) - 1)]])):
        start[loose] += 1
    while len(loose := np.flatnonzero((start < end) & ~_SOLID[words.data[end - 1]])):
        end[loose] -= 1
    some = np.flatnonzero(start < end)
    return Words(words.data, start[some], end[some], words.doc[some], words.bounds), words.end[some]


def _lower_case_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fingerprints of the words that begin with a small letter a to z, with their counts."""
    for batch in batches:
        for part in text_slices(batch, "text"):
            words, _ = _trimmed(split_words(part["text"]))
            first = words.data[words.start]
            word, n = np.unique(word_hashes(words)[(first >= 97) & (first <= 122)], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(n.astype(np.int64))], ["word", "n"])


def _canonical(texts: pa.ChunkedArray, common: np.ndarray) -> tuple[Words, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words without punctuation around them, their fingerprints as they are and in canonical form, which
    are numbers or units, and which are placeholders."""
    raw, raw_end = _trimmed(split_words(texts))
    words, _ = _trimmed(split_words(pc.utf8_lower(texts)))
    hashes = word_hashes(words)
    count = lambda kind: np.concatenate([[0], np.cumsum(kind[raw.data], dtype=np.int64)])
    within = lambda sums: sums[raw.end] - sums[raw.start]
    number = (within(count(_DIGIT)) > 0) & (within(count(_LETTER)) == 0)
    unit = np.isin(hashes, word_hashes(split_words(pa.array([" ".join(UNITS)]))))
    unit[1:] &= number[:-1]
    unit[:1] = False
    # A name starts with one capital inside a sentence. A word that begins one is a name where it
    # is one elsewhere in the text, or is not common in lower case.
    first = raw.data[raw.start]
    second = raw.data[np.minimum(raw.start + 1, raw.end - 1)]
    name = (first >= 65) & (first <= 90) & (second >= 97) & (raw.end - raw.start > 1)
    broken = np.concatenate([[0], np.cumsum(raw.data == 10)])
    before = np.zeros(len(raw.doc), bool)
    before[1:] = ((raw.doc[1:] == raw.doc[:-1]) & ~_STOPS[raw.data[raw_end[:-1] - 1]]
                  & (broken[raw.start[1:]] == broken[raw.end[:-1]]))
    in_text = hashes ^ mix(words.doc.astype(np.uint64) + np.uint64(1))
    begins = np.flatnonzero(name & ~before)
    name &= before
    name[begins] = np.isin(in_text[begins], in_text[name]) | ~np.isin(hashes[begins], common)
    literal = hashes.copy()
    for kind, which in ((_NAME, name), (_UNIT, unit), (_NUMBER, number)):
        hashes[which] = mix(np.full(1, kind))
    return words, literal, hashes, number | unit, number | unit | name


def _windows(sizes: list[int], least_literals: int, filter_bits: int, common, present=None):
    """One row per window of words, and one per canonical window with its placeholder values: all, or those that
    may be in ``present``.

    The windows have the last of ``sizes`` words. Other sizes are for texts that are no longer: without ``present``
    only a whole text makes such a window. ``template`` tells the canonical form of the whole text.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = np.frombuffer(present.value, np.uint8) if present is not None else None
        for batch in batches:
            for part in text_slices(batch, "text"):
                words, literal, canonical, value_like, slot = _canonical(part["text"], common.value)
                counts = words.counts()
                offset = np.concatenate([[0], np.cumsum(counts)])
                place = np.arange(len(words.doc)) - offset[words.doc]
                template = np.zeros(part.num_rows, np.uint64)
                np.add.at(template, words.doc, mix(canonical ^ mix(place.astype(np.uint64) + np.uint64(1))))
                text = words.data.tobytes()
                for size, (hashes, replaced, slotted) in product(sizes, ((literal, value_like, False), (canonical, slot, True))):
                    starts = window_starts(words.doc, size)
                    if known is None and size < sizes[-1]:
                        starts = starts[counts[words.doc[starts]] == size]
                    value = window_hashes(hashes, size)[starts]
                    sums = np.concatenate([[0], np.cumsum(replaced)])
                    n = sums[starts + size] - sums[starts]
                    keep = size - n >= least_literals
                    if slotted:
                        keep &= n > 0
                    if known is not None:
                        bit = (value >> np.uint64(64 - filter_bits)).astype(np.int64)
                        keep &= (known[bit >> 3] >> (bit & 7).astype(np.uint8) & 1).astype(bool)
                    at, value = starts[keep], value[keep]
                    filled = [[{"slot": int(k), "word": text[words.start[p + k]:words.end[p + k]].decode("utf-8", "replace")}
                               for k in np.flatnonzero(slot[p:p + size])] for p in at.tolist()] if slotted else [[]] * len(at)
                    yield pa.RecordBatch.from_arrays(
                        [part["id"].combine_chunks().take(pa.array(words.doc[at])), pa.array(value.view(np.int64)),
                         pa.array(at - offset[words.doc[at]]),
                         pa.array(filled, pa.list_(pa.struct([("slot", pa.int32()), ("word", pa.string())]))),
                         pa.array(template[words.doc[at]].view(np.int64)), pa.array(np.full(len(at), size, np.int32))],
                        ["id", "window", "at", "slots", "template", "size"])
    return run


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         item_id_col: str = "item_id", item_text_col: str = "text", words: int = WINDOW_WORDS,
                         least_literals: int = LEAST_LITERALS) -> DataFrame:
    """``id_col, item_id_col, start, windows, changed, template_items`` of every benchmark item, or part of one, in a text.

    Items that differ in numbers, names or units only share a template. Each text and template give one row, for the
    item that is matched best: without changes, then over most windows, then the least id; ``template_items`` tells how many items of the
    template matched. ``start`` is the first matching word of the text, ``windows`` how many ``words``-word windows match in
    line, and ``changed`` whether numbers, names or units differ from the item's. Windows need
    ``least_literals`` words that are no placeholders. An item under ``words`` words is one window, so a text must hold
    all of it. Null and empty texts match nothing. Other columns are ignored. Ids must be whole numbers.

    Texts are first held against a bit table of all item windows whose size is fixed (8 MB), so only
    likely windows are shuffled to the exact join, however large either table is.
    """
    spark = docs.sparkSession
    schema = "id long, window long, at long, slots array<struct<slot:int,word:string>>, template long, size int"
    take = lambda df, i, t: df.select(F.col(i).cast("long").alias("id"), F.col(t).alias("text")).where("id is not null")
    texts = take(docs, id_col, text_col)
    counts = texts.mapInArrow(_lower_case_words, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    often = counts.crossJoin(counts.agg(F.sum("n").alias("total"))).where(
        F.col("n") >= F.greatest(COMMON_SHARE * F.col("total"), F.lit(LEAST_COMMON)))
    common = spark.sparkContext.broadcast(often.select("word").toArrow()["word"].to_numpy().view(np.uint64))
    items = take(benchmark, item_id_col, item_text_col).mapInArrow(
        _windows(list(range(min(least_literals, words), words + 1)), least_literals, FILTER_BITS, common), schema).select(
        F.col("id").alias("item"), "window", F.col("at").alias("item_at"), F.col("slots").alias("item_slots"), "template", "size")
    sizes = sorted({words, *(r.size for r in items.select("size").distinct().collect())})
    bit = F.shiftrightunsigned("window", 64 - FILTER_BITS)
    table = items.groupBy(F.shiftright(bit, 5).alias("cell")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit.bitwiseAND(F.lit(31)).cast("int"))).alias("bits")).toArrow()
    cells = np.zeros(1 << (FILTER_BITS - 5), "<u4")
    cells[table["cell"].to_numpy()] = table["bits"].to_numpy().astype("<u4")
    present = spark.sparkContext.broadcast(cells.tobytes())

    found = texts.mapInArrow(_windows(sizes, least_literals, FILTER_BITS, common, present), schema).drop("template", "size")
    aligned = found.join(items, "window").select(
        "id", "item", "template", "at", (F.col("at") - F.col("item_at")).alias("shift"), F.when(
            (F.size("slots") == 0) & (F.size("item_slots") == 0), F.col("at")).alias("same_at"),
        F.explode_outer(F.zip_with("slots", "item_slots", lambda a, b: F.struct(
            a["word"].alias("word"), b["word"].alias("item_word")))).alias("pair"))
    # Per aligned copy: one text word per item word, or else only the windows with the item's own words.
    per_copy = aligned.groupBy("id", "item", "template", "shift").agg(
        F.min("at").alias("start"), F.count_distinct("at").alias("windows"),
        F.min("same_at").alias("same_start"), F.count_distinct("same_at").alias("same_windows"),
        F.count_distinct("pair.item_word").alias("item_words"), F.count_distinct("pair.word", "pair.item_word").alias("pairs"),
        F.coalesce(F.bool_or(F.col("pair.word") != F.col("pair.item_word")), F.lit(False)).alias("changed"))
    filled = F.col("pairs") == F.col("item_words")
    copies = per_copy.where(filled | (F.col("same_windows") > 0)).select(
        "id", "item", "template", F.when(filled, F.col("start")).otherwise(F.col("same_start")).alias("start"),
        F.when(filled, F.col("windows")).otherwise(F.col("same_windows")).alias("windows"), (filled & F.col("changed")).alias("changed"))
    best = F.min(F.struct("changed", (-F.col("windows")).alias("fewer"), "item", "start")).alias("best")
    return copies.groupBy("id", "template").agg(best, F.count_distinct("item").alias("template_items")).select(
        F.col("id").alias(id_col), F.col("best.item").alias(item_id_col), "best.start", (-F.col("best.fewer")).alias("windows"), "best.changed",
        "template_items")
