"""Near-duplicate texts by word-shingle similarity.

Each text becomes the set of its word shingles. Fast similarity sketching
(Dahlgaard, Knudsen and Thorup, 2017) fills the sketch in rounds: in round ``i``
every element falls into one hashed bin, and from round ``t`` on into bin
``i - t``, so all ``t`` coordinates are filled after at most ``2 t`` rounds and the
share of equal coordinates concentrates around the similarity. Coordinates are
banded; texts that share a band are candidates, and a link counts only after an
exact comparison of both full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm.words import mix, shingle_sets, split_words, text_slices
from contrail.operators.components import connected_components
from contrail.session import checkpoint_root

SHINGLE_WORDS = 5
MIN_PERCENT = 75
BANDS, ROWS = 64, 6
SKETCH_ROWS = 1024
BROADCAST_BYTES = 32 << 20
TABLE_LONGS = 16
_EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)


def sketch(doc: np.ndarray, value: np.ndarray, n_docs: int, t: int) -> np.ndarray:
    """Sketches (``n_docs`` x ``t``) of the non-empty sets given as ``(row, element)``, rows ascending."""
    if n_docs > SKETCH_ROWS:
        ends = np.searchsorted(doc, np.arange(0, n_docs + SKETCH_ROWS, SKETCH_ROWS))
        return np.concatenate([sketch(doc[a:b] - k * SKETCH_ROWS, value[a:b], min(SKETCH_ROWS, n_docs - k * SKETCH_ROWS), t)
                               for k, (a, b) in enumerate(zip(ends, ends[1:]))])
    out = np.full(n_docs * t, _EMPTY, np.uint64)
    # The same number of value bits in every call, or equal elements would leave unequal traces.
    bits = np.uint64(64 - (SKETCH_ROWS * t).bit_length())
    missing = np.full(n_docs, t)
    for i in range(2 * t):
        drawn = mix(value ^ mix(np.full(1, i + 1, np.uint64)))
        bins = (drawn >> np.uint64(32)) % np.uint64(t) if i < t else np.uint64(i - t)
        at = doc.astype(np.uint64) * np.uint64(t) + bins
        free = out[at] == _EMPTY
        # Bin and value in one number: after sorting, the first of each bin is its least value.
        both = np.sort((at[free] << bits) | (mix(drawn[free]) >> (np.uint64(64) - bits)))
        at = both >> bits
        first = np.ones(len(at), bool)
        first[1:] = at[1:] != at[:-1]
        out[at[first]] = mix(both[first] & ((np.uint64(1) << bits) - np.uint64(1))) >> np.uint64(1)
        np.subtract.at(missing, (at[first] // np.uint64(t)).astype(np.int64), 1)
        going = missing[doc] > 0
        if not going.all():
            doc, value = doc[going], value[going]
            if not len(doc):
                break
    return out.reshape(n_docs, t)


def _fingerprints(id_col: str, text_col: str, words: int, bands: int, rows: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        salts = mix(np.arange(1, bands + 1, dtype=np.uint64))
        for batch in batches:
            for part in text_slices(batch, text_col):
                n = part.num_rows
                doc, value = shingle_sets(split_words(part[text_col], lower=True), words)
                size = np.bincount(doc, minlength=n)
                sums = [np.zeros(n, np.uint64), np.zeros(n, np.uint64)]
                for k, total in enumerate(sums):
                    np.add.at(total, doc, mix(value + np.uint64(k + 1)))
                # Sets of one or two shingles reach 75 % only with an equal set, which needs no sketch.
                large = size >= 3
                mask = large[doc]
                row = np.cumsum(large) - 1
                made = sketch(row[doc[mask]], value[mask], int(large.sum()), bands * rows)
                key = np.zeros((len(made), bands), np.uint64)
                for k in range(rows):
                    key = mix(key ^ made.reshape(-1, bands, rows)[:, :, k])
                key = (key + salts).view(np.int64)
                ends = np.concatenate([[0], np.cumsum(np.where(large, bands, 0))]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part[id_col].combine_chunks().cast(pa.int64()), pa.array(size.astype(np.int64)),
                     pa.array(sums[0].view(np.int64)), pa.array(sums[1].view(np.int64)),
                     pa.ListArray.from_arrays(pa.array(ends), pa.array(key.reshape(-1)))],
                    ["id", "n_shingles", "set_a", "set_b", "bands"])
    return run


def _similar(words: int, percent: int):
    """Keeps pairs whose full shingle sets overlap enough. A text met again in the same batch is split once."""
    def sets(ids: pa.Array, texts: pa.Array) -> dict[int, np.ndarray]:
        rows: dict[int, int] = {}
        for k, i in enumerate(ids.to_pylist()):
            rows.setdefault(i, k)
        doc, value = shingle_sets(split_words(texts.take(pa.array(list(rows.values()))), lower=True), words)
        ends = np.searchsorted(doc, np.arange(len(rows) + 1))
        return {i: value[ends[k]:ends[k + 1]] for k, i in enumerate(rows)}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text_a", "text_b"):
                a, b = part["a"].combine_chunks(), part["b"].combine_chunks()
                of_a, of_b = sets(a, part["text_a"].combine_chunks()), sets(b, part["text_b"].combine_chunks())
                linked = []
                for i, j in zip(a.to_pylist(), b.to_pylist()):
                    x, y = of_a[i], of_b[j]
                    x, y = (x, y) if len(x) < len(y) else (y, x)
                    at = np.minimum(np.searchsorted(y, x), len(y) - 1)
                    both = int((y[at] == x).sum())
                    linked.append(100 * both >= percent * (len(x) + len(y) - both))
                keep = pa.array(linked)
                yield pa.RecordBatch.from_arrays([a.filter(keep), b.filter(keep)], ["a", "b"])
    return run


def _verified(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` whose texts are similar."""
    left = texts.select(F.col("id").alias("a"), F.col("text").alias("text_a"))
    right = texts.select(F.col("id").alias("b"), F.col("text").alias("text_b"))
    return pairs.join(right, "b").join(left, "a").select("a", "b", "text_a", "text_b").mapInArrow(
        _similar(words, percent), "a long, b long")


def _edges(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.col("a").alias("src"), F.col("b").alias("dst"))


def _labelled(rows: DataFrame, component: DataFrame) -> DataFrame:
    """Band members with the component each is in so far."""
    return rows.drop("component").join(component.withColumnRenamed("node", "id"), "id", "left").withColumn(
        "component", F.coalesce("component", "id"))


def _linkable(rows: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Band members that could still be linked to a member in another component.

    Shingles that no other such member has cannot be common to a pair. With ``c`` shingles left of
    ``n``, a text links only to sets of at most ``most = (100 + percent) * c / percent - n`` shingles.
    This exact bound clears texts whose likeness to a large group of near copies is too weak.
    """
    split = rows.groupBy("band").agg(F.min("component").alias("lo"), F.max("component").alias("hi")).where("lo < hi")
    rows = rows.drop("most").join(split.select("band"), "band", "left_semi")

    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                doc, value = shingle_sets(split_words(part["text"], lower=True), words)
                yield pa.RecordBatch.from_arrays(
                    [part["id"].combine_chunks().take(pa.array(doc)), pa.array(value.view(np.int64))], ["id", "shingle"])

    alone = texts.join(rows.select("id").distinct(), "id", "left_semi").mapInArrow(shingles, "id long, shingle long").groupBy(
        "shingle").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("n")).where("n = 1").groupBy("id").agg(
        F.count(F.lit(1)).alias("alone"))
    common = F.col("n_shingles") - F.coalesce("alone", F.lit(0))
    rows = rows.join(alone, "id", "left").withColumn(
        "most", F.floor((100 + percent) * common / percent - F.col("n_shingles"))).drop("alone")
    reach = rows.groupBy("band").agg(F.min("n_shingles").alias("least"), F.max("most").alias("widest"))
    return rows.join(reach, "band").where("least <= most and n_shingles <= widest").drop("least", "widest")


def _with_centre(rows: DataFrame) -> DataFrame:
    """Each member of a band with the one that has most shingles in common with others, if in another component."""
    centres = rows.groupBy("band").agg(F.max_by(F.struct("id", "component"), F.struct("most", "id")).alias("centre"))
    return rows.join(centres, "band").where("component != centre.component").select(
        F.least("id", "centre.id").alias("a"), F.greatest("id", "centre.id").alias("b")).distinct()


def _bit_tables(texts: DataFrame, words: int) -> DataFrame:
    """``id`` and ``bits0``, ``bits1``, ...: a table of 64 bits each, in which every shingle of the text sets one."""
    names = [f"bits{k}" for k in range(TABLE_LONGS)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                doc, value = shingle_sets(split_words(part["text"], lower=True), words)
                table = np.zeros((part.num_rows, TABLE_LONGS), np.uint64)
                at = ((value >> np.uint64(6)) % np.uint64(TABLE_LONGS)).astype(np.int64)
                np.bitwise_or.at(table, (doc, at), np.uint64(1) << (value & np.uint64(63)))
                yield pa.RecordBatch.from_arrays(
                    [part["id"].combine_chunks(), *(pa.array(column.view(np.int64)) for column in table.T.copy())], ["id", *names])
    return texts.select("id", "text").mapInArrow(run, ", ".join(["id long", *(f"{name} long" for name in names)]))


def _only_in(x: str, y: str) -> str:
    """SQL for the bits set for ``x`` and not for ``y``: ``x`` has at least as many shingles that ``y`` lacks."""
    return " + ".join(f"bit_count({x}.bits{k} & ~{y}.bits{k})" for k in range(TABLE_LONGS))


def _across(rows: DataFrame, percent: int) -> DataFrame:
    """All pairs within a band that are in different components and could be linked by their set sizes and bit tables."""
    most_common = f"least(x.n_shingles - ({_only_in('x', 'y')}), y.n_shingles - ({_only_in('y', 'x')}))"
    return rows.alias("x").join(rows.alias("y"), F.expr(
        "x.band = y.band and x.id < y.id and x.component != y.component and x.n_shingles <= y.most and y.n_shingles <= x.most "
        f"and {100 + percent} * {most_common} >= {percent} * (x.n_shingles + y.n_shingles)")).select(
        F.col("x.id").alias("a"), F.col("y.id").alias("b")).distinct()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = SHINGLE_WORDS,
                    percent: int = MIN_PERCENT, bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    """``id_col, n_shingles, component_id, kept`` of every text.

    Two texts are linked when ``100 * |A and B| >= percent * |A or B|`` for their sets of
    distinct ``words``-word shingles (A-Z lower-cased; a shorter text is one shingle).
    ``component_id`` is the least id reachable over links and ``kept`` marks that text.
    Texts that are null or without words have no shingles and no links. ``id_col`` must be
    unique and not null. Other columns are ignored, whatever their names.

    Equal sets collapse into one class before banding, so groups of copies cost one row
    each. Within a band, all texts are compared with the least id first, then with the most central
    member. Pairs left between components are then all compared, except those that exact bounds
    rule out. So a large group of near copies does not become all its pairs, and no link between
    components is left out.
    A link at exactly 75 % shares no band with probability below 1 in 250,000 (defaults).
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    prints = docs.mapInArrow(_fingerprints("id", "text", words, bands, rows),
                             "id long, n_shingles long, set_a long, set_b long, bands array<long>").checkpoint()
    classes = prints.where("n_shingles > 0").groupBy("n_shingles", "set_a", "set_b").agg(F.min("id").alias("class"))
    member = prints.select("id", "n_shingles", "set_a", "set_b").join(
        classes, ["n_shingles", "set_a", "set_b"], "left").select("id", "n_shingles", F.coalesce("class", "id").alias("class"))

    banded = prints.where(F.size("bands") > 0).join(
        classes.select(F.col("class").alias("id")), "id", "left_semi").select(
        "id", "n_shingles", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("id").alias("pivot"), F.max("id").alias("last")).where("pivot < last")
    rows_shared = banded.join(shared.select("band", "pivot"), "band").checkpoint()

    texts = docs.join(rows_shared.select("id").distinct(), "id", "left_semi").checkpoint()
    pairs = rows_shared.where("id > pivot").select(F.col("pivot").alias("a"), F.col("id").alias("b")).distinct()
    component = connected_components(_edges(_verified(pairs, texts, words, percent)))
    # What may still link components: first through the most central member of each band, then pair by pair.
    left = _linkable(_labelled(rows_shared, component), texts, words, percent).checkpoint()
    texts = texts.join(left.select("id").distinct(), "id", "left_semi").checkpoint()
    tables = _bit_tables(texts, words)
    if (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) <= BROADCAST_BYTES:
        texts = F.broadcast(texts)  # Else each pair carries its texts through a shuffle.
    for pairs_of in (_with_centre, lambda rows: _across(rows.join(tables, "id"), percent)):
        found = _edges(_verified(pairs_of(_labelled(left, component)), texts, words, percent)).checkpoint()
        if not found.isEmpty():
            component = connected_components(found.unionByName(
                component.select(F.col("node").alias("src"), F.col("component").alias("dst"))))

    return member.join(component.withColumnRenamed("node", "class"), "class", "left").select(
        F.col("id").alias(id_col), "n_shingles", F.coalesce("component", "class").alias("component_id"),
        (F.coalesce("component", "class") == F.col("id")).alias("kept"))
