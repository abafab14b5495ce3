"""Long word passages that occur in several texts, by a sparse suffix array.

Only suffixes that begin at minimisers are kept: of every ``span`` consecutive five-word
fingerprints the least one, so equal passages keep suffixes at equal places. All suffixes are sorted
by how they begin, over many tasks, and each is compared with its neighbour; along a run of equal beginnings the
suffix of least id is carried on. The words that a suffix shares with that one are extended to the left and to the
right. Where its text shares too little, an earlier one may share more: windows around such places that no found
passage covers are sorted in the same way, and lead to the first text that has them.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm.words import split_words, text_slices, window_hashes, window_starts, word_hashes
from contrail.session import checkpoint_root

MIN_WORDS = 50
_SEED = 5
_PLACE = "print long, id long, at long"


def minimisers(grams: np.ndarray, doc: np.ndarray, span: int) -> np.ndarray:
    """Positions that hold the least value (the leftmost, on a tie) of some ``span`` consecutive ones in a text."""
    if len(grams) < span:
        return np.zeros(0, np.int64)
    # Least value and its place over windows of doubling width.
    value, place, width = grams, np.arange(len(grams)), 1
    while width < span:
        step = min(width, span - width)
        left, right = value[:-step], value[step:]
        first = left <= right
        value, place = np.where(first, left, right), np.where(first, place[:-step], place[step:])
        width += step
    whole = doc[:len(place)] == doc[span - 1:span - 1 + len(place)]
    return np.unique(place[whole])


def _span(min_words: int) -> int:
    """A passage of ``min_words`` words has a common minimiser among its first so many places."""
    return min_words * 2 // 5


def _suffixes(min_words: int):
    span = _span(min_words)
    agree = min_words - span + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                words = split_words(part["text"])
                hashes = word_hashes(words)
                inside = window_starts(words.doc, _SEED)
                at = inside[minimisers(window_hashes(hashes, _SEED)[inside], words.doc[inside], span)] if len(inside) else inside
                ahead = window_hashes(hashes, agree)
                at = at[at < len(ahead)]
                at = at[words.doc[at] == words.doc[at + agree - 1]]
                offset = np.concatenate([[0], np.cumsum(words.counts())])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ahead[at].view(np.int64)), part["id"].combine_chunks().take(pa.array(words.doc[at])),
                     pa.array(at - offset[words.doc[at]])], ["print", "id", "at"])
    return run


def _open_windows(min_words: int):
    """Texts with repeated suffixes and found passages -> windows at such suffixes that lie in no passage."""
    span = _span(min_words)

    def marked(size: int, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        edge = np.zeros(size + 1, np.int64)
        np.add.at(edge, start, 1)
        np.add.at(edge, end, -1)
        return np.cumsum(edge[:-1]) > 0

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                words = split_words(part["text"])
                offset = np.concatenate([[0], np.cumsum(words.counts())])
                places, found = (part[c].combine_chunks() for c in ("places", "found"))
                base = offset[pc.list_parent_indices(places).to_numpy()]
                at = pc.list_flatten(places).to_numpy()
                near = marked(len(words.doc), base + np.maximum(at - span + 1, 0), base + at + 1)
                base = offset[pc.list_parent_indices(found).to_numpy()]
                passages = pc.list_flatten(found)
                start, end = (pc.struct_field(passages, k).to_numpy() for k in (0, 1))
                covered = marked(len(words.doc), base + start, base + end - min_words + 1)
                at = window_starts(words.doc, min_words)
                at = at[near[at] & ~covered[at]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(window_hashes(word_hashes(words), min_words)[at].view(np.int64)),
                     part["id"].combine_chunks().take(pa.array(words.doc[at])), pa.array(at - offset[words.doc[at]])],
                    ["print", "id", "at"])
    return run


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Places sorted by fingerprint, id and place -> each with the first place of its run, if that is in another text.

    The heads of a task's first and last run come out as well, without a partner: their runs may begin or go on in other tasks.
    """
    def rows(columns: list[np.ndarray], partner: bool) -> pa.RecordBatch:
        values = [pa.array(c) for c in columns]
        return pa.RecordBatch.from_arrays(values if partner else values + [pa.nulls(len(values[0]), pa.int64())] * 2,
                                          ["print", "id", "at", "other", "other_at"])

    head, edges = None, []
    for batch in batches:
        if not batch.num_rows:
            continue
        value, text, at = (batch[c].to_numpy() for c in ("print", "id", "at"))
        starts = np.ones(len(value), bool)
        starts[1:] = value[1:] != value[:-1]
        run = np.cumsum(starts) - 1
        first, first_at = text[starts], at[starts]
        if head and head[0] == value[0]:
            first, first_at = np.append(head[1], first[1:]), np.append(head[2], first_at[1:])
        if head is None:
            edges.append((value[0], text[0], at[0]))
        head = (value[-1], first[-1], first_at[-1])
        linked = text > first[run]
        yield rows([value[linked], text[linked], at[linked], first[run][linked], first_at[run][linked]], True)
    if head:
        yield rows(list(np.array([*edges, head], np.int64).T), False)


def _with_first(places: DataFrame) -> DataFrame:
    """``id, at, other, other_at``: places whose fingerprint also occurs in a text of smaller id, each with a place there.

    A fingerprint with very many places is spread over several tasks; each links its places to the first one it has, and
    these few first ones are then linked among themselves.
    """
    schema = _PLACE + ", other long, other_at long"
    order = ["print", "id", "at"]
    found = stored(places.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_neighbours, schema))
    heads = found.where("other is null").select(*order).distinct().coalesce(1).sortWithinPartitions(*order).mapInArrow(_neighbours, schema)
    return found.unionByName(heads).where("other is not null").drop("print")


def stored(df: DataFrame) -> DataFrame:
    """``df``, written once to the shared checkpoint folder as a compressed table."""
    folder = f"{checkpoint_root(df.sparkSession)}/passages-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def _extend(min_words: int):
    """Pairs of texts with places where they agree -> their maximal common passages through these places."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for part in text_slices(batch, "text", "other_text"):
                left, right = split_words(part["text"]), split_words(part["other_text"])
                sides = []
                for words in (left, right):
                    sides.append((word_hashes(words), np.concatenate([[0], np.cumsum(words.counts())])))
                (a, a_ends), (b, b_ends) = sides
                for k, (i, j, places) in enumerate(zip(part["id"].to_pylist(), part["other"].to_pylist(), part["places"].to_pylist())):
                    x, y = a[a_ends[k]:a_ends[k + 1]], b[b_ends[k]:b_ends[k + 1]]
                    done: dict[int, int] = {}
                    for p, q in sorted((r["at"], r["other_at"]) for r in places):
                        if p < done.get(p - q, 0):
                            continue
                        ahead = min(len(x) - p, len(y) - q)
                        differs = np.flatnonzero(x[p:p + ahead] != y[q:q + ahead])
                        end = p + (int(differs[0]) if len(differs) else ahead)
                        behind = min(p, q)
                        differs = np.flatnonzero(x[p - behind:p] != y[q - behind:q])
                        start = p - behind + (int(differs[-1]) + 1 if len(differs) else 0)
                        done[p - q] = end
                        if end - start >= min_words:
                            out.append((i, start, end, j, start - p + q))
            columns = list(zip(*out)) or [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns],
                                             ["id", "start", "end", "other", "other_start"])
    return run


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """``id_col, start, end, earlier_id, earlier_start``: passages that a text shares with one of smaller id.

    Words ``start`` to ``end`` (exclusive, counted from 0) of the text equal those from
    ``earlier_start`` on in the text ``earlier_id``; a passage has at least ``min_words`` words and cannot be
    made longer on either side. Every word of a text that lies in ``min_words`` words which an earlier text
    also has is in one of its passages. Texts are linked to the first one that has the words, so n copies give about n
    rows, not n squared. Null, empty and shorter texts have no passages. ``id_col`` must be unique and not null; other
    columns are ignored.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("id is not null")
    repeated = _with_first(stored(docs.mapInArrow(_suffixes(min_words), _PLACE)))
    needed = repeated.select("id").union(repeated.select("other")).distinct()
    texts = stored(docs.join(needed, "id", "left_semi"))

    def passages(pairs: DataFrame) -> DataFrame:
        places = pairs.groupBy("id", "other").agg(F.collect_list(F.struct("at", "other_at")).alias("places"))
        both = places.join(texts, "id").join(
            texts.select(F.col("id").alias("other"), F.col("text").alias("other_text")), "other").select(
            "id", "other", "places", "text", "other_text")
        return both.mapInArrow(_extend(min_words), "id long, start long, end long, other long, other_start long")

    found = stored(passages(repeated))
    # The first text of a run has no partner of its own, but its windows are the ones to find.
    places = repeated.select("id", "at").union(repeated.select("other", "other_at")).groupBy("id").agg(F.collect_set("at").alias("places"))
    left = texts.join(places, "id").join(found.groupBy("id").agg(F.collect_list(F.struct("start", "end")).alias("found")), "id", "left")
    windows = left.select("id", "text", "places", "found").mapInArrow(_open_windows(min_words), _PLACE)
    return found.unionByName(passages(_with_first(stored(windows)))).toDF(id_col, "start", "end", "earlier_id", "earlier_start")
