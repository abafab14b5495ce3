"""Removal of word passages that already occur in an earlier text.

Every window of ``words`` consecutive words gets a Rabin-Karp fingerprint. Texts
are dealt into blocks of a few megabytes; each block sends its distinct
fingerprints, packed and sorted, to the bucket that owns them. A bucket finds the
fingerprints that several blocks share and tells each of those blocks the least
text id elsewhere. Back in its block, every text drops the words covered by
windows that start in a text with a smaller id; overlapping windows merge into
maximal removal intervals.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm.words import split_words, text_slices, window_hashes, window_starts, word_hashes

WINDOW_WORDS = 13
BLOCK_BYTES = 8 << 20
LEAST_BUCKETS = 256


def _planes(values: np.ndarray) -> bytes:
    """64-bit values with their high bytes first, so that Spark's compression drops the zero ones."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(-1, 8).T).tobytes()


def _unplanes(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).reshape(-1).view(np.uint64)


def _block_windows(table: pa.Table, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct window fingerprints of one block and the least id of a text that has each."""
    hashes, owners = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for part in text_slices(table, "text"):
        words = split_words(part["text"])
        at = window_starts(words.doc, size)
        hashes.append(window_hashes(word_hashes(words), size)[at])
        owners.append(part["id"].to_numpy()[words.doc[at]])
    value, owner = np.concatenate(hashes), np.concatenate(owners)
    order = np.lexsort((owner, value))
    value, owner = value[order], owner[order]
    new = np.ones(len(value), bool)
    new[1:] = value[1:] != value[:-1]
    return value[new], owner[new]


def _deal(size: int, buckets: int):
    """Block -> one row per bucket: fingerprints (divided by the bucket count) ordered by owner."""
    def run(table: pa.Table) -> pa.Table:
        value, owner = _block_windows(table, size)
        bucket = (value % np.uint64(buckets)).astype(np.int64)
        order = np.lexsort((owner, bucket))
        value, owner, bucket = value[order] // np.uint64(buckets), owner[order], bucket[order]
        ends = np.searchsorted(bucket, np.arange(buckets + 1))
        used = np.flatnonzero(np.diff(ends))
        packed = [_planes(value[ends[b]:ends[b + 1]]) for b in used]
        ids = [_planes(np.diff(owner[ends[b]:ends[b + 1]], prepend=0).view(np.uint64)) for b in used]
        block = table["block"][0].as_py()
        return pa.table({"bucket": pa.array(used, pa.int64()), "block": pa.array(np.full(len(used), block), pa.int64()),
                         "windows": pa.array(packed, pa.binary()), "owners": pa.array(ids, pa.binary())})
    return run


def _shared(buckets: int):
    """Bucket -> for each block, its fingerprints that a smaller text id of another block has, with that id."""
    def run(table: pa.Table) -> pa.Table:
        values = [_unplanes(x) for x in table["windows"].to_pylist()]
        owner = np.concatenate([np.cumsum(_unplanes(x).view(np.int64)) for x in table["owners"].to_pylist()])
        row = np.repeat(np.arange(len(values)), [len(v) for v in values])
        value = np.concatenate(values)
        order = np.lexsort((owner, value))
        value, owner, row = value[order], owner[order], row[order]
        new = np.ones(len(value), bool)
        new[1:] = value[1:] != value[:-1]
        first = np.maximum.accumulate(np.where(new, np.arange(len(value)), 0))
        later = np.flatnonzero(~new)
        later = later[np.argsort(row[later], kind="stable")]
        ends = np.searchsorted(row[later], np.arange(len(values) + 1))
        told = np.flatnonzero(np.diff(ends))
        bucket = np.uint64(table["bucket"][0].as_py())
        blocks = table["block"].to_numpy()[told]
        windows = [_planes(value[later[ends[k]:ends[k + 1]]] * np.uint64(buckets) + bucket) for k in told]
        owners = [_planes(owner[first[later[ends[k]:ends[k + 1]]]].view(np.uint64)) for k in told]
        return pa.table({"block": pa.array(blocks, pa.int64()), "windows": pa.array(windows, pa.binary()),
                         "owners": pa.array(owners, pa.binary())})
    return run


def _remove(size: int):
    """A block's texts and what the buckets told it -> removal intervals and the text that stays."""
    def run(texts: pa.Table, told: pa.Table) -> pa.Table:
        value, owner = _block_windows(texts, size)
        if told.num_rows:
            other = np.concatenate([_unplanes(x) for x in told["windows"].to_pylist()])
            least = np.concatenate([_unplanes(x).view(np.int64) for x in told["owners"].to_pylist()])
            at = np.searchsorted(value, other)
            owner[at] = np.minimum(owner[at], least)
        out: dict[str, list] = {k: [] for k in ("id", "n_words", "n_removed", "spans", "kept_text")}
        for part in text_slices(texts, "text"):
            words = split_words(part["text"])
            ids = part["id"].to_numpy()
            at = window_starts(words.doc, size)
            found = owner[np.searchsorted(value, window_hashes(word_hashes(words), size)[at])] < ids[words.doc[at]]
            edge = np.zeros(len(words.doc) + 1, np.int64)
            np.add.at(edge, at[found], 1)
            np.add.at(edge, at[found] + size, -1)
            gone = np.cumsum(edge[:-1]) > 0
            ends = np.searchsorted(words.doc, np.arange(len(ids) + 1))
            for k, text in enumerate(part["text"].to_pylist()):
                drop = gone[ends[k]:ends[k + 1]]
                parts = (text or "").encode().split()
                spans = []
                if drop.any():
                    step = np.flatnonzero(np.diff(np.concatenate([[False], drop, [False]]).astype(np.int8)))
                    spans = [{"start": int(a), "end": int(b)} for a, b in step.reshape(-1, 2)]
                    parts = compress(parts, (~drop).tolist())
                out["id"].append(int(ids[k]))
                out["n_words"].append(len(drop))
                out["n_removed"].append(int(drop.sum()))
                out["spans"].append(spans)
                out["kept_text"].append(b" ".join(parts).decode())
        return pa.table({"id": pa.array(out["id"], pa.int64()), "n_words": pa.array(out["n_words"], pa.int64()),
                         "n_removed": pa.array(out["n_removed"], pa.int64()),
                         "spans": pa.array(out["spans"], pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                         "kept_text": pa.array(out["kept_text"], pa.string())})
    return run


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                             words: int = WINDOW_WORDS) -> DataFrame:
    """``id_col, n_words, n_removed, spans, kept_text`` of every text.

    A word goes when it lies in a window of ``words`` consecutive words whose sequence also
    starts in a text with a smaller id; windows are judged on the input. ``spans`` holds
    the maximal removed word intervals ``[start, end)``; ``kept_text`` joins the kept words
    by one blank. Repeats inside one text stay. Null and empty texts, and texts shorter than
    a window, lose nothing. ``id_col`` must be unique and not null; other columns are ignored.

    Windows are equal when their 64-bit fingerprints are. A passage shared by very many
    texts reaches its bucket once per block, not once per text.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-size // BLOCK_BYTES))
    buckets = max(LEAST_BUCKETS, blocks)
    # Both uses below read the same shuffled texts, which Spark writes once.
    dealt = docs.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks))).repartition(int(blocks), "block")
    told = dealt.groupBy("block").applyInArrow(
        _deal(words, buckets), "bucket long, block long, windows binary, owners binary").groupBy("bucket").applyInArrow(
        _shared(buckets), "block long, windows binary, owners binary")
    return dealt.groupBy("block").cogroup(told.groupBy("block")).applyInArrow(
        _remove(words), "id long, n_words long, n_removed long, spans array<struct<start:long,end:long>>, kept_text string"
    ).withColumnRenamed("id", id_col)
