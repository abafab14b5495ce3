"""Byte-level BPE encoding of whole texts, reusing the encoding of shared chunks.

Texts are cut into chunks where a rolling hash of the last bytes hits a pattern, so
copied passages are cut alike wherever they stand. Spark counts the chunks of all
texts; the most frequent shared ones, up to a fixed size, are encoded once and sent to
every task. A text is then put together from its chunks. Around each joint the words
next to it are encoded again as one string, with one more word on each side; this window
widens until the outer words get the tokens they had, which makes the result equal to
encoding the text in one piece.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm.words import mix, text_slices

TOKENIZER_FILE = "byte_bpe_50k.json"
CHUNK_BITS = 10
SHARED_CHUNKS = 20_000
SHARED_CHUNK_BYTES = 4096
DECODED_ROWS = 256

# The split pattern of byte-level BPE vocabularies of this family.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in a byte-level vocabulary."""
    plain = [*range(ord("!"), ord("~") + 1), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(other)}


def load_encoding(definition: str):
    """A byte-level BPE tokenizer from the text of its JSON file. Ids follow the merge order."""
    import tiktoken

    spec = json.loads(definition)
    letters = _byte_letters()
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    ranks = {bytes(letters[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


def _cuts(data: np.ndarray, bounds: np.ndarray, bits: int) -> np.ndarray:
    """Byte offsets where chunks begin: text starts, and character starts after eight bytes whose hash hits."""
    rolled = np.zeros(max(0, len(data) - 8), np.uint64)
    for k in range(8):
        rolled *= np.uint64(0x100000001B3)
        rolled += data[k:k + len(rolled)]
    hit = (mix(rolled) >> np.uint64(64 - bits)) == 0
    hit &= (data[8:] & 0xC0) != 0x80
    return np.union1d(np.flatnonzero(hit) + 8, bounds[:-1][np.diff(bounds) > 0])


def _chunks(part: pa.Table, bits: int):
    """UTF-8 texts of a slice with their chunk starts and chunk fingerprints."""
    texts = [(t or "").encode() for t in part["text"].to_pylist()]
    bounds = np.concatenate([[0], np.cumsum([len(t) for t in texts])]).astype(np.int64)
    data = np.frombuffer(b"".join(texts), np.uint8)
    start = _cuts(data, bounds, bits)
    ends = np.append(start[1:], len(data))
    place = np.arange(len(data), dtype=np.uint64)
    sums = np.zeros(0, np.uint64)
    if len(start):
        inner = place - np.repeat(start, ends - start).astype(np.uint64)
        sums = np.add.reduceat(mix(inner * np.uint64(0x9E3779B97F4A7C15) + data), start)
        sums = mix(sums ^ (ends - start).astype(np.uint64)).view(np.int64)
    return texts, bounds, start, ends, sums


def _chunk_refs(bits: int, most: int):
    """One row per chunk, with where it stands."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                _, bounds, start, ends, sums = _chunks(part, bits)
                doc = np.searchsorted(bounds, start, "right") - 1
                small = ends - start <= most
                yield pa.RecordBatch.from_arrays(
                    [pa.array(sums[small]), pa.array(part["id"].to_numpy()[doc][small]),
                     pa.array((start - bounds[doc])[small]), pa.array((ends - start)[small])],
                    ["chunk", "id", "start", "size"])
    return run


def _encode_refs(definition):
    """Encodes the chunks listed beside each text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(definition.value)
        for batch in batches:
            chunks, ids = [], []
            for text, refs in zip(batch["text"].to_pylist(), batch["refs"].to_pylist()):
                data = text.encode()
                for r in refs:
                    chunks.append(r["chunk"])
                    ids.append(_ids(encoding, data[r["start"]:r["start"] + r["size"]].decode()).tobytes())
            yield pa.RecordBatch.from_arrays([pa.array(chunks, pa.int64()), pa.array(ids, pa.binary())], ["chunk", "ids"])
    return run


# Runs of white space (Unicode's property) that are long enough to overflow the stack of the split pattern.
_LONG_BLANK = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{1000,}")


def _ids(encoding, text: str) -> np.ndarray:
    """Token ids of a text in one piece."""
    out, at = [], 0
    for run in _LONG_BLANK.finditer(text):
        # The last blank of a run belongs to what follows, unless the text or a special token ends there.
        ends = run.end() == len(text) or text.startswith(tuple(encoding.special_tokens_set), run.end())
        out += encoding.encode(text[at:run.start()], allowed_special="all")
        at = run.end() if ends else run.end() - 1
        out += encoding._encode_single_piece(text[run.start():at])
    return np.array(out + encoding.encode(text[at:], allowed_special="all"), "<u4")


def _joined(encoding, text: bytes, cuts: list[int], pieces: list[np.ndarray], widths: np.ndarray) -> np.ndarray:
    """Token ids of ``text`` from those of its chunks.

    A blank after a non-blank begins a token, so windows around joints begin and end at such blanks.
    """
    def tokens(k: int, start: int, end: int) -> np.ndarray:
        places = cuts[k] + np.concatenate([[0], np.cumsum(widths[pieces[k]])])
        a, b = np.searchsorted(places, [start, end])
        return pieces[k][a:b]

    out, done = [], 0
    for k in range(len(pieces)):
        end = cuts[k + 1]
        if done >= end:
            continue
        if k == len(pieces) - 1:
            out.append(tokens(k, done, end))
            break
        low, high = max(_blank_before(text, end), done), _blank_after(text, end)
        while True:
            left, further = max(_blank_before(text, low), done), _blank_after(text, high + 1)
            # The outer word on the right can be compared if it lies in the next chunk.
            right = further if further <= cuts[k + 2] else high
            new = _ids(encoding, text[left:right].decode())
            before, after = tokens(k, left, low), tokens(k + 1, high, right) if right > high else new[:0]
            stop = len(new) - len(after)
            if np.array_equal(new[:len(before)], before) and np.array_equal(new[stop:], after):
                break
            low, high = left, further
        out += [tokens(k, done, low), new[len(before):stop]]
        done = high
    return np.concatenate(out) if out else np.zeros(0, "<u4")


def _blank_before(text: bytes, at: int) -> int:
    """The last token-starting blank before ``at``, or 0."""
    while (at := text.rfind(b" ", 0, at)) > 0:
        if 0x20 < text[at - 1] < 0x7F:
            return at
    return 0


def _blank_after(text: bytes, at: int) -> int:
    """The first token-starting blank at or after ``at``, or the end."""
    while (at := text.find(b" ", at)) >= 0:
        if at and 0x20 < text[at - 1] < 0x7F:
            return at
        at += 1
    return len(text)


def _text(encoding, ids: np.ndarray) -> str:
    return encoding.decode_bytes(ids.tolist()).decode("utf-8", "replace")


def _encode(definition, shared, bits: int, decode: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(definition.value)
        widths = np.zeros(encoding.n_vocab, np.int64)
        for token in range(encoding.n_vocab):
            widths[token] = len(encoding.decode_single_token_bytes(token))
        known = {chunk: np.frombuffer(ids, "<u4") for chunk, ids in shared.value.items()}
        for batch in batches:
            for part in text_slices(batch, "text"):
                texts, bounds, start, ends, sums = _chunks(part, bits)
                first = np.searchsorted(start, bounds)
                out = []
                for k, text in enumerate(texts):
                    a, b = first[k], first[k + 1]
                    if a == b:
                        out.append(np.zeros(0, "<u4"))
                        continue
                    cuts = (np.append(start[a:b], bounds[k + 1]) - bounds[k]).tolist()
                    pieces = [known[c] if c in known else _ids(encoding, text[x:y].decode())
                              for c, x, y in zip(sums[a:b].tolist(), cuts, cuts[1:])]
                    out.append(_joined(encoding, text, cuts, pieces, widths) if b - a > 1 else pieces[0])
                columns = {"id": part["id"].combine_chunks(), "n_tokens": pa.array([len(x) for x in out], pa.int64()),
                           "ids": pa.array([x.tobytes() for x in out], pa.binary())}
                if decode:
                    columns["decoded"] = pa.array([_text(encoding, x) for x in out], pa.string())
                yield pa.RecordBatch.from_pydict(columns)
    return run


def _definition(spark, tokenizer_dir: str | None):
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as fh:
        return spark.sparkContext.broadcast(fh.read())


def encode_texts(docs: DataFrame, tokenizer_dir: str | None = None, id_col: str = "doc_id", text_col: str = "text",
                 bits: int = CHUNK_BITS, shared_chunks: int = SHARED_CHUNKS, decode: bool = False) -> DataFrame:
    """``id_col, n_tokens, ids`` of every text; ``ids`` packs the token ids as little-endian unsigned 32-bit integers.

    With ``decode``, a last column ``decoded`` holds the text that the ids decode to, as ``decode_texts`` would add it, but
    worked out in the same pass, so that each task keeps one vocabulary.

    ``tokenizer_dir`` (default: the folder in ``TOKENIZER_DIR``) holds ``byte_bpe_50k.json``;
    only Spark's driver reads it. Special tokens written out in a text become their ids; none are
    added. Null and empty texts have no tokens. Chunks average ``2 ** bits`` bytes. At most
    ``shared_chunks`` chunks of up to 4 KB are encoded ahead and sent to all tasks; any other
    chunk is encoded where it stands, so the bound changes the work but never the result.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    definition = _definition(spark, tokenizer_dir)
    # Places are noted by id and text together, so rows that share an id can't be mixed up.
    keyed = docs.select(F.xxhash64("id", "text").alias("id"), "text")
    refs = keyed.mapInArrow(_chunk_refs(bits, SHARED_CHUNK_BYTES), "chunk long, id long, start long, size long")
    top = refs.groupBy("chunk").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("id", "start", "size")).alias("at")).where(
        "n > 1").orderBy(F.desc(F.col("n") * F.col("at.size")), "chunk").limit(shared_chunks)
    wanted = top.groupBy("at.id").agg(F.collect_list(F.struct("chunk", "at.start", "at.size")).alias("refs"))
    rows = keyed.join(F.broadcast(wanted), "id").select("text", "refs").mapInArrow(
        _encode_refs(definition), "chunk long, ids binary").collect()
    shared = spark.sparkContext.broadcast({r.chunk: bytes(r.ids) for r in rows})
    schema = "id long, n_tokens long, ids binary" + (", decoded string" if decode else "")
    return docs.mapInArrow(_encode(definition, shared, bits, decode), schema).withColumnRenamed("id", id_col)


def decode_texts(encoded: DataFrame, tokenizer_dir: str | None = None, ids_col: str = "ids") -> DataFrame:
    """``encoded`` with a last column ``decoded``: the text of its packed token ids (null: null).

    Special tokens are written out; bytes that form no valid UTF-8 become U+FFFD.
    """
    definition = _definition(encoded.sparkSession, tokenizer_dir)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(definition.value)
        for batch in batches:
            for at in range(0, batch.num_rows, DECODED_ROWS):
                part = batch.slice(at, DECODED_ROWS)
                texts = [None if x is None else _text(encoding, np.frombuffer(x, "<u4")) for x in part[ids_col].to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], [*part.schema.names, "decoded"])

    return encoded.mapInArrow(run, encoded.select("*", F.lit("").alias("decoded")).schema)
