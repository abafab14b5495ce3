"""Every stage of the document pipeline on small made-up tables with odd rows and clashing column names."""

from __future__ import annotations

import os
import random

import corpus_pipeline
import numpy as np
import pytest
from tokenizers import Tokenizer

from contrail.llm import bpe

SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, quality string, accepted int, site string, id int, row string, "
          "line int, lines_dropped string, kept string, component_id int, band int, item string, ids string")
BENCHMARK = "A farmer in the north of the valley keeps sheep on two meadows and sells their wool at the market in autumn."


def sentences(seed: int, n: int) -> str:
    draw = random.Random(seed)
    word = lambda: "".join(draw.choices("abcdefghijklmnop", k=draw.randint(3, 8)))
    return "\n".join(" ".join(["The", *(word() for _ in range(12))]) + "." for _ in range(n))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    texts = [sentences(k, 6) for k in range(60)]
    texts += [texts[0]] * 3 + [texts[1] + "\nThe one more sentence of this copy."] + [None, "", " \n ", "spam " * 200, texts[2] + "\n" + BENCHMARK]
    rows = [(k, t, None if k % 5 else "en", "site", len(t or ""), "mine", k, "s", 1, "r", 2, "d", "k", 3, 4, "i", "x") for k, t in enumerate(texts)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(os.path.join(folder, "documents.parquet"))
    spark.createDataFrame([(1, BENCHMARK), (2, None)], "item_id long, text string").write.parquet(os.path.join(folder, "benchmark.parquet"))
    return folder


def test_stages_keep_columns_and_handle_odd_rows(spark, tables):
    docs = spark.read.parquet(os.path.join(tables, "documents.parquet"))
    given = {r.doc_id: r for r in docs.collect()}
    after = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs.where("false"), tables).count() == 0
        rows = stage(spark, docs.unionByName(docs.where("doc_id is null")), tables)
        assert rows.columns == docs.columns
        after[name] = {r.doc_id: r for r in rows.collect()}
        for i, r in after[name].items():
            assert all(r[c] == given[i][c] for c in docs.columns if c not in ("text", "n_chars"))
    good, lines, near, clean = after.values()
    assert set(range(60)) <= set(good) and not set(good) & {64, 65, 66, 67}
    assert set(lines) == set(given)
    assert set(given) - set(near) == {60, 61, 62, 63, 68}  # the benchmark text is a copy with one more line
    assert set(given) - set(clean) == {68}


def test_whole_pipeline(spark, tables):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], bpe.TOKENIZER_FILE))
    got = corpus_pipeline.run(spark, tables).collect()
    assert {r.doc_id for r in got} == set(range(60))
    texts = {r.doc_id: r.text for r in spark.read.parquet(os.path.join(tables, "documents.parquet")).collect()}
    for r in got:
        assert np.frombuffer(r.ids, "<u4").tolist() == library.encode(texts[r.doc_id], add_special_tokens=False).ids
        assert r.n_bytes == len(texts[r.doc_id].encode())
