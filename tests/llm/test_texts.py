"""Text operators against brute-force versions on small rows, odd ones included. All texts are made up."""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pytest

from contrail.llm import bpe, decontaminate, language_id, license_scan, line_dedup, near_dedup, quality, substring_dedup, suffix_dedup

WORDS = [f"w{k}" for k in range(400)]


def prose(seed: int, n: int) -> list[str]:
    return random.Random(seed).choices(WORDS, k=n)


def rows() -> list[tuple]:
    """Copies, near copies, shared passages, and texts that are null, empty, blank, short or very long."""
    base, passage = prose(1, 120), prose(2, 70)
    texts = [" ".join(base), " ".join(base), " ".join(base).upper(), " ".join(base[:-3]), " ".join(["new", *base[1:]]),
             None, "", " \t\n ", "one two", "one two", "One  Two three", " ".join(prose(3, 30) + passage + prose(4, 20)),
             " ".join(prose(5, 10) + passage), "\n".join(passage + prose(6, 9)), " ".join(prose(7, 30_000)), "é ß 日本   x " * 5]
    texts += [" ".join(prose(1, 120)[:k] + ["edit"] + prose(1, 120)[k + 1:]) for k in range(5, 115, 10)]
    return [(k + 10, t, 7, "site") for k, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark):
    # Extra columns bear names that the operators use themselves.
    return spark.createDataFrame(rows(), "doc_id long, text string, id int, component string").repartition(3)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_near_duplicates_match_all_pairs(docs):
    sets = {}
    for i, text, *_ in rows():
        w = words_of(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(w[k:k + 5]) for k in range(len(w) - 4)} or ({tuple(w)} if w else set())
    least = {i: i for i in sets}
    for _ in sets:
        for i, a in sets.items():
            for j, b in sets.items():
                if a and b and 100 * len(a & b) >= 75 * len(a | b):
                    least[i] = min(least[i], least[j])
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_dedup.near_duplicates(docs).collect()}
    assert got == {i: (len(s), least[i], least[i] == i) for i, s in sets.items()}


def test_repeated_windows_are_removed(docs):
    seen, want = {}, {}
    for i, text, *_ in rows():
        w = words_of(text)
        gone = [False] * len(w)
        windows = [tuple(w[k:k + 13]) for k in range(len(w) - 12)]
        for k, window in enumerate(windows):
            if window in seen:
                gone[k:k + 13] = [True] * 13
        for window in windows:
            seen.setdefault(window, i)
        want[i] = (len(w), sum(gone), " ".join(x for x, g in zip(w, gone) if not g))
    got = substring_dedup.remove_repeated_passages(docs).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in got} == want


def test_shared_passages_are_equal_and_complete(docs):
    texts = {i: words_of(t) for i, t, *_ in rows()}
    got = suffix_dedup.repeated_passages(docs).collect()
    for r in got:
        assert r.earlier_id < r.doc_id and r.end - r.start >= 50
        assert texts[r.doc_id][r.start:r.end] == texts[r.earlier_id][r.earlier_start:r.earlier_start + r.end - r.start]
    seen, want = set(), set()
    for i, w in texts.items():
        windows = {tuple(w[k:k + 50]) for k in range(len(w) - 49)}
        if windows & seen:
            want.add(i)
        seen |= windows
    assert {r.doc_id for r in got} == want


def test_shared_passages_cover_every_later_copy(spark):
    draw = random.Random(9)
    passage = prose(200, 56)
    texts = {}
    for k in range(300):
        # The first texts share less than a passage; later ones all of it, some twice.
        part = passage[:40] if k < 3 else passage[draw.randint(0, 6):][:50]
        texts[k] = prose(1000 + k, draw.randint(0, 30)) + part + prose(2000 + k, 20) + (part if k % 7 == 0 else [])
    seen, want = set(), {}
    for k, w in texts.items():
        windows = [tuple(w[p:p + 50]) for p in range(len(w) - 49)]
        want[k] = {q for p, x in enumerate(windows) if x in seen for q in range(p, p + 50)}
        seen |= set(windows)
    got = {k: set() for k in texts}
    frame = spark.createDataFrame([(k, " ".join(w)) for k, w in texts.items()], "doc_id long, text string").repartition(5)
    for r in suffix_dedup.repeated_passages(frame).collect():
        assert texts[r.doc_id][r.start:r.end] == texts[r.earlier_id][r.earlier_start:r.earlier_start + r.end - r.start]
        got[r.doc_id] |= set(range(r.start, r.end))
    assert got == want and sum(map(bool, want.values())) > 250


def test_encoding_equals_the_tokenizer_library(spark, docs):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    library = Tokenizer.from_file(os.path.join(folder, bpe.TOKENIZER_FILE))
    odd = [(k, t) for k, t in enumerate(["<|endoftext|>", "a<|endoftext|> b " * 300, " " * 3000 + "x", "ä" * 2000, "it's  we'll \x00 " * 90,
                                         "abc" * 2000, "😀" * 900 + " <|endof text|>", None, "", " " * 2_000_000 + "x",
                                         "\n" * 5000 + "<|endoftext|>" + " \t" * 4000, "\u3000" * 1500 + "\n's a" * 40] * 2)]
    odd += [(0, "another text with the id of the first " * 90)]
    frames = [spark.createDataFrame(odd, "doc_id long, text string"), docs]
    for frame, bits in zip(frames, (5, 8)):
        want = sorted((r.doc_id, r.text or "") for r in frame.select("doc_id", "text").collect())
        want = [(i, np.array(library.encode(text, add_special_tokens=False).ids, "<u4").tobytes(), text) for i, text in want]
        both = bpe.encode_texts(frame, bits=bits, decode=True)
        for got in (both, bpe.decode_texts(both.drop("decoded"))):
            assert sorted(((r.doc_id, bytes(r.ids), r.decoded) for r in got.collect()), key=lambda r: (r[0], r[2])) == want


def test_benchmark_items_with_new_values(spark):
    ask = "If {} has {} apples and {} takes {} of them then {} has how many apples left over today?".format
    texts = [(1, "Well. " + ask("Tom", 5, "Anna", 3, "Tom"), "x"), (2, ask("Bob", 7, "Eve", 4, "Bob"), "x"),
             (3, ask("Bob", 7, "Eve", 4, "Max"), "x"), (4, None, "x"), (5, "", "x"), (6, ask("Tom", 5, "Anna", 3, "Tom").upper(), "x")]
    found = decontaminate.find_benchmark_items(
        spark.createDataFrame(texts, "doc_id long, text string, item string"),
        spark.createDataFrame([(1, ask("Tom", 5, "Anna", 3, "Tom")), (2, None), (3, "")], "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id, r.changed) for r in found} >= {(1, 1, False), (2, 1, True)}
    assert not {r.doc_id for r in found} & {3, 4, 5}


def test_short_items_and_items_of_one_template(spark):
    ask = "Please tell me whether {} apples are more than {} pears in this basket.".format
    texts = [(1, "He asked: what is the capital of France? Nobody knew."), (2, "What is the capital?")] + [(10 + k, ask(k, k + 1)) for k in range(30)]
    items = [(1, "What is the capital of France?"), (2, "Who knows?")] + [(10 + k, ask(k, k + 1)) for k in range(30)]
    frames = [spark.createDataFrame(rows, f"{name} long, text string") for name, rows in (("doc_id", texts), ("item_id", items))]
    found = {r.doc_id: (r.item_id, r.changed, r.template_items) for r in decontaminate.find_benchmark_items(*frames).collect()}
    assert found == {1: (1, False, 1), **{10 + k: (10 + k, False, 30) for k in range(30)}}
    for docs, benchmark in ((frames[0].where("false"), frames[1]), (frames[0], frames[1].where("false"))):
        assert decontaminate.find_benchmark_items(docs, benchmark).count() == 0


def test_benchmark_items_whose_names_begin_sentences(spark):
    ask = "{0} has 5 apples. {1} takes 3 of them. {0} buys 4 more. How many are left?".format
    met = "{} met {} and {} near {} while {} saw {} and {} with {} again".format
    people = ["Tom", "Anna", "Bob", "Eve", "Max", "Ida", "Jon", "Lea"]
    texts = [(1, ask("Bob", "Eve")), (2, ask("Tom", "Anna").lower()), (3, met(*people).lower()), (4, met(*people).upper()),
             (5, "The dog has many friends and how it takes them is left open.")]
    found = decontaminate.find_benchmark_items(
        spark.createDataFrame(texts, "doc_id long, text string"),
        spark.createDataFrame([(1, ask("Tom", "Anna")), (2, met(*people))], "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id, r.changed) for r in found} == {(1, 1, True), (2, 1, False), (3, 2, False), (4, 2, False)}


def test_benchmark_items_with_partly_new_values(spark):
    ask = "Of {} apples and {} pears in the old basket the boy ate {} apples before his sister came back home with the cake.".format
    texts = [(1, ask(4, 4, 4)), (2, ask(3, 5, 7)), (3, ask(8, 9, 8)), (4, "The boy has 4 apples and 4 pears.")]
    found = decontaminate.find_benchmark_items(
        spark.createDataFrame(texts, "doc_id long, text string"),
        spark.createDataFrame([(1, ask(3, 5, 3))], "item_id long, text string")).collect()
    # The second text changes one of two equal numbers, so only its windows without changes count.
    assert {(r.doc_id, r.changed) for r in found} == {(1, True), (2, False), (3, True)}


def test_language_of_held_out_texts(spark):
    few = {"en": "the cat and the dog went with them to the house", "de": "der hund und die katze gingen mit ihnen nach hause"}
    made = [(k, " ".join(random.Random(k).sample(t.split(), 7)), lang) for k in range(40) for lang, t in few.items()]
    frame = spark.createDataFrame([*made, (90, None, "en"), (91, "12 !", None), (92, "", "de")], "score int, text string, lang string")
    model = language_id.fit(frame.where("score < 20"))
    for r in language_id.predict(frame.where("score >= 20").withColumnRenamed("score", "n"), model).collect():
        assert r.lang_pred == (r.lang if r.n < 90 else "und") and 0 <= r.score <= 1
    nothing = language_id.fit(frame.where("false"))
    assert {r.lang_pred for r in language_id.predict(frame, nothing).collect()} == {"und"}


def test_quality_rejects_junk(spark):
    draw = random.Random(5)
    word = lambda: "".join(draw.choices("abcdefghij", k=draw.randint(3, 8)))
    good = [(k, " ".join(" ".join(["Word", *(word() for _ in range(12))]) + "." for _ in range(4))) for k in range(60)]
    junk = [(100 + k, ("Spam " * 60, "a### b$$$ c%%% d&&& " * 15)[k % 2]) for k in range(12)]
    frame = spark.createDataFrame([*good, *junk, (200, None), (201, "")], "doc_id long, text string")
    verdict = {r.doc_id: r.accepted for r in quality.score_quality(frame, quality.fit(frame)).collect()}
    assert len(verdict) == 74
    assert all(verdict[k] for k, _ in good) and not any(verdict[k] for k, _ in junk) and not verdict[200] and not verdict[201]


def test_license_notices(spark):
    texts = [(1, "Some prose.\nReleased under the MIT License.\nMore."), (2, "licensed under the Apache license version 2.0"), (3, None),
             (4, ""), (5, "A licence to fish."), (5, "All rights reserved.")]
    got = license_scan.scan_licenses(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.license) for r in got} == {(1, "MIT"), (2, "Apache-2.0"), (5, "proprietary")}


def test_notices_among_other_text(spark):
    grant = ("Permission to use, copy, modify, and/or distribute this software for any purpose\n# with or without fee is hereby granted, "
             "provided that the above\n# copyright notice and this permission notice appear in all copies.\nimport os\nprint(1)")
    texts = [(1, "Licensed under the MIT License. See LICENSE in the project root for license information."), (2, "int x;\n" + grant),
             (3, "Released" + " " * 6000 + "\nunder the MIT License."), (4, "He had a license to fish under the bridge. All was well."),
             (5, "Licensed under the MIT License.\n\nOther parts are different. Licensed under CC BY-SA 4.0."), (6, "license " * 20_000)]
    got = license_scan.scan_licenses(spark.createDataFrame(texts * 2, "doc_id long, text string").repartition(3)).collect()
    assert sorted((r.doc_id, r.license) for r in got) == sorted(2 * [(1, "MIT"), (2, "ISC"), (3, "MIT"), (5, "MIT"), (5, "CC-BY-SA-4.0")])


def test_every_similar_passage_is_found(spark):
    """Passages are made from templates by dropping, adding and changing words, and compared with every template."""
    draw, texts, want = random.Random(2), [], set()
    bigrams = lambda t: set(zip(w := re.findall(r"[^\W_]+", t.lower()), w[1:]))
    known = [bigrams(t) for _, t in license_scan.TEMPLATES]
    for k in range(300):
        words = re.findall(r"\S+", draw.choice(license_scan.TEMPLATES)[1].replace(".", ""))
        for _ in range(draw.randint(0, 1 + len(words) // 8)):
            at = draw.randrange(len(words))
            words[at:at + draw.randint(0, 1)] = draw.choices(["", "this", "zebra"], k=1)
        texts.append((k, " ".join(words)))
        found = bigrams(texts[-1][1])
        if max(2 * len(found & t) / (len(found) + len(t)) for t in known) >= 0.8:
            want.add(k)
    got = {r.doc_id for r in license_scan.scan_licenses(spark.createDataFrame(texts, "doc_id long, text string")).collect()}
    assert got == want and 50 < len(want) < 300


def test_gnu_notices_by_name(spark):
    notice = ("This {} is free software{} you can redistribute it and/or modify\nit under the terms of the GNU {}General Public License as "
              "published by\nthe Free Software Foundation{} either version {} of the License, or\n(at your option) any later version.").format
    texts = [("GPL-2.0", notice("program", ";", "", ";", 2)), ("GPL-3.0", notice("program", ":", "", ",", 3)),
             ("LGPL-2.1", notice("library", ";", "Lesser ", ";", 2.1)), ("LGPL-3.0", notice("program", ":", "Lesser ", ",", 3)),
             ("AGPL-3.0", notice("program", ":", "Affero ", ",", 3))]
    got = license_scan.scan_licenses(spark.createDataFrame(texts, "doc_id string, text string")).collect()
    assert {(r.doc_id, r.license) for r in got} == {(name, name) for name, _ in texts}


def plain_boilerplate(pages: list[tuple]) -> dict[int, tuple]:
    """Boilerplate lines by counting every line of every distinct text of a site."""
    out = {}
    for site in {p[2] for p in pages}:
        mine = {i: text.split("\n") for i, text, s, *_ in pages if s == site and text is not None}
        distinct = {tuple(x.strip(" ") for x in lines if x.strip(" ")) for lines in mine.values()}
        often = {x for lines in distinct for x in lines if (n := sum(x in t for t in distinct)) >= 5 and n > 0.1 * len(distinct)}
        first = {x: min(i for i, lines in mine.items() if x in [y.strip(" ") for y in lines]) for x in often}
        for i, text, s, *_ in pages:
            if s == site:
                kept = [x for x in mine[i] if first.get(x.strip(" "), i) == i] if text is not None else None
                out[i] = (None, 0) if kept is None else ("\n".join(kept), len(mine[i]) - len(kept))
    return out


def test_boilerplate_lines_match_plain_count(spark):
    draw = random.Random(8)
    menu = [f"Menu {k}" for k in range(12)]
    own = lambda k: " ".join(prose(100 + k, 8))
    # A site whose pages are mostly menu; one with copies and near copies; one with few pages; texts without lines or site.
    pages = [(k, "\n".join([*menu, own(k)]), "a", 1) for k in range(200)]
    body, near = [own(1000 + k) for k in range(6)], [own(2000 + k) for k in range(6)]
    pages += [(300 + k, "\n".join(["Menu", *body]), "b", 1) for k in range(10)]
    pages += [(320 + k, "\n".join([" Menu ", *near, f"edit {k}", "", "Menu"]), "b", 1) for k in range(10)]
    pages += [(340 + k, f"Menu\n{own(k)}", "b", 1) for k in range(20)]
    pages += [(400, "Menu\nx", "c", 1), (401, None, "a", 1), (402, "", None, 1), (403, "\n \n", None, 1)]
    draw.shuffle(pages)
    frame = spark.createDataFrame(pages, "doc_id long, text string, source string, line int").repartition(4)
    got = {r.doc_id: (r.text, r.lines_dropped) for r in line_dedup.drop_boilerplate_lines(frame).collect()}
    assert got == plain_boilerplate(pages)
    assert sum(got[k][1] == 12 for k in range(200)) == 199 and got[305] == ("\n".join(body), 1)
    assert line_dedup.drop_boilerplate_lines(frame.where("false")).count() == 0


@pytest.mark.parametrize("operator", [near_dedup.near_duplicates, substring_dedup.remove_repeated_passages, suffix_dedup.repeated_passages,
                                      bpe.encode_texts, license_scan.scan_licenses,
                                      lambda d: quality.score_quality(d, quality.fit(d))])
def test_empty_tables(spark, operator):
    assert operator(spark.createDataFrame([], "doc_id long, text string")).count() == 0
