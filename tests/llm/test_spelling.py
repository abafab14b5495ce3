"""Spelling variants against comparing all pairs of words, on made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter

from contrail.llm.spelling import spelling_variants


def one_edit(a: str, b: str) -> bool:
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    k = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[k + 1:] == b[k + 1:] or a[k:] == b[k + 1:] or a[k + 1:] == b[k:]


def plain_variants(texts: list[str | None]) -> dict[str, tuple]:
    lower = lambda run: re.sub("[A-Z]", lambda m: m[0].lower(), run)
    counts = Counter(lower(r) for t in texts for r in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    counts = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    near = {w: [x for x in counts if one_edit(w, x)] for w in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda x: (-counts[x], x), default=None)
        form[word] = best if best and counts[best] >= 2 * counts[word] else None
    out = {}
    for word in counts:
        root = word
        while form[root]:
            root = form[root]
        out[word] = (form[word], root, counts[word], len(near[word]), counts.get(form[word]))
    return out


def test_variants_match_all_pairs(spark):
    draw = random.Random(4)
    alphabet = "abÉßéÿ"
    words = ["".join(draw.choices(alphabet, k=draw.randint(4, 9))) for _ in range(120)] + ["aaaaaa", "aaaaa", "aaaaaaa", "ababab", "bababa"]
    for w in words[:80]:
        k = draw.randrange(len(w))
        words += [w[:k] + w[k + 1:], w[:k] + draw.choice(alphabet) + w[k:], w[:k] + draw.choice(alphabet) + w[k + 1:]]
    texts = [" ".join(draw.choices(words, weights=[1 + k % 17 for k in range(len(words))], k=60)) for _ in range(150)]
    # Chains of forms, a very long word, letters outside the range, and texts without words.
    texts += ["Chains " * 3 + "chainsx " * 6 + "chainsxy " * 12 + "chainsxyz " * 24 + "chainsxyzz " * 50, ("q" * 50_000 + " ") * 3 + ("q" * 49_999 + "z, ") * 7,
              "Ā-words-Ω Größen×größen 12größen", None, "", "12 !", "Straße\nSTRAßE-straße"]
    frame = spark.createDataFrame([(t, "x", 1) for t in texts], "text string, word string, n int").repartition(5)
    got = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling_variants(frame).collect()}
    want = plain_variants(texts)
    assert got == want
    assert want["chains"][1] == "chainsxyzz" and sum(r[3] > 0 for r in want.values()) > 100


def test_no_texts(spark):
    assert spelling_variants(spark.createDataFrame([], "text string")).count() == 0
