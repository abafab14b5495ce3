"""Licence notices in texts, found by word-bigram similarity to templates.

A text is cut at line ends and sentence ends. Every piece, and every short run of neighbouring pieces, is normalised
and turned into its set of word bigrams; so a notice is found on a line of its own, between other sentences, and
wrapped over several lines. Two sets of sizes ``a`` and ``b`` can only reach a Dice coefficient ``d`` when
neither is larger than ``(2 - d) / d`` times the other, so templates are listed under each size
they can match and an equality join on the size finds the candidates. Only DataFrame
functions are used.
"""

from __future__ import annotations

import math
import re
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.llm.license_templates import TEMPLATES

MIN_DICE = 0.8
# Most lines or sentences that a notice is spread over.
RUN_PIECES = 10
# Short words of many texts, which tell little about a notice.
_COMMON = "a all an and any at be by for from has in is it no not of on or that the this to under use was with you your".split()
# Line ends, and blanks after a full stop before a capital.
_PIECE_END = r"\r\n?|\n|(?<=[.!?])\s+(?=\p{Lu})"


def normal_words(text: Column) -> Column:
    """The words of a text, lower-cased and without punctuation."""
    return F.filter(F.split(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " "), " "), lambda w: w != "")


def word_bigrams(words: Column) -> Column:
    """Distinct pairs of neighbouring words."""
    pairs = F.greatest(F.size(words) - 1, F.lit(0))
    return F.array_distinct(F.zip_with(F.slice(words, 1, pairs), F.slice(words, 2, pairs), lambda a, b: F.concat_ws(" ", a, b)))


def anchor_words(templates: list[tuple[str, str]], min_dice: float = MIN_DICE) -> list[str]:
    """A few words, one of which is in every passage that is similar enough to a template.

    Such a passage has at least a certain number of a template's bigrams. It can't avoid the anchors when fewer bigrams than
    that are without one. Long words are taken first and common ones last, so that few other texts hold an anchor.
    """
    anchors: set[str] = set()
    for _, template in templates:
        words = re.findall(r"[^\W_]+", template.lower())
        pairs = set(zip(words, words[1:]))
        shared = math.ceil(min_dice * (len(pairs) + math.ceil(len(pairs) * min_dice / (2 - min_dice) - 1e-9)) / 2 - 1e-9)
        for word in sorted(set(words), key=lambda w: (w in _COMMON, -len(w), w)):
            if sum(not anchors & set(pair) for pair in pairs) < shared:
                break
            anchors.add(word)
    return sorted(anchors)


def scan_licenses(docs: DataFrame, templates: list[tuple[str, str]] | None = None, id_col: str = "doc_id",
                  text_col: str = "text", min_dice: float = MIN_DICE) -> DataFrame:
    """``id_col, block, license, dice, notice``: every passage that resembles a licence notice.

    A passage is one line or sentence, or up to ``RUN_PIECES`` neighbouring ones; ``block`` is the number of its first one. Of
    passages that overlap, the one most like its template counts, then the shorter and the earlier one; equally similar templates
    go by name. Texts that are null, empty or hold
    no notice give no row. Rows with equal ids are scanned one by one. Other columns are ignored.
    """
    spark, templates = docs.sparkSession, templates or TEMPLATES
    known = spark.createDataFrame(templates, "license string, template string").withColumn(
        "wanted", word_bigrams(normal_words(F.col("template")))).where(F.size("wanted") > 0)
    widest = (2 - min_dice) / min_dice
    n = F.size("wanted")
    known = known.select("license", "wanted", F.explode(F.sequence(
        F.ceil(n / F.lit(widest) - 1e-9).cast("int"), F.floor(n * F.lit(widest) + 1e-9).cast("int"))).alias("n"))
    # Repeated bigrams count once, so a passage may have a few more words than bigrams.
    most_words = math.ceil(2 * widest * max(len(re.findall(r"[^\W_]+", t)) for _, t in templates))
    anchors = anchor_words(templates, min_dice)

    # The row number keeps the lower-cased text from being worked out again for every anchor.
    likely = docs.select(F.col(id_col).alias("id"), F.monotonically_increasing_id().alias("row"), F.col(text_col).alias("text"),
                         F.lower(text_col).alias("low")).where(reduce(Column.__or__, [F.col("low").contains(a) for a in anchors]))
    pieces = likely.select("id", "row", F.posexplode(F.split("text", _PIECE_END)).alias("block", "piece")).withColumn(
        "words", normal_words(F.col("piece"))).where(F.size("words") > 0)
    # Pieces longer than any notice stay as gaps, so that no run reaches over them.
    fits = F.size("words") <= most_words
    in_text = Window.partitionBy("id", "row").orderBy("block")
    runs = pieces.select("id", "row", "block", F.row_number().over(in_text).alias("no"), F.collect_list(
        F.struct(F.when(fits, F.col("piece")).alias("piece"), F.when(fits, F.col("words")).alias("words"),
                 F.arrays_overlap("words", F.array(*map(F.lit, anchors))).alias("anchored"))).over(
        in_text.rowsBetween(0, RUN_PIECES - 1)).alias("ahead"))
    # A run reaches at least as far as its first anchor.
    least = F.array_position("ahead.anchored", F.lit(True)).cast("int")
    runs = runs.where(least > 0).withColumn("last", F.explode(F.sequence(least, F.size("ahead")))).withColumn(
        "run", F.slice("ahead", 1, F.col("last")))
    runs = runs.select("id", "row", "block", "no", (F.col("no") + F.col("last") - 1).alias("last"), F.flatten("run.words").alias("words"),
                       F.array_join("run.piece", "\n").alias("notice")).where(F.size("words") <= most_words)
    both = runs.withColumn("found", word_bigrams(F.col("words"))).withColumn("n", F.size("found")).join(F.broadcast(known), "n")
    dice = 2 * F.size(F.array_intersect("found", "wanted")) / (F.size("found") + F.size("wanted"))
    hits = both.withColumn("dice", dice).where(F.col("dice") >= min_dice)
    place = ["id", "row", "block", "no", "last"]
    best = hits.groupBy(*place).agg(F.min(F.struct((-F.col("dice")).alias("miss"), "license", "notice")).alias("best"))
    rank = F.struct(F.col("best.miss").alias("miss"), (F.col("last") - F.col("no")).alias("more"), F.col("no").alias("no"))
    around = F.collect_list(F.struct("no", "last", rank.alias("rank"))).over(
        Window.partitionBy("id", "row").orderBy("no").rangeBetween(1 - RUN_PIECES, RUN_PIECES - 1))
    beaten = F.exists("around", lambda o: (o["no"] <= F.col("last")) & (o["last"] >= F.col("no")) & (o["rank"] < F.col("rank")))
    return best.withColumns({"rank": rank, "around": around}).where(~beaten).select(
        F.col("id").alias(id_col), "block", "best.license", (-F.col("best.miss")).alias("dice"), "best.notice")
