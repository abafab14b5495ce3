"""Boilerplate lines by their frequency within a site.

For each site, the distinct texts that contain a line are divided by all distinct texts of the
site; lines above a ratio are dropped from that site's pages. Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_RATIO = 0.1
MIN_PAGES = 5
# Tasks that share the pages of one site.
SITE_TASKS = 64


def html_lines(html: Column) -> Column:
    """The visible text of a web page, one line per block element."""
    hidden = F.regexp_replace(html, r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->", "")
    return F.regexp_replace(F.regexp_replace(hidden, r"(?i)</?(?:a|b|i|em|strong|span|u|small|code)\b[^<>]*>", ""), r"<[^<>]*>", "\n")


def drop_boilerplate_lines(pages: DataFrame, text_col: str = "text", site_col: str = "source", id_col: str = "doc_id",
                           max_ratio: float = MAX_RATIO, min_pages: int = MIN_PAGES) -> DataFrame:
    """``pages`` with boilerplate lines removed from ``text_col``, plus ``lines_dropped``.

    A line is boilerplate on a site when at least ``min_pages`` texts and more than ``max_ratio``
    of all the site's texts contain it; surrounding blanks do not count. Copies of a page count as
    one text, so they do not make its lines boilerplate. The page of least ``id_col`` that has a boilerplate line keeps
    it, so no text is lost from a site as a whole. Every page stays. Blank lines stay as they are. Null texts stay
    null; pages without a site form one site of their own. A ``lines_dropped`` column that is already
    there is replaced.

    A site can have at most (lines per page) / ``max_ratio`` boilerplate lines, so its list is short
    whatever its size, and the counts are partially aggregated before they are shuffled. The pages of a site are
    dealt over ``SITE_TASKS`` tasks, each with a copy of the list.
    """
    site = F.xxhash64(F.coalesce(F.col(site_col), F.lit("")), F.col(site_col).isNull())
    lines = F.split(F.col(text_col), "\n")
    print_of = lambda line: F.xxhash64(F.trim(line))
    texts = pages.select(site.alias("site"), F.transform(F.filter(lines, lambda x: F.trim(x) != ""), print_of).alias("lines"),
                         F.col(id_col).alias("id")).groupBy("site", "lines").agg(F.min("id").alias("id"))
    present = texts.select("site", "id", F.explode(F.array_distinct("lines")).alias("line"))
    total = texts.groupBy("site").agg(F.count(F.lit(1)).alias("texts"))
    often = present.groupBy("site", "line").agg(F.count(F.lit(1)).alias("n"), F.min("id").alias("first")).where(F.col("n") >= min_pages).join(
        total, "site").where(F.col("n") > max_ratio * F.col("texts"))
    listed = often.groupBy("site").agg(F.collect_list(F.struct("line", "first")).alias("boilerplate")).select(
        F.col("site").alias("of_site"), "boilerplate", F.explode(F.sequence(F.lit(0), F.lit(SITE_TASKS - 1))).alias("of_share"))
    columns = [c for c in pages.columns if c != "lines_dropped"]
    # Without the text: its lines are enough, and a computed text would be worked out twice.
    row = F.struct(*[F.col(f"`{c}`") for c in columns if c != text_col], F.lit(0)).alias("row")
    share = F.pmod(F.xxhash64(id_col), F.lit(SITE_TASKS)).cast("int").alias("share")
    joined = pages.select(row, site.alias("site"), share, lines.alias("lines"), F.col(id_col).alias("id")).join(
        listed, (F.col("site") == F.col("of_site")) & (F.col("share") == F.col("of_share")), "left")
    gone = F.transform(F.filter("boilerplate", lambda b: ~b["first"].eqNullSafe(F.col("id"))), lambda b: b["line"])
    out = joined.select("row", "lines", gone.alias("gone")).select(
        "row", "lines", F.when(F.col("gone").isNotNull(), F.filter("lines", lambda x: ~F.array_contains("gone", print_of(x)))).otherwise(
            F.col("lines")).alias("kept"))
    return out.select(
        *[(F.when(F.col("kept").isNotNull(), F.array_join("kept", "\n")) if c == text_col else F.col("row")[c]).alias(c) for c in columns],
        F.coalesce(F.size("lines") - F.size("kept"), F.lit(0)).alias("lines_dropped"))
