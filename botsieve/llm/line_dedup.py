"""Remove boilerplate lines repeated across a site's pages, such as menus, notices and footers.

Line frequencies are computed per host, so boilerplate on one site may be content on another.
Only built-in Spark functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from botsieve.operators.joins import join_lookup, salted_join
from botsieve.workspace import materialize

_WHITESPACE = " \t\n\x0b\x0c\r"
_HOST = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#]*@)?(\[[^\]/]*\]|[^/?#:\s]*)"

# HTML elements with no visible text, and block elements that start a new line.
_HIDDEN_ELEMENTS = "script|style|noscript|template"
BLOCK_ELEMENTS = (
    "address|article|aside|blockquote|br|dd|div|dl|dt|figcaption|figure|footer|form|h[1-6]|header"
    "|hr|li|main|nav|ol|p|pre|section|table|td|th|title|tr|ul"
)
_INLINE_MARKUP = (
    rf"(?is)<(?:!--.*?(?:-->|\z)|({_HIDDEN_ELEMENTS})\b.*?(?:</\1\s*>|\z)"
    rf"|(?!/?(?:{BLOCK_ELEMENTS})\b)[a-z/!?][^<>]*>)"
)
_ANY_TAG = r"</?[A-Za-z][^<>]*>"


def extract_host(url: Column | str) -> Column:
    """Return the URL's lowercase host without user info or port, or null if it has no host."""
    return F.nullif(F.lower(F.regexp_extract(url, _HOST, 1)), F.lit(""))


def html_to_lines(html: Column | str) -> Column:
    """Convert HTML to text with one line per block element. Entities are not decoded."""
    return F.regexp_replace(F.regexp_replace(html, _INLINE_MARKUP, ""), _ANY_TAG, "\n")


def _split_pages(pages: DataFrame) -> DataFrame:
    """Return ``host``, trimmed non-blank ``lines`` and a ``row`` struct without ``text``."""
    lines = F.split(F.coalesce(F.col("text").cast("string"), F.lit("")), "\n")
    trimmed = F.transform(lines, lambda line: F.btrim(line, F.lit(_WHITESPACE)))
    return pages.select(
        F.struct("*").dropFields("text").alias("row"),
        extract_host("url").alias("host"),
        F.array_remove(trimmed, "").alias("lines"),
    )


def _find_boilerplate(pages: DataFrame, max_share: float, min_pages: int) -> DataFrame:
    """Return the hashes of each host's ``boilerplate`` lines.

    The array size is bounded by the host's mean lines per page divided by ``max_share``,
    regardless of page count. Counts are partially aggregated in each task before the shuffle.
    """
    pages_with_host = pages.filter("host IS NOT NULL")
    host_counts = pages_with_host.groupBy("host").agg(F.count("*").alias("host_pages"))
    line_hashes = F.array_distinct(F.transform("lines", lambda line: F.xxhash64(line)))
    frequent_lines = (
        pages_with_host.select("host", F.explode(line_hashes).alias("line"))
        .groupBy("host", "line")
        .agg(F.count("*").alias("line_pages"))
        .filter(F.col("line_pages") >= min_pages)
    )
    return (
        salted_join(materialize(frequent_lines), host_counts, ["host"], "inner")
        .filter(F.col("line_pages") / F.col("host_pages") > max_share)
        .groupBy("host")
        .agg(F.collect_list("line").alias("boilerplate"))
    )


def drop_site_boilerplate(
    pages: DataFrame, max_share: float = 0.01, min_pages: int = 3
) -> DataFrame:
    """Remove lines from ``text`` that appear on more than ``max_share`` of a host's pages.

    The host is extracted from ``url``. A line must also appear on at least ``min_pages`` pages, so
    that small sites do not lose all their content. Lines at exactly ``max_share`` are kept. Lines
    are trimmed, compared by 64-bit hash and counted once per page. Blank lines are always removed
    and never counted; pages without a host keep all other lines. Null text becomes an empty
    string, there is no length limit, and every row counts as a page, including duplicates.

    Returns every row, with ``host``, ``n_lines`` and ``n_dropped`` added or replaced.
    """
    if not 0 < max_share <= 1:
        raise ValueError("max_share must be in (0, 1]")
    parsed = materialize(_split_pages(pages))
    kept_expr = "filter(lines, l -> array_contains(boilerplate, xxhash64(l)) IS NOT TRUE) AS kept"
    joined = join_lookup(
        parsed, _find_boilerplate(parsed, max_share, min_pages), ["host"], "left"
    )
    row = (
        F.col("row")
        .withField("host", F.col("host"))
        .withField("n_lines", F.size("lines").cast("long"))
        .withField("n_dropped", (F.size("lines") - F.size("kept")).cast("long"))
        .withField("text", F.array_join("kept", "\n"))
    )
    return (
        joined.selectExpr("row", "host", "lines", kept_expr)
        .select(row.alias("row"))
        .select("row.*")
    )
