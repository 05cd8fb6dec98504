"""Extract the main text of web pages by removing each site's template.

Every block subtree is hashed, the hashes are counted per host, and subtrees that recur across
many of a host's pages are removed from them. Side boxes are also counted by structure and
position, which detects ads whose text differs on every page. Remaining boilerplate, such as
comment sections or the template of a host with few pages, is detected from its markup.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from itertools import accumulate

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    explode,
    lit,
    lower,
    posexplode,
    regexp_extract,
)

from shelfcast.llm.batches import (
    add_kernel_columns,
    join_lookup_table,
    column,
    list_bounds,
    map_chunks,
    split_at_bounds,
    unique_column_name,
)
from shelfcast.llm.main_text import extract_page_text
from shelfcast.llm.markup import SubtreeKind, Page
from shelfcast.operators.rows import repartition_for_parallelism
from shelfcast.sources.workspace import materialize

# (Minimum page count, minimum fraction of the host's pages) for a subtree to count as template.
# Menus and ads come in many variants, whereas a line shared by many articles is still content.
RECURRENCE_THRESHOLDS = {
    SubtreeKind.BOX: (3, 0.01),
    SubtreeKind.TEXT: (3, 0.5),
    SubtreeKind.ARTICLE: (5, 0.9),
    SubtreeKind.SHAPE: (3, 0.5),
}

# Pages are treated as the same article if the longest blocks that cover this fraction of their
# text are identical, ignoring numbers.
SAME_ARTICLE_THRESHOLD = 0.8
NUMBER_RE = re.compile(r"[0-9](?<!\w.)\w*")


def extract_main_text(
    pages: DataFrame,
    templates: DataFrame | None = None,
    *,
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Add each page's main ``text``, ``n_chars`` and ``n_template_subtrees`` (subtrees removed).

    ``templates`` is the output of ``learn_templates`` and is learned from ``pages`` by default.
    Character references are decoded, whitespace within a block is collapsed to one space, and
    blocks are joined with newlines. Null or empty HTML yields empty text. A page whose URL is null
    or has no host has no template, so only its markup is used. Duplicate rows yield duplicate
    results, and empty input yields empty output. Pages of any size or depth are parsed in full.
    Existing columns with the three output names are overwritten.
    """
    pages = repartition_for_parallelism(pages)
    if templates is None:
        templates = learn_templates(pages, url_col=url_col, html_col=html_col)
    template_col = unique_column_name(pages, "template")
    templates_by_host = templates.groupBy(col("host").alias("key")).agg(
        collect_set("subtree").alias(template_col)
    )

    def strip_template(html_docs: pa.Array, hashes: pa.ListArray) -> list:
        texts, n_removed = [], []
        hashes_by_page = split_at_bounds(
            hashes.flatten().to_numpy(), list_bounds(hashes)
        )
        for html, template_hashes in zip(html_docs.to_pylist(), hashes_by_page):
            extracted = extract_page_text(Page(html), set(template_hashes.tolist()))
            texts.append("\n".join(extracted.lines))
            n_removed.append(extracted.n_template_subtrees)
        return [texts, list(map(len, texts)), n_removed]

    return add_kernel_columns(
        join_lookup_table(pages, _extract_host(column(url_col)), templates_by_host),
        [column(html_col), col(template_col)],
        strip_template,
        "text string, n_chars long, n_template_subtrees int",
    ).drop(template_col)


def learn_templates(
    pages: DataFrame,
    *,
    recurrence: Mapping[SubtreeKind, tuple[int, float]] = RECURRENCE_THRESHOLDS,
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Return each host's template subtrees as (host, subtree, n_pages, n_host_pages).

    Exact and near duplicates of an article count as one page, so the article is not mistaken for
    a template. The minimum fractions in ``recurrence`` limit a host's template size to a multiple
    of its mean page size, regardless of its page count.
    """

    def hash_subtrees(hosts: pa.Array, html_docs: pa.Array) -> list:
        article_hashes, subtree_hashes = [], []
        for html in html_docs.to_pylist():
            page, hashes_by_kind = Page(html), [set() for _ in SubtreeKind]
            for element in page.elements:
                hashes_by_kind[element.kind].add(element.digest)
            extracted = extract_page_text(page)
            hashes_by_kind[SubtreeKind.SHAPE] = {
                box.shape for box in extracted.side_boxes
            }
            article_hashes.append(_article_digest(extracted.lines))
            subtree_hashes.append(
                [sorted(digests - {None}) for digests in hashes_by_kind]
            )
        return [hosts, article_hashes, subtree_hashes]

    host_pages = pages.select(
        _extract_host(column(url_col)).alias("host"), column(html_col).alias("html")
    )
    schema = "host string, article long, subtrees array<array<long>>"
    distinct_articles = materialize(
        map_chunks(
            host_pages.filter("host != '' AND html != ''"), hash_subtrees, schema
        )
        .groupBy("host", "article")
        .agg(F.min("subtrees").alias("subtrees"))
    )
    host_counts = distinct_articles.groupBy(col("host").alias("key")).agg(
        count("*").alias("n_host_pages")
    )
    thresholds = zip(*(recurrence[kind] for kind in SubtreeKind))
    min_pages, min_fraction = (
        lit(list(by_kind))[col("kind")] for by_kind in thresholds
    )
    subtree_counts = (
        distinct_articles.select("host", posexplode("subtrees").alias("kind", "hashes"))
        .select("host", "kind", explode("hashes").alias("subtree"))
        .groupBy("host", "kind", "subtree")
        .agg(count("*").alias("n_pages"))
        .filter(col("n_pages") >= min_pages)
    )
    return (
        join_lookup_table(subtree_counts, col("host"), host_counts, "inner")
        .filter(col("n_pages") / col("n_host_pages") >= min_fraction)
        .drop("kind")
    )


def _extract_host(url: Column) -> Column:
    """Return the lowercase host without user info or port, or an empty string if there is none."""
    pattern = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?(\[[^\]/]*\]|[^/?#:]*)"
    return lower(regexp_extract(url, pattern, 1))


def _article_digest(lines: Sequence[str]) -> int:
    """Hash a page's text, ignoring dates, counters and other short lines."""
    blocks = sorted(
        (NUMBER_RE.sub("", line) for line in lines),
        key=lambda block: (-len(block), block),
    )
    *starts, total = accumulate(map(len, blocks), initial=0)
    longest_blocks = [
        block
        for block, start in zip(blocks, starts)
        if start < SAME_ARTICLE_THRESHOLD * total
    ]
    return xxhash.xxh3_64_intdigest("\n".join(longest_blocks).encode()) >> 1
