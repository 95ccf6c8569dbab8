"""Extract web page main text by removing site templates (Bar-Yossef and Rajagopalan, 2002).

The first pass hashes every element subtree and counts the pages that contain it, per host. The
second pass removes the recurring subtrees. This misses boilerplate that varies between pages, such
as adverts and reader comments, and finds no template for hosts with few pages, so the remaining
boilerplate is identified from each page's markup.
"""

from collections.abc import Collection, Iterable, Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    count_distinct,
    explode,
    lit,
    lower,
    nullif,
    regexp_extract,
    when,
    xxhash64,
)

from edgetally.functions.text import empty_if_null
from edgetally.llm.corpus import deduplicate_by_id, chunk_batches
from edgetally.llm.html_tree import Element, Page
from edgetally.llm.scratch import Scratch, materialize
from edgetally.operators.joins import inner_lookup, left_lookup

_HOST = r"\A(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?(\[[^\]/?#]*\]|[^/?#:]*)"

# Articles often quote or copy each other, so a subtree inside an article only counts as template
# if it appears on at least this number and share of the host's pages.
_SITEWIDE_MIN_PAGES = 10
_SITEWIDE_MIN_SHARE = 0.8

_MAIN_TEXT_SCHEMA = (
    "page_id long, url string, text string, n_chars long, template_blocks long"
)


def extract_main_text(
    pages: DataFrame, min_pages: int = 3, min_share: float = 0.05
) -> DataFrame:
    """Return ``page_id``, ``url``, main ``text``, ``n_chars`` and ``template_blocks`` removed.

    A subtree belongs to the template if it appears on at least ``min_pages`` and ``min_share`` of
    the host's distinct pages. The text is the remaining blocks in page order, joined by single
    spaces. It is empty, never null, for pages with null HTML or no content. Pages whose URL is null
    or has no host have no template. Rows with a null id are dropped and the rest are deduplicated
    by id.
    """
    df = pages.select(col("page_id").cast("long"), "url", "html")
    df = deduplicate_by_id(df, "page_id", "html").withColumn(
        "html", empty_if_null("html")
    )
    templates = _find_template_subtrees(df, min_pages, min_share)
    return left_lookup(df, templates, "page_id").mapInArrow(
        _extract_batches, _MAIN_TEXT_SCHEMA
    )


def extract_page_text(
    page: Page, recurring_hashes: Collection[int], sitewide_hashes: Collection[int]
) -> tuple[str, int]:
    """Return a page's main text and template block count, given its template subtree hashes."""
    size = len(page.blocks)
    is_boilerplate = _boilerplate_mask(page)
    is_recurring = _coverage_mask(
        size, (e for e in page.elements if e.hash in recurring_hashes)
    )
    is_sitewide = _coverage_mask(
        size, (e for e in page.elements if e.hash in sitewide_hashes)
    )
    page_specific = [
        i for i in range(size) if not (is_recurring[i] or is_boilerplate[i])
    ]
    is_content = _coverage_mask(
        size,
        _find_content_elements(page, is_boilerplate)
        or _find_common_ancestor(page, page_specific),
    )

    is_template = [
        is_sitewide[i] if is_content[i] else is_recurring[i] for i in range(size)
    ]
    candidates = [i for i in range(size) if is_content[i]] or page_specific
    main_indices = (i for i in candidates if not (is_template[i] or is_boilerplate[i]))
    return " ".join(page.blocks[i] for i in main_indices), sum(is_template)


def _extract_host(url_column: str) -> Column:
    return nullif(lower(regexp_extract(url_column, _HOST, 1)), lit(""))


def _find_template_subtrees(
    pages: DataFrame, min_pages: int, min_share: float
) -> DataFrame:
    """Return each page's ``recurring`` and sitewide (``everywhere``) subtree hashes."""
    with_host = pages.select(
        "page_id", _extract_host("url").alias("host"), "html"
    ).dropna(subset="host")
    hashed_schema = "page_id long, host string, page long, subtrees array<long>"
    with Scratch(pages.sparkSession) as stage:
        hashed = stage(with_host.mapInArrow(_hash_subtrees, hashed_schema))
        hosts = stage(
            hashed.groupBy("host").agg(count_distinct("page").alias("host_pages"))
        )
        subtrees = hashed.withColumn("subtree", explode("subtrees")).withColumn(
            "key", xxhash64("host", "subtree")
        )
        counts = subtrees.groupBy("key", "host").agg(
            count_distinct("page").alias("pages")
        )
        page_count = col("pages")
        page_share = col("pages") / col("host_pages")
        is_sitewide = (page_count >= _SITEWIDE_MIN_PAGES) & (
            page_share >= _SITEWIDE_MIN_SHARE
        )
        template = stage(
            inner_lookup(stage(counts.filter(page_count >= min_pages)), hosts, "host")
            .filter(page_share >= min_share)
            .select("key", is_sitewide.alias("everywhere"))
        )
        return materialize(
            inner_lookup(subtrees.select("page_id", "key", "subtree"), template, "key")
            .groupBy("page_id")
            .agg(
                collect_list("subtree").alias("recurring"),
                collect_list(when(col("everywhere"), col("subtree"))).alias(
                    "everywhere"
                ),
            )
        )


def _hash_subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in chunk_batches(batches, "html"):
        page_hashes = [
            [e.hash for e in Page(html).elements] for html in chunk["html"].to_pylist()
        ]
        yield pa.record_batch(
            {
                "page_id": chunk["page_id"],
                "host": chunk["host"],
                "page": pa.array(
                    [hashes[-1] if hashes else None for hashes in page_hashes],
                    pa.int64(),
                ),
                "subtrees": pa.array(
                    [list(set(hashes)) for hashes in page_hashes], pa.list_(pa.int64())
                ),
            }
        )


def _extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in chunk_batches(batches, "html"):
        columns = (
            chunk[name].to_pylist() for name in ("html", "recurring", "everywhere")
        )
        extracted = [
            extract_page_text(Page(html), set(recurring or ()), set(sitewide or ()))
            for html, recurring, sitewide in zip(*columns)
        ]
        yield pa.record_batch(
            {
                "page_id": chunk["page_id"],
                "url": chunk["url"],
                "text": [text for text, _ in extracted],
                "n_chars": [len(text) for text, _ in extracted],
                "template_blocks": [num_removed for _, num_removed in extracted],
            }
        )


def _coverage_mask(size: int, elements: Iterable[Element]) -> list[bool]:
    """Return a mask of the blocks covered by any of the elements."""
    deltas = [0] * (size + 1)
    for element in elements:
        deltas[element.first] += 1
        deltas[element.end] -= 1
    return [depth > 0 for depth in accumulate(deltas[:-1])]


def _boilerplate_mask(page: Page) -> list[bool]:
    """Return a mask of the blocks that are hidden or marked up as boilerplate.

    Some sites wrap their content in a form or in an element named after the adjacent sidebar.
    Boilerplate markup is therefore ignored on a ``main`` element and its ancestors, and on the
    outermost elements if no content would otherwise remain.
    """
    size = len(page.blocks)
    main = next((e for e in page.elements if e.tag == "main"), None)
    flagged = [
        e for e in page.elements if e.hidden or e.furniture and not _contains(e, main)
    ]
    if all(mask := _coverage_mask(size, flagged)):
        article = next((e for e in page.elements if e.tag in ("article", "h1")), None)
        return _coverage_mask(
            size, (e for e in flagged if e.hidden or not _contains(e, article))
        )
    return mask


def _contains(outer: Element, inner: Element | None) -> bool:
    return inner is not None and outer.first <= inner.first and inner.end <= outer.end


def _find_content_elements(page: Page, is_boilerplate: list[bool]) -> list[Element]:
    """Return ``article`` elements, falling back to ``main``, skipping boilerplate-only ones."""
    content_before = list(accumulate((not flag for flag in is_boilerplate), initial=0))
    nonempty = [
        e for e in page.elements if content_before[e.end] > content_before[e.first]
    ]
    return [e for e in nonempty if e.tag == "article"] or [
        e for e in nonempty if e.tag == "main"
    ]


def _find_common_ancestor(page: Page, block_indices: list[int]) -> list[Element]:
    """Return the lowest common ancestor of the blocks, unless it spans the whole page."""
    for element in page.elements if block_indices else ():
        if element.first <= block_indices[0] and block_indices[-1] < element.end:
            return [element] if element.end - element.first < len(page.blocks) else []
    return []
