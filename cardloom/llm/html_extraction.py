"""Extract the main text of web pages, removing site templates.

Each block's subtree is hashed, the hashes are counted per host, and the recurring ones are joined back to their pages.
Only counts are aggregated by host, so the job tolerates any skew in the number of pages per host.
"""

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardloom.llm.documents import (
    DOC_KEY,
    doc_number,
    restore_doc_columns,
    sanitize_text,
    join_doc_results,
)
from cardloom.llm.html_article import extract_article_text, extract_page_text
from cardloom.llm.html_tree import Page
from cardloom.llm.scratch import ScratchSpace
from cardloom.operators.joins import skew_safe_join
from cardloom.workspace import prepare_workers, staged


def extract_main_text(
    pages: DataFrame, min_pages: int = 4, template_share: float = 0.7
) -> DataFrame:
    """Add a ``text`` column containing the article's blocks in document order, one per line.

    ``pages`` needs ``page_id``, ``url`` and ``html``. Character references are decoded, and whitespace within a block
    is collapsed to single spaces. A subtree is recurring if it appears on at least ``min_pages`` pages of a host, and
    is part of the template if those also make up at least ``template_share`` of the host's pages. Pages that differ
    only in boilerplate are counted once, so that duplicated articles are not mistaken for the template. See
    ``html_article`` for the removal rules.

    Null or empty HTML produces an empty string, and malformed markup is parsed on a best-effort basis. Pages without a
    host have no template. All rows are preserved, including those with null or duplicate ids. An existing ``text``
    column is overwritten. Long pages are not truncated, and an empty input produces no rows.
    """
    prepare_workers(pages.sparkSession)
    join_key = [doc_number("page_id"), F.xxhash64("url", "html").alias("text_hash")]
    fingerprint_col = F.arrow_udf(
        _fingerprint_pages, "article long, subtrees array<long>"
    )(sanitize_text("html"))
    pages_with_host = pages.select(
        *join_key, _extract_host(F.col("url")).alias("host"), "html"
    ).filter(F.col("host") != "")
    with ScratchSpace(pages.sparkSession) as scratch:
        fingerprints = scratch.table(
            pages_with_host.select(
                *DOC_KEY,
                F.xxhash64("host").alias("host"),
                fingerprint_col.alias("outline")
            )
        )
        recurring_subtrees = staged(
            _find_recurring_subtrees(
                fingerprints.select(*DOC_KEY, "host", "outline.*"),
                min_pages,
                template_share,
            )
        )

    joined = join_doc_results(pages, recurring_subtrees, join_key)
    text = F.arrow_udf(_extract_article_texts, "string")(
        sanitize_text("row.html"), "template", "recurring"
    )
    return restore_doc_columns(joined, text=text)


def _extract_host(url: Column) -> Column:
    return F.lower(
        F.regexp_extract(
            url,
            r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?([^/?#:\s]*)",
            1,
        )
    )


def _find_recurring_subtrees(
    fingerprints: DataFrame, min_pages: int, template_share: float
) -> DataFrame:
    """Return each page's ``recurring`` and ``template`` subtree hashes, omitting pages that have none."""
    subtrees = fingerprints.select(
        *DOC_KEY, "host", "article", F.explode("subtrees").alias("subtree")
    )
    host_counts = fingerprints.groupBy("host").agg(
        F.count_distinct("article").alias("host_pages")
    )
    subtree_counts = subtrees.groupBy("host", "subtree").agg(
        F.count_distinct("article").alias("pages")
    )
    recurring = skew_safe_join(
        subtree_counts.filter(F.col("pages") >= min_pages), host_counts, ["host"]
    )
    in_template = F.col("pages") >= template_share * F.col("host_pages")
    return (
        skew_safe_join(
            subtrees.drop("article"), recurring, ["host", "subtree"], "inner"
        )
        .groupBy(*DOC_KEY)
        .agg(
            F.collect_set(F.when(in_template, F.col("subtree"))).alias("template"),
            F.collect_set("subtree").alias("recurring"),
        )
    )


def _fingerprint_pages(markups: pa.Array) -> pa.Array:
    article_hashes, subtree_hashes = [], []
    for page in map(Page, markups.to_pylist()):
        article_hashes.append(
            xxhash.xxh3_64_intdigest(extract_page_text(page).encode()) >> 1
        )
        subtree_hashes.append(
            list(
                {
                    element.digest
                    for element in page.elements[:-1]
                    if element.is_block and element.chars
                }
            )
        )
    columns = [
        pa.array(article_hashes, pa.int64()),
        pa.array(subtree_hashes, pa.list_(pa.int64())),
    ]
    return pa.StructArray.from_arrays(columns, ["article", "subtrees"])


def _extract_article_texts(
    markups: pa.Array, templates: pa.Array, recurring: pa.Array
) -> pa.Array:
    rows = zip(markups.to_pylist(), templates.to_pylist(), recurring.to_pylist())
    texts = [
        extract_article_text(
            Page(markup), set(template_hashes or ()), set(recurring_hashes or ())
        )
        for markup, template_hashes, recurring_hashes in rows
    ]
    return pa.array(texts, pa.string())
