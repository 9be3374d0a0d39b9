"""Extract the main text of web pages using a wrapper (page template) inferred per host.

Wrapper inference does not shuffle pages. Each task aligns its input pages into partial wrappers,
which are shuffled and merged in two stages to handle host skew. A second pass applies the wrappers.
"""

import json
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textmill.llm.article_slots import find_article_blocks
from textmill.llm.html_tokens import tokenize_html
from textmill.llm.rows import broadcast_if_small, temp_column_name, text_or_empty
from textmill.llm.wrappers import Node, build_page_expression
from textmill.sources.scratch import checkpoint_rows

MAX_NODES = 1000
PRUNE_INTERVAL_PAGES = 16
MAX_OPEN_HOSTS = 256
MERGE_SALTS = 64
WRAPPER_SCHEMA = "host string, wrapper string"


def extract_main_text(pages: DataFrame, wrappers: DataFrame | None = None) -> DataFrame:
    """Add a ``text`` column containing each page's article blocks, separated by blank lines.

    ``pages`` must have ``url`` and ``html`` columns. Character references are decoded and whitespace
    is collapsed within each block. If ``wrappers`` is omitted, it is inferred from ``pages``. A page
    that does not match its host's wrapper is aligned with it first, and a page with no host or
    wrapper is used as its own wrapper. The text is empty if ``html`` is null or has no article.
    """
    if wrappers is None:
        wrappers = checkpoint_rows(infer_wrappers(pages))
    host_col = temp_column_name()
    wrapper_col = temp_column_name()
    wrapper_lookup = wrappers.select("host", "wrapper").toDF(host_col, wrapper_col)
    wrapper_lookup = broadcast_if_small(
        wrapper_lookup, F.octet_length(host_col) + F.octet_length(wrapper_col) + 32
    )
    joined = pages.join(wrapper_lookup, extract_host("url") == F.col(host_col), "left")
    texts = F.arrow_udf(_extract_article_texts, "string").asNondeterministic()(
        _valid_utf8_html(), wrapper_col
    )
    return joined.withColumn("text", texts).drop(host_col, wrapper_col)


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """Return one row per ``host`` with a size-bounded JSON ``wrapper`` inferred from all its pages."""
    host_pages = pages.select(
        extract_host("url").alias("host"), _valid_utf8_html().alias("html")
    ).dropna()
    wrappers = host_pages.mapInArrow(_align_pages, WRAPPER_SCHEMA)
    for partition_keys in (["host", F.spark_partition_id() % MERGE_SALTS], ["host"]):
        repartitioned = wrappers.repartition(*partition_keys).sortWithinPartitions(
            "host", "wrapper"
        )
        wrappers = repartitioned.mapInArrow(_align_wrappers, WRAPPER_SCHEMA)
    return wrappers


def extract_host(url_col: str) -> Column:
    """Return the URL's lowercase host without user info or port, or null if it has no host."""
    host = F.regexp_extract(
        url_col, r"^\s*(?:(?:[A-Za-z][\w+.-]*:)?//)?(?:[^/?#@]*@)?([^/?#:\s]*)", 1
    )
    return F.nullif(F.lower(host), F.lit(""))


def _align_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    wrappers: dict[str, Node] = {}
    for host, html in _rows(batches):
        page, _ = build_page_expression(tokenize_html(html), numbered=False)
        wrapper = wrappers[host] = (
            wrappers.pop(host).absorb(page) if host in wrappers else page
        )
        if wrapper.seen % PRUNE_INTERVAL_PAGES == 1:
            wrapper.prune(MAX_NODES)
        if len(wrappers) > MAX_OPEN_HOSTS:
            lru_hosts = list(wrappers)[: MAX_OPEN_HOSTS // 2]
            yield _wrappers_to_batch({host: wrappers.pop(host) for host in lru_hosts})
    yield _wrappers_to_batch(wrappers)


def _align_wrappers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    merged: dict[str, Node] = {}
    for host, rows in groupby(_rows(batches), key=lambda row: row[0]):
        partial_wrappers = (
            Node.from_fields(json.loads(wrapper_json)) for _, wrapper_json in rows
        )
        merged[host] = next(partial_wrappers)
        for partial_wrapper in partial_wrappers:
            merged[host].absorb(partial_wrapper).prune(MAX_NODES)
        if len(merged) == MAX_OPEN_HOSTS:
            yield _wrappers_to_batch(merged)
            merged = {}
    yield _wrappers_to_batch(merged)


def _extract_article_texts(pages: pa.Array, wrappers: pa.Array) -> pa.Array:
    parse_wrapper = lru_cache(MAX_OPEN_HOSTS)(json.loads)

    def extract_text(html: str, wrapper_json: str | None) -> str:
        page, texts = build_page_expression(tokenize_html(html), numbered=True)
        aligned = (
            Node.from_fields(parse_wrapper(wrapper_json)).absorb(page)
            if wrapper_json
            else page
        )
        return "\n\n".join(
            texts[block_index] for block_index in find_article_blocks(aligned)
        )

    texts = (
        extract_text(html.as_py(), wrapper.as_py())
        for html, wrapper in zip(pages, wrappers)
    )
    return pa.array(map(str.encode, texts), pa.string())


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, str]]:
    return (
        (host.as_py(), value.as_py())
        for batch in batches
        for host, value in zip(*batch.columns)
    )


def _wrappers_to_batch(wrappers: dict[str, Node]) -> pa.RecordBatch:
    columns = [
        list(wrappers),
        [node.prune(MAX_NODES).dumps() for node in wrappers.values()],
    ]
    return pa.record_batch(
        [pa.array(c, pa.string()) for c in columns], ["host", "wrapper"]
    )


def _valid_utf8_html() -> Column:
    return F.make_valid_utf8(text_or_empty("html"))
