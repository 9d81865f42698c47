"""Extract article text from web pages using per-host wrapper induction.

A host's pages are hash-partitioned into cohorts of bounded size, and each cohort induces and applies its own wrapper.
Every page therefore contributes, and a large host is spread over as many tasks as it needs. Hosts with several cohorts
take two passes: the first collects host-wide statistics to identify template text and slots with rotating content.
"""

from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    greatest,
    isnotnull,
    lit,
    map_from_entries,
    octet_length,
    pmod,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from tallyroom.functions.names import quoted
from tallyroom.llm.columns import text_or_empty, valid_utf8_text
from tallyroom.llm.page_tree import Page, parse_page
from tallyroom.llm.tasks import ship_library
from tallyroom.llm.urls import extract_host
from tallyroom.llm.wrapper import TEMPLATE_SITE_FRACTION, SlotStats, SiteWrapper
from tallyroom.operators.joins import lookup_join
from tallyroom.sources.scratch import materialize

COHORT_PAGES = 64
COHORT_BYTES = 16 << 20

# Hashing cannot spread identical rows, so a row with more copies is processed once and joined back to its duplicates.
MAX_DUPLICATE_ROWS = 8


def extract_articles(pages: DataFrame, cohort_pages: int = COHORT_PAGES) -> DataFrame:
    """Replace the ``html`` of each page (``page_id``, ``url``) with its article ``text``, one block per line.

    Null or empty pages, and pages without an article, get empty text. Pages without a host are grouped under the empty
    host. A single-page host has no template, so extraction relies on the markup and the size of the page's sections.
    Duplicate rows are kept and get the same text. Other columns pass through, but an existing ``text`` is overwritten.
    Pages may be of any size or depth, and empty input gives empty output.
    """
    ship_library(pages.sparkSession)
    passthrough = struct(*map(quoted, pages.drop("html", "text").columns)).alias("page")
    key = struct(
        "page_id", xxhash64("url", text_or_empty("html")).alias("content_hash")
    ).alias("key")
    keyed_pages = pages.select(
        key,
        passthrough,
        extract_host(col("url")).alias("host"),
        text_or_empty("html").alias("html"),
    )
    page_stats = materialize(
        keyed_pages.groupBy("key", "host", octet_length("html").alias("bytes")).count()
    )
    cohorts_needed = greatest(count("*") / cohort_pages, F.sum("bytes") / COHORT_BYTES)
    large_hosts = materialize(
        page_stats.groupBy("host")
        .agg(ceil(cohorts_needed).alias("cohorts"))
        .filter(col("cohorts") > 1)
    )

    hot_keys = page_stats.filter(col("count") > MAX_DUPLICATE_ROWS)
    if hot_keys.isEmpty():
        return _extract_by_cohort(keyed_pages, large_hosts).select("page.*", "text")
    duplicates, other_pages = (
        lookup_join(keyed_pages, hot_keys, "key", how) for how in ("semi", "anti")
    )
    extracted = materialize(
        _extract_by_cohort(
            other_pages.unionByName(duplicates.dropDuplicates(["key"])), large_hosts
        )
    )
    duplicates_with_text = lookup_join(
        duplicates.select("key", "page"), extracted.select("key", "text"), "key"
    )
    return (
        lookup_join(extracted, hot_keys, "key", "anti")
        .unionByName(duplicates_with_text)
        .select("page.*", "text")
    )


def _extract_by_cohort(keyed_pages: DataFrame, large_hosts: DataFrame) -> DataFrame:
    cohort = pmod(xxhash64("key"), coalesce("cohorts", lit(1)))
    pages_with_cohort = lookup_join(
        keyed_pages, large_hosts, "host", "left"
    ).withColumns({"cohort": cohort, "html": valid_utf8_text("html")})
    schema = StructType([keyed_pages.schema["key"], keyed_pages.schema["page"]]).add(
        "text", "string"
    )
    if large_hosts.isEmpty():
        return pages_with_cohort.groupBy("host").applyInArrow(
            lambda pages: _extract_cohort_articles(pages, pa.table({})), schema
        )
    large_host_cohorts = (
        pages_with_cohort.filter(isnotnull("cohorts"))
        .select("host", "cohort", "html")
        .groupBy("host", "cohort")
    )
    occurrences = large_host_cohorts.applyInArrow(
        _list_slot_occurrences,
        "host string, cohort bigint, path bigint, text bigint, article bigint",
    )
    stats_by_cohort = _aggregate_host_slot_stats(materialize(occurrences)).groupBy(
        "host", "cohort"
    )
    return (
        pages_with_cohort.groupBy("host", "cohort")
        .cogroup(stats_by_cohort)
        .applyInArrow(_extract_cohort_articles, schema)
    )


def _aggregate_host_slot_stats(occurrences: DataFrame) -> DataFrame:
    """Compute host-wide statistics (``tally``) for each slot ``path`` in each cohort, counting each article once."""
    article_count = count_distinct("article")
    slot_key = struct("host", "path").alias("slot")
    host_counts = materialize(
        occurrences.groupBy("host").agg(article_count.alias("site_articles"))
    )
    text_counts = lookup_join(
        occurrences.groupBy("host", "path", "text").agg(article_count.alias("count")),
        host_counts,
        "host",
        keys_from=occurrences,
    )
    may_be_template = col("count") >= TEMPLATE_SITE_FRACTION * col("site_articles")
    slot_text_stats = text_counts.groupBy(slot_key, "site_articles").agg(
        count("*").alias("variety"),
        F.sum("count").alias("uses"),
        map_from_entries(
            collect_list(when(may_be_template, struct("text", "count")))
        ).alias("texts"),
    )
    slot_stats = materialize(
        slot_text_stats.join(
            occurrences.groupBy(slot_key).agg(article_count.alias("articles")), "slot"
        )
    )
    cohort_slots = materialize(occurrences.select(slot_key, "cohort").distinct())
    stats_struct = struct("site_articles", "articles", "variety", "uses").alias("tally")
    return lookup_join(cohort_slots, slot_stats, "slot").select(
        "slot.*", "cohort", stats_struct, "texts"
    )


def extract_site_articles(
    documents: list[str], slot_stats: Mapping[int, SlotStats] | None = None
) -> list[str]:
    """Extract the article text of each given page from one site. Page order does not affect the extracted text.

    If these are only a subset of the site's pages, ``slot_stats`` supplies site-wide statistics keyed by slot path.
    """
    parsed_pages, wrapper = _induce_wrapper(documents)
    if slot_stats:
        wrapper.adopt(slot_stats)
    text_by_html = {
        html: "\n".join(wrapper.article(page)) for html, page in parsed_pages.items()
    }
    return [text_by_html[html] for html in documents]


def _induce_wrapper(documents: list[str]) -> tuple[dict[str, Page], SiteWrapper]:
    parsed_pages = {html: parse_page(html) for html in sorted(set(documents))}
    return parsed_pages, SiteWrapper(list(parsed_pages.values()))


def _list_slot_occurrences(cohort: pa.Table) -> pa.Table:
    _, wrapper = _induce_wrapper(cohort["html"].to_pylist())
    occurrences = wrapper.uses()
    hash_columns = (
        pa.array([occurrence[i] for occurrence in occurrences], pa.int64())
        for i in range(3)
    )
    key_columns = (
        pa.repeat(cohort[name][0], len(occurrences)) for name in ("host", "cohort")
    )
    return pa.table(
        [*key_columns, *hash_columns], ["host", "cohort", "path", "text", "article"]
    )


def _extract_cohort_articles(cohort: pa.Table, slots: pa.Table) -> pa.Table:
    slot_stats = {
        slot["path"]: SlotStats(**slot["tally"], texts=dict(slot["texts"]))
        for slot in slots.to_pylist()
    }
    texts = pa.array(
        extract_site_articles(cohort["html"].to_pylist(), slot_stats), pa.string()
    )
    return cohort.select(["key", "page"]).append_column("text", texts)
