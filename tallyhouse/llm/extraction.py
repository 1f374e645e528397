"""Extract the main text of web pages using per-host wrapper induction.

Spark hashes each host's pages into *cohorts* of a few dozen. A task aligns all pages of a cohort into one
wrapper and uses it to extract their articles. Every page therefore contributes to an induction and is parsed
once, and a host of any size is distributed evenly across tasks.
"""

from collections.abc import Iterator
from functools import partial
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from tallyhouse.llm.arrays import split_batches, to_utf8_bytes
from tallyhouse.llm.articles import extract_article_texts
from tallyhouse.llm.html_tree import parse_page
from tallyhouse.llm.urls import extract_host
from tallyhouse.operators.joins import lookup
from tallyhouse.storage.scratch import materialize

# Cohorts larger than this are split into chunks, each with its own wrapper.
_COHORT_BYTES = 16 << 20
_BYTES_PER_PAGE = 1 << 10

_Page = tuple[dict, bytes]


def _iter_cohorts(pages: Iterator[_Page]) -> Iterator[list[_Page]]:
    for _, group in groupby(pages, lambda page: page[0]["cohort"]):
        cohort, size = [], 0
        for page in group:
            if size > _COHORT_BYTES:
                yield cohort
                cohort, size = [], 0
            cohort.append(page)
            size += _BYTES_PER_PAGE + len(page[1])
        yield cohort


def _extract_batches(
    batches: Iterator[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    pages = (
        page
        for batch in split_batches(batches, "html")
        for page in zip(
            batch.drop_columns("html").to_pylist(), to_utf8_bytes(batch["html"])
        )
    )
    for cohort in _iter_cohorts(pages):
        distinct_html = sorted({html for _, html in cohort})
        text_by_html = dict(
            zip(
                distinct_html,
                extract_article_texts(
                    [
                        parse_page(html.decode(errors="replace"))
                        for html in distinct_html
                    ]
                ),
            )
        )
        yield pa.RecordBatch.from_pylist(
            [{**fields, "text": text_by_html[html]} for fields, html in cohort], schema
        )


def extract_main_text(
    pages: DataFrame,
    cohort_pages: int = 48,
    *,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Return ``page_id``, ``url`` and ``text`` (the article without template or boilerplate) for each row.

    The whole page is parsed. Blocks are joined by a single space, and whitespace within them is collapsed.
    Null or empty HTML, or a page without an article, yields empty text. If a page is the only one on its host,
    or its URL is null or has no host, there is no template and only its own markup is used. Ties between
    containers go to the first. Duplicate rows each get their text but count once during induction. Other
    columns are ignored, and empty input returns no rows.
    """
    if cohort_pages < 2:
        raise ValueError(
            "A cohort needs at least two pages to tell template from content"
        )
    url, html = (F.col(name).cast("string") for name in (url_column, html_column))
    normalized = pages.select(
        F.col(id_column).alias("page_id"), url.alias("url"), html.alias("html")
    )
    with_host = normalized.withColumn("host", extract_host(F.col("url")))
    cohort_counts = with_host.groupBy("host").agg(
        F.ceil(F.count("*") / cohort_pages).alias("cohorts")
    )
    with_cohort_count = lookup(
        with_host,
        materialize(cohort_counts.where("cohorts > 1"), "large-hosts"),
        "host",
    )

    salt = F.pmod(F.xxhash64("page_id", "url"), F.coalesce("cohorts", F.lit(1)))
    cohort_key = F.when(
        F.col("host").isNull(), F.xxhash64("page_id", "html")
    ).otherwise(F.xxhash64("host", salt))
    partitioned = with_cohort_count.select(
        *normalized.columns, cohort_key.alias("cohort")
    ).repartition("cohort")
    partitioned = partitioned.sortWithinPartitions("cohort", "page_id")
    schema = normalized.withColumnRenamed("html", "text").schema
    return partitioned.mapInArrow(
        partial(_extract_batches, schema=to_arrow_schema(schema)), schema
    )
