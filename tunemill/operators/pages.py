"""Comment pagination: determine which pages to request and which are missing.

A *span* is a row representing the inclusive range from ``page`` to ``last_page``. Pages are planned and stored as
spans, so a song takes one row regardless of its reported total. Spans are exploded into pages only on output.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# The site serves this many comments per page.
PAGE_SIZE = 20

# Page numbers in responses are 32-bit, so a song has at most 32,768 buckets of landed pages.
MAX_PAGE = 2**31 - 1
_PAGES_PER_BUCKET = 2**16


def pages_needed(total: Column, page_size: int = PAGE_SIZE) -> Column:
    """Return the number of pages needed for ``total`` comments: at least one, or null if the total is unknown."""
    return F.when(
        total > 0, F.call_function("div", total - 1, F.lit(page_size)) + 1
    ).when(total <= 0, 1)


def request_parameters(page: Column, page_size: int = PAGE_SIZE) -> dict[str, Column]:
    """Build the request parameters for a page. Only the first page requests the song's total."""
    return {
        "page_offset": (page.cast("bigint") - 1) * page_size,
        "page_limit": F.lit(page_size),
        "ask_total": page == 1,
    }


def request_uri(template: str, song_id: Column) -> Column:
    """Build the URI of a song's comments from a template that contains ``{song_id}``."""
    return F.replace(F.lit(template), F.lit("{song_id}"), song_id.cast("string"))


def last_page_to_fetch(
    total: Column, page_size: int = PAGE_SIZE, spare_pages: int = 1
) -> Column:
    """Return the last page to request given the first page's total, or null if all comments fit on the first page.

    Comments posted during the crawl push older ones to later pages, so ``spare_pages`` extra pages are requested.
    """
    return F.when(total > page_size, pages_needed(total, page_size) + spare_pages)


def span_length() -> Column:
    """Return the number of pages in a span."""
    return F.col("last_page") - F.col("page") + 1


def explode_page_spans(spans: DataFrame) -> DataFrame:
    """Explode each span into one row per ``page``, preserving its other columns.

    Long spans are split into buckets and repartitioned, so no single task has to generate all of their pages.
    """

    def split_spans(df: DataFrame, length: int) -> DataFrame:
        exploded = df.withColumn(
            "page", F.explode(F.sequence("page", "last_page", F.lit(length)))
        )
        return exploded.withColumn(
            "last_page", F.least("last_page", F.col("page") + (length - 1))
        )

    buckets = reduce(
        split_spans,
        (_PAGES_PER_BUCKET**3, _PAGES_PER_BUCKET**2, _PAGES_PER_BUCKET),
        spans,
    )
    repartitioned = buckets.repartition(
        spans.sparkSession.sparkContext.defaultParallelism, *buckets.columns
    )
    return split_spans(repartitioned, 1).drop("last_page")


def generate_remaining_pages(
    pages: DataFrame, page_size: int = PAGE_SIZE, spare_pages: int = 1
) -> DataFrame:
    """Generate one row per remaining ``page``, uncapped, for each first page whose ``total`` exceeds the page size."""
    first_pages = pages.filter((F.col("page") == 1) & (F.col("total") > page_size))
    last_page = last_page_to_fetch(F.col("total"), page_size, spare_pages)
    return explode_page_spans(
        first_pages.withColumns(
            {"page": F.lit(2).cast("bigint"), "last_page": last_page}
        )
    )


def find_missing_page_ranges(landed_pages: DataFrame) -> DataFrame:
    """Return each song's missing page ranges (``first_page`` to ``last_page``) before its last landed page.

    Gaps are detected within each bucket of page numbers and then between buckets, so neither
    window holds more than 65,536 rows of a song.
    """
    pages = (
        landed_pages.filter(F.col("song_id").isNotNull() & (F.col("page") > 0))
        .select("song_id", "page")
        .distinct()
    )
    bucket = F.floor(F.col("page") / _PAGES_PER_BUCKET)
    within_bucket = Window.partitionBy("song_id", bucket).orderBy("page")
    full_bucket = within_bucket.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    with_previous = pages.withColumns(
        {
            "previous": F.lag("page").over(within_bucket),
            "stretch_end": F.max("page").over(full_bucket),
        }
    )

    # The first page of each bucket is compared with the end of the previous bucket; other pages stay partitioned
    # by bucket.
    across_buckets = Window.partitionBy(
        "song_id", F.when(F.col("previous").isNotNull(), bucket)
    ).orderBy("page")
    return (
        with_previous.filter("previous IS NULL OR page - previous > 1")
        .withColumn(
            "previous",
            F.coalesce(
                "previous", F.lag("stretch_end", default=0).over(across_buckets)
            ),
        )
        .filter("page - previous > 1")
        .selectExpr("song_id", "previous + 1 AS first_page", "page - 1 AS last_page")
    )


def crawl_progress(pages: DataFrame) -> DataFrame:
    """Summarize each song's crawl progress from one row per landed ``page`` with its reported ``total``."""
    page_stats = pages.groupBy("song_id").agg(
        F.count("*").alias("pages_landed"),
        pages_needed(F.max(F.when(F.col("page") == 1, F.col("total")))).alias(
            "pages_needed"
        ),
        (F.greatest(F.max("page"), F.lit(0)).cast("bigint") + 1).alias("past_last"),
    )
    first_gaps = (
        find_missing_page_ranges(pages)
        .groupBy("song_id")
        .agg(F.min("first_page").alias("first_gap"))
    )
    first_missing = F.coalesce("first_gap", "past_last")
    return page_stats.join(first_gaps, "song_id", "left").select(
        "song_id",
        "pages_landed",
        "pages_needed",
        first_missing.alias("first_missing"),
        F.coalesce(first_missing > F.col("pages_needed"), F.lit(False)).alias(
            "is_complete"
        ),
    )
