"""Pagination and yield metrics for crawls. A crawl is the pages one run fetched from one portal for one region.

`pages` arguments are listing pages enriched by `with_portal`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagelens.functions.periods import day_of
from wagelens.operators.extraction import (
    DEFAULT_RULES,
    ExtractionRules,
    extract_pages,
    explode_offers,
    with_region,
)
from wagelens.sources.sheets import HTTP_OK

CRAWL_KEY = ["run_id", "source", "region_slug"]
OFFER_COLUMNS = [
    "page_id",
    "position",
    "run_id",
    "region",
    "salary_offer",
    "job_title",
    "source",
    "page",
]


def get_latest_fetches(
    extracted_pages: DataFrame, **extra_columns: Column
) -> DataFrame:
    """Return the most recently stored fetch for each crawl and page number.

    Includes `max_pages`, `page_id`, `failed`, `offer_count` and any `extra_columns`. Supports streaming DataFrames.
    """
    fetch = F.struct(
        "max_pages",
        "page_id",
        "failed",
        F.size("offers").alias("offer_count"),
        *[column.alias(name) for name, column in extra_columns.items()],
    )
    fetches_by_page = extracted_pages.select(
        *CRAWL_KEY, "page", fetch.alias("fetch")
    ).groupBy(*CRAWL_KEY, "page")
    return fetches_by_page.agg(
        F.max_by("fetch", "fetch.page_id").alias("fetch")
    ).select(*CRAWL_KEY, "page", "fetch.*")


def resolve_pagination(fetches: DataFrame) -> DataFrame:
    """Aggregate `get_latest_fetches` output to one row per crawl, keeping consecutive pages with offers from page 1.

    `kept` is the array of those pages, and `stop_reason` is `cap`, `missing`, `failed` or `empty`. Pages beyond
    the portal's page limit are counted but not collected, so the limit bounds the row size.
    """
    fetch = F.struct(
        "page", *[name for name in fetches.columns if name not in (*CRAWL_KEY, "page")]
    )
    crawls = fetches.groupBy(CRAWL_KEY).agg(
        F.max("max_pages").alias("max_pages"),
        F.count("*").alias("stored_pages"),
        F.sum("offer_count").alias("stored_offers"),
        F.sort_array(F.collect_list(F.when(is_within_page_limit(), fetch))).alias(
            "pages"
        ),
    )
    pages_with_offers = F.filter("pages", lambda page: page["offer_count"] > 0)
    crawls = crawls.withColumn(
        "kept",
        F.filter(pages_with_offers, lambda page, index: page["page"] == index + 1),
    )
    kept_page_count = F.size("kept")
    next_page = F.get("pages", kept_page_count)
    stop_reason = (
        F.when(kept_page_count == F.col("max_pages"), "cap")
        .when(~next_page["page"].eqNullSafe(kept_page_count + 1), "missing")
        .when(next_page["failed"], "failed")
        .otherwise("empty")
    )
    return crawls.withColumns(
        {
            "kept_pages": kept_page_count,
            "kept_offers": sum_over_kept_pages("offer_count"),
            "stop_reason": stop_reason,
        }
    ).drop("pages")


def sum_over_kept_pages(field: str) -> Column:
    """Sum an integer field over a crawl's `kept` pages."""
    return F.aggregate(
        "kept", F.lit(0).cast("bigint"), lambda total, page: total + page[field]
    )


def pagination_cutoff(
    pages: DataFrame, rules: ExtractionRules = DEFAULT_RULES
) -> DataFrame:
    """Return each crawl's pagination cutoff and stop reason, with the number of offers kept and dropped."""
    crawls = resolve_pagination(get_latest_fetches(extract_pages(pages, rules)))
    dropped_offers = (F.col("stored_offers") - F.col("kept_offers")).alias(
        "dropped_offers"
    )
    return crawls.select(
        *CRAWL_KEY,
        "stored_pages",
        "kept_pages",
        "kept_offers",
        dropped_offers,
        "stop_reason",
    )


def extract_crawled_offers(
    pages: DataFrame, region_names: DataFrame, rules: ExtractionRules = DEFAULT_RULES
) -> DataFrame:
    """Extract the offers from each crawl's kept pages. Pages beyond the portal's limit are dropped before decoding."""
    extracted_pages = extract_pages(pages.filter(is_within_page_limit()), rules)
    fetches = get_latest_fetches(
        extracted_pages, profile=F.col("profile"), offers=F.col("offers")
    )
    kept_pages = resolve_pagination(fetches).select(*CRAWL_KEY, F.inline("kept"))
    return explode_offers(with_region(kept_pages, region_names)).select(OFFER_COLUMNS)


def crawl_yield(pages: DataFrame, rules: ExtractionRules = DEFAULT_RULES) -> DataFrame:
    """Aggregate fetch outcomes and offer counts per portal and week. Includes all fetches, without deduplication."""
    offer_count = F.size("offers")
    return (
        extract_pages(pages, rules)
        .groupBy("source", F.trunc(day_of("fetched_at"), "week").alias("week_start"))
        .agg(
            F.count("*").alias("fetches"),
            F.count_if("failed").alias("failed_fetches"),
            F.count_if(F.col("status") != HTTP_OK).alias("error_fetches"),
            F.count_if(~F.col("failed") & (offer_count == 0)).alias("barren_fetches"),
            F.sum(offer_count).alias("offers"),
            F.sum(F.size(F.array_compact("offers.job_title"))).alias("titled_offers"),
            F.sum(
                F.when(F.col("method") == "fallback", offer_count).otherwise(0)
            ).alias("fallback_offers"),
            F.sum("rejected_mentions").alias("rejected_mentions"),
        )
    )


def is_within_page_limit() -> Column:
    """Check whether the page number is between 1 and the portal's `max_pages`."""
    return F.col("page").between(1, F.col("max_pages"))
