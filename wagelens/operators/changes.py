"""Change data capture for a crawl's offers as each fetched page is stored."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagelens.operators.crawls import CRAWL_KEY, OFFER_COLUMNS
from wagelens.operators.extraction import explode_offers
from wagelens.operators.ordered import assign_blocks, with_window_columns

PUBLISHED, WITHDRAWN = "published", "withdrawn"


def detect_page_changes(fetches: DataFrame) -> DataFrame:
    """Return a change event for each `page_id` that is `published` or `withdrawn` when `cause_page_id` is stored.

    `fetches` must contain all stored fetches of its crawls within the page limit, with their `offers`. A crawl's state
    is the latest fetch of each page number. It is forward-filled using a block-partitioned window, so a crawl can
    have any number of refetches.
    """
    # Crawl depth is bounded by the count of distinct page numbers, which the page limit keeps small.
    page_numbers = range(1, max(fetches.select("page").distinct().count(), 1) + 1)
    fetch = F.struct("page_id", "productive")
    page_cols = {
        f"page_{number}": F.when(F.col("page") == number, fetch)
        for number in page_numbers
    }
    events = fetches.select(
        *CRAWL_KEY, "page", "page_id", (F.size("offers") > 0).alias("productive")
    )
    states = with_window_columns(
        assign_blocks(events, CRAWL_KEY, "page_id"),
        CRAWL_KEY,
        "page_id",
        previous=page_cols,
    ).select(
        F.col("page_id").alias("cause_page_id"),
        _valid_page_ids([F.col(name) for name in page_cols]).alias("before"),
        _valid_page_ids(
            [F.coalesce(new_fetch, name) for name, new_fetch in page_cols.items()]
        ).alias("after"),
    )
    page_ids_by_change = F.create_map(
        F.lit(PUBLISHED),
        F.array_except("after", "before"),
        F.lit(WITHDRAWN),
        F.array_except("before", "after"),
    )
    return states.select(
        "cause_page_id", F.explode(page_ids_by_change).alias("change", "pages")
    ).select("cause_page_id", "change", F.explode("pages").alias("page_id"))


def offer_changes(fetches: DataFrame, changes: DataFrame) -> DataFrame:
    """Expand the output of `detect_page_changes` to one row per offer change, with the crawl's `region_slug`."""
    return explode_offers(changes.join(fetches, "page_id")).select(
        "cause_page_id", "change", *OFFER_COLUMNS, "region_slug"
    )


def get_active_offers(fetches: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the offers from pages whose latest change is `published`."""
    page_status = changes.groupBy("page_id").agg(
        F.max_by(F.col("change") == PUBLISHED, "cause_page_id").alias("stands")
    )
    return explode_offers(
        fetches.join(page_status.filter("stands"), "page_id", "left_semi")
    ).select(OFFER_COLUMNS)


def _valid_page_ids(latest_fetches: list[Column]) -> Column:
    """Return the ids of the fetches before the first page that is missing or has no offers."""
    state = F.array(*latest_fetches, F.lit(None))
    stop_flags = F.transform(state, lambda fetch: ~fetch["productive"].eqNullSafe(True))
    return F.slice(
        state["page_id"], 1, (F.array_position(stop_flags, True) - 1).cast("int")
    )
