"""Jobs that process the stored listing pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagelens.functions.periods import load_time_ntz
from wagelens.operators import crawls, extraction
from wagelens.operators.offers import compute_salary_stats
from wagelens.session import run_concurrently, spread
from wagelens.sources.page_archive import read_archive, write_archive
from wagelens.sources.store import TableStore
from wagelens.sources.tables import read_table

OFFERS_TABLE = "job_listings"


def ingest_offers(
    spark: SparkSession, data_dir: str, store: TableStore | None = None
) -> DataFrame:
    """Extract offers from each crawl, up to its first page with no offers, and overwrite the offers table.

    The table is also exported as CSV and summarized per portal. If there are no offers, the existing table is kept.
    """
    return store_offers(crawled_offers(spark, data_dir), store or TableStore(spark))


def store_offers(offers: DataFrame, store: TableStore) -> DataFrame:
    """Overwrite the offers table, its CSV export and its report unless `offers` is empty. Return the rows written."""
    stored_offers = store.replace_unless_empty(
        OFFERS_TABLE, offers.withColumn("scraped_at", load_time_ntz())
    )
    if stored_offers is None:
        return offers.limit(0)
    run_concurrently(
        store.spark,
        lambda: store.export_csv(
            OFFERS_TABLE, stored_offers.drop("page_id", "position", "run_id")
        ),
        lambda: store.report(
            "source_stats", compute_salary_stats(stored_offers, "source")
        ),
    )
    return stored_offers.drop("scraped_at")


def crawled_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract offers from each crawl, up to its first page with no offers, without storing them."""
    return crawls.extract_crawled_offers(
        _read_portal_pages(spark, data_dir), read_table(spark, data_dir, "region_names")
    )


def page_scan(
    spark: SparkSession, data_dir: str, store: TableStore | None = None
) -> DataFrame:
    """Archive the pages as HTML files, then read the archive back and list each file's size and checksum."""
    store = store or TableStore(spark)
    archive_dir = store.export(
        "page_archive", _read_pages(spark, data_dir), write_archive
    )
    content = F.col("html").cast("binary")
    checksums = {
        "n_bytes": F.octet_length(content).cast("bigint"),
        "html_sha256": F.sha2(content, 256),
    }
    return read_archive(spark, archive_dir).withColumns(checksums).drop("html")


def parse_salaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each monetary amount in the pages as a monthly salary, or return the reason it was rejected."""
    mentions = extraction.extract_salary_mentions(_read_pages(spark, data_dir))
    return mentions.select("page_id", "position", "outcome", "salary_offer")


def salary_range_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure per portal how much pay is understated by using the lower bound of salary ranges."""
    return extraction.compute_salary_range_bias(_read_pages(spark, data_dir))


def extract_link_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract offers from portals that show a salary next to the advert link."""
    return _extract_offers_by_method(spark, data_dir, "link", profiles=["link"])


def extract_card_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract offers from portals that show adverts as cards, at most one per card."""
    return _extract_offers_by_method(
        spark, data_dir, "card", profiles=["card", "generic"]
    )


def extract_generic_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract card offers from portals that have no regional pages."""
    return _extract_offers_by_method(spark, data_dir, "card", profiles=["generic"])


def extract_fallback_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract untitled offers from pages where the expected cards are missing."""
    return _extract_offers_by_method(
        spark, data_dir, "fallback", profiles=["card", "generic"]
    )


def pagination_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each crawl's pagination cutoff, its reason, and the number of stored offers it excludes."""
    return crawls.pagination_cutoff(_read_portal_pages(spark, data_dir))


def crawl_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fetches and offers per portal and week, to detect crawler blocking and layout changes."""
    return crawls.crawl_yield(_read_portal_pages(spark, data_dir))


def _extract_offers_by_method(
    spark: SparkSession, data_dir: str, method: str, profiles: list[str]
) -> DataFrame:
    extracted_pages = extraction.extract_pages(
        _read_portal_pages(spark, data_dir).filter(F.col("profile").isin(profiles))
    )
    offers = extraction.explode_offers(
        extracted_pages.filter(F.col("method") == method)
    )
    return offers.select("page_id", "position", "salary_offer", "job_title")


def _read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "listing_pages"))


def _read_portal_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return extraction.with_portal(
        _read_pages(spark, data_dir), read_table(spark, data_dir, "portals")
    )
