"""Reports on the stored offers."""

from pyspark.sql import DataFrame, SparkSession

from wagelens.operators import adverts, distributions, offers, sketches, trends
from wagelens.sources.store import TableStore
from wagelens.sources.tables import read_table


def offers_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report totals, portal shares, the largest, best and worst paid regions and the top titles in one table."""
    return offers.offers_report(_read_offers(spark, data_dir))


def offer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the offers and their distinct source portals."""
    return offers.compute_offer_totals(_read_offers(spark, data_dir))


def source_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the offer count and the mean, minimum and maximum salary per portal."""
    return offers.compute_source_stats(_read_offers(spark, data_dir))


def source_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each portal's percentage of all offers, in descending order."""
    return offers.compute_source_share(_read_offers(spark, data_dir))


def region_offer_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, median, minimum and maximum salary per region."""
    return offers.region_offer_stats(_read_offers(spark, data_dir))


def region_source_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean advertised salary per region and portal."""
    return offers.compute_mean_offers(_read_offers(spark, data_dir), "region", "source")


def salary_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, median, minimum, maximum and standard deviation of all salaries."""
    return offers.salary_distribution(_read_offers(spark, data_dir))


def title_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of offers that have a job title."""
    return offers.compute_title_coverage(_read_offers(spark, data_dir))


def top_regions_by_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ten known regions with the most offers."""
    return offers.get_top_regions_by_offers(_read_offers(spark, data_dir))


def best_paid_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the five known regions with the highest mean salary."""
    return offers.get_best_paid_regions(_read_offers(spark, data_dir))


def worst_paid_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the five known regions with the lowest mean salary."""
    return offers.get_worst_paid_regions(_read_offers(spark, data_dir))


def top_job_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ten most advertised job titles."""
    return offers.get_top_job_titles(_read_offers(spark, data_dir))


def top_titles_per_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each known region's ten most advertised titles, with their regional and national pay."""
    return offers.top_titles_per_region(_read_offers(spark, data_dir))


def offer_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of offer metrics over region, portal and quarter."""
    return offers.build_offer_cube(_read_offers(spark, data_dir))


def offer_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incomplete, implausible and duplicate offers per portal and month."""
    return offers.compute_offer_quality(
        _read_offers(spark, data_dir), read_table(spark, data_dir, "region_names")
    )


def monthly_region_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each known region's monthly mean offer, with its growth and rank."""
    return trends.compute_monthly_region_trend(_read_offers(spark, data_dir))


def rolling_offer_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling four-week mean and median offer per region and day."""
    return trends.rolling_offer_stats(_read_offers(spark, data_dir))


def forecast_region_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each known region's advertised pay three months ahead from its trend."""
    return trends.forecast_region_offers(_read_offers(spark, data_dir))


def salary_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each region's salary histogram, with cumulative shares."""
    return distributions.compute_salary_histogram(_read_offers(spark, data_dir))


def offer_position_in_structure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each advertised salary against its region's official wage distribution."""
    wage_structure = read_table(spark, data_dir, "wage_structure")
    return distributions.rank_offers_against_wages(
        _read_offers(spark, data_dir), wage_structure
    )


def pay_inequality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute inequality metrics for advertised and official pay per region."""
    wage_structure = read_table(spark, data_dir, "wage_structure")
    return distributions.pay_inequality(_read_offers(spark, data_dir), wage_structure)


def salary_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find salaries that are outliers for their job title."""
    return distributions.salary_outliers(_read_offers(spark, data_dir))


def repeat_advert_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much duplicate adverts shift each region's mean and median."""
    return adverts.repeat_advert_effect(_read_offers(spark, data_dir))


def advert_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize adverts to find when each was online and when it was reposted."""
    return adverts.sessionize_adverts(_read_offers(spark, data_dir))


def cross_portal_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the pay that two portals advertise for the same title, region and month."""
    return adverts.cross_portal_premium(_read_offers(spark, data_dir))


def offer_percentiles_approx(
    spark: SparkSession, data_dir: str, store: TableStore | None = None
) -> DataFrame:
    """Store monthly salary sketches, and use them to estimate each region's monthly and overall percentiles."""
    store = store or TableStore(spark)
    monthly_sketches = store.replace(
        "salary_sketches", sketches.salary_sketches(_read_offers(spark, data_dir))
    )
    return sketches.estimate_salary_percentiles(monthly_sketches)


def distinct_adverts_approx(
    spark: SparkSession, data_dir: str, store: TableStore | None = None
) -> DataFrame:
    """Store monthly advert sketches, and use them to estimate each region's monthly and overall distinct counts."""
    store = store or TableStore(spark)
    monthly_sketches = store.replace(
        "advert_sketches", sketches.build_advert_sketches(_read_offers(spark, data_dir))
    )
    return sketches.estimate_distinct_adverts(monthly_sketches)


def frequent_titles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the titles that make up at least 0.5% of a portal's offers, in one pass and fixed memory."""
    return sketches.find_frequent_titles(_read_offers(spark, data_dir))


def _read_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "job_listings")
