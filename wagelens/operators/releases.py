"""Select a statistics download for each run and dataset, and track revisions across runs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagelens.frames import union_all
from wagelens.functions.links import is_csv_address, is_data_link, resolve_link
from wagelens.operators.cleaning import with_clean_rows
from wagelens.operators.ordered import BLOCK_COLUMN, assign_blocks, with_window_columns
from wagelens.session import run_concurrently, materialize
from wagelens.sources.markup import outline
from wagelens.sources.sheets import parse_all_downloads

RELEASE_KEY = ["run_id", "dataset"]

# A response from a guessed URL with this many characters or fewer is treated as an error message.
_MIN_GUESSED_FILE_SIZE = 100


def extract_data_links(landing_pages: DataFrame) -> DataFrame:
    """Extract the data file links from each landing page, numbered in page order, with their URL and format."""
    parsed_pages = landing_pages.withColumn(
        "outline", outline("html", containers=("a",))
    )
    links = parsed_pages.select(
        "*",
        F.posexplode(F.filter("outline.elements.href", is_data_link)).alias(
            "index", "href"
        ),
    )
    url = resolve_link(F.col("href"), F.col("base_url"))
    return links.select(
        *RELEASE_KEY,
        (F.col("index") + 1).alias("position"),
        "href",
        url.alias("url"),
        F.when(is_csv_address(url), "csv").otherwise("workbook").alias("format"),
    )


def get_candidate_downloads(stat_files: DataFrame) -> DataFrame:
    """Return the downloads eligible for selection, with their `clean_rows` and the clean row count as `kept_rows`."""
    tier = F.col("tier")
    is_valid_response = (F.col("characters") > _MIN_GUESSED_FILE_SIZE) & (
        F.size("rows") > 0
    )
    clean_row_count = F.size("clean_rows").cast("bigint")
    return (
        with_clean_rows(parse_all_downloads(stat_files.filter(tier.isin(1, 2, 3))))
        .filter(F.when(tier == 2, is_valid_response).otherwise(clean_row_count > 0))
        .select(
            *RELEASE_KEY,
            "file_id",
            tier,
            "url",
            "ordinal",
            clean_row_count.alias("kept_rows"),
            "clean_rows",
        )
    )


def select_downloads(candidates: DataFrame, links: DataFrame) -> DataFrame:
    """Return `file_id`, `tier` and `kept_rows` of the first candidate with clean rows, if any, per run and dataset.

    Direct URLs (tier 1) take priority. Among guessed URLs (tier 2), only the first that returns a valid CSV
    file is considered. Linked files (tier 3) are the last fallback, in `extract_data_links` order. Sheet contents
    are never shuffled.
    """
    tier = F.col("tier")
    files = candidates.select(
        *RELEASE_KEY,
        tier,
        "url",
        "ordinal",
        F.struct("file_id", tier, "kept_rows").alias("file"),
    )

    def first_file_where(condition: Column, sort_key: Column) -> Column:
        return F.min_by(
            "file",
            F.when(condition, F.struct(sort_key.isNull(), sort_key, "file.file_id")),
        )

    # Union and group files with their links instead of joining, so each URL is partially aggregated before the shuffle.
    ordinal = F.when(tier < 3, F.col("ordinal"))
    files_by_url = (
        union_all(
            [
                files,
                links.select(*RELEASE_KEY, F.lit(3).alias("tier"), "url", "position"),
            ]
        )
        .groupBy(*RELEASE_KEY, tier, "url")
        .agg(
            first_file_where(F.isnotnull("file"), ordinal).alias("file"),
            F.min(F.coalesce(ordinal, "position")).alias("turn"),
        )
        .filter(F.isnotnull("file"))
    )
    priority = F.col("turn")
    first_per_tier = files_by_url.groupBy(RELEASE_KEY).agg(
        first_file_where(tier == 1, priority).alias("direct"),
        first_file_where(tier == 2, priority).alias("guessed"),
        first_file_where((tier == 3) & priority.isNotNull(), priority).alias("linked"),
    )
    selected_file = F.coalesce(
        "direct", F.when(F.col("guessed.kept_rows") > 0, F.col("guessed")), "linked"
    )
    return (
        first_per_tier.select(*RELEASE_KEY, selected_file.alias("winner"))
        .filter(F.isnotnull("winner"))
        .select(*RELEASE_KEY, "winner.*")
    )


def first_usable_source(landing_pages: DataFrame, stat_files: DataFrame) -> DataFrame:
    """Return every run and dataset with its selected download, if any, and its clean row count."""
    releases = (
        landing_pages.select(RELEASE_KEY)
        .union(stat_files.select(RELEASE_KEY))
        .withColumn("kept_rows", F.lit(0))
    )
    return (
        union_all(
            [
                select_downloads(
                    get_candidate_downloads(stat_files),
                    extract_data_links(landing_pages),
                ),
                releases,
            ]
        )
        .groupBy(RELEASE_KEY)
        .agg(*[F.max(name).alias(name) for name in ("file_id", "tier", "kept_rows")])
    )


def extract_release_rows(landing_pages: DataFrame, stat_files: DataFrame) -> DataFrame:
    """Return the clean rows of every selected download. Candidates are materialized so each is decoded only once."""
    candidates, links = run_concurrently(
        stat_files.sparkSession,
        lambda: materialize(get_candidate_downloads(stat_files)),
        lambda: materialize(extract_data_links(landing_pages)),
    )
    selected_downloads = candidates.join(
        select_downloads(candidates, links).select("file_id"), "file_id", "left_semi"
    )
    return selected_downloads.select(*RELEASE_KEY, "file_id", F.inline("clean_rows"))


def get_latest_release(release_rows: DataFrame, dataset: str) -> DataFrame:
    """Return a dataset's rows from its latest non-empty run. Materialize `release_rows` first, as it is read twice."""
    dataset_rows = release_rows.filter(F.col("dataset") == dataset)
    return dataset_rows.filter(
        F.col("run_id") == dataset_rows.agg(F.max("run_id")).scalar()
    )


def detect_revisions(release_rows: DataFrame) -> DataFrame:
    """Return the values that were added, removed or revised since the dataset's previous non-empty run.

    Materialize `release_rows` first, as it is read twice.
    """
    run_id = F.col("run_id")
    runs = with_window_columns(
        assign_blocks(
            release_rows.select(RELEASE_KEY).distinct(), ["dataset"], "run_id"
        ),
        ["dataset"],
        "run_id",
        previous={"previous_run": run_id},
        following={"next_run": run_id},
    ).drop(BLOCK_COLUMN)

    def build_run_pair(from_run_col: str, to_run_col: str, is_new: bool) -> Column:
        run_ids = F.col(from_run_col).alias("previous_run_id"), F.col(to_run_col).alias(
            "run_id"
        )
        return F.struct(*run_ids, F.lit(is_new).alias("new"))

    # Emit each row twice: as the new value for (previous run, this run) and the old value for (this run, next run).
    run_pairs = F.inline(
        F.array(
            build_run_pair("previous_run", "run_id", True),
            build_run_pair("run_id", "next_run", False),
        )
    )
    old_value = F.col("old_value")
    new_value = F.col("new_value")
    change_type = (
        F.when(old_value.isNull(), "added")
        .when(new_value.isNull(), "removed")
        .otherwise("revised")
    )
    return (
        release_rows.join(runs, RELEASE_KEY)
        .select("dataset", "region", "value", run_pairs)
        .filter(F.isnotnull("previous_run_id") & F.isnotnull("run_id"))
        .groupBy(*RELEASE_KEY, "region", "previous_run_id")
        .agg(
            F.max(F.when(~F.col("new"), F.col("value"))).alias("old_value"),
            F.max(F.when(F.col("new"), F.col("value"))).alias("new_value"),
        )
        .filter(~old_value.eqNullSafe(new_value))
        .select(
            *RELEASE_KEY,
            "region",
            "previous_run_id",
            change_type.alias("change"),
            old_value,
            new_value,
        )
    )
