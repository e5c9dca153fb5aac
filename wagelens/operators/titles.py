"""Job title tokenization and clustering of spelling variants."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wagelens.frames import drop_nulls
from wagelens.functions.titles import plain_form, plain_words
from wagelens.operators.components import EDGES_PER_TASK, connected_components
from wagelens.operators.offers import compute_salary_sums
from wagelens.session import materialize, spread


def tokenize_titles(offers: DataFrame) -> DataFrame:
    """Split each distinct `job_title` into one row per `word`."""
    titles = drop_nulls(offers, "job_title").select("job_title").distinct()
    return titles.select("job_title", F.explode(plain_words("job_title")).alias("word"))


def cluster_titles(
    offers: DataFrame, min_length: int = 10, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Assign each distinct title to a cluster (`family`), labeled with its most frequent title.

    Titles match if their normalized forms are equal, or are at edit distance 1 and both at least `min_length` long.
    Clusters are the connected components of these matches. `edges_per_task` bounds memory without affecting results.
    """
    titles = compute_salary_sums(drop_nulls(offers, "job_title"), "job_title")
    titles = materialize(titles.withColumn("form", plain_form("job_title")))
    normalized_titles = materialize(
        titles.filter(F.length("form") >= min_length).select("form").distinct()
    )
    components = connected_components(
        build_typo_edges(spread(normalized_titles)), edges_per_task
    )
    clustered_titles = materialize(
        titles.join(
            components.withColumnRenamed("node", "form"), "form", "left"
        ).withColumn("component", F.coalesce("component", "form"))
    )
    cluster_stats = clustered_titles.groupBy("component").agg(
        F.min(F.struct(-F.col("offers"), "job_title"))["job_title"].alias("family"),
        F.sum("offers").alias("family_offers"),
        F.try_divide(F.sum("salary_sum"), F.sum("salaries")).alias("family_avg_offer"),
    )
    return clustered_titles.join(materialize(cluster_stats), "component").select(
        "job_title", "offers", "family", "family_offers", "family_avg_offer"
    )


def build_typo_edges(normalized_titles: DataFrame) -> DataFrame:
    """Build edges `a`-`b` that connect exactly the distinct `form` values linked by a chain of single edits.

    Uses symmetric delete matching: two strings differ by one substitution if deleting the same position from both
    gives the same variant, and by one insertion if one is a deletion variant of the other. Strings that share a
    variant are linked to one representative rather than pairwise. Variants are compared by hash first, since most
    are unique and need not be shuffled.
    """
    is_original = F.col("cut") == 0
    variant = F.when(is_original, F.col("form")).otherwise(
        F.overlay("form", F.lit(""), "cut", F.lit(1))
    )
    normalized_titles = normalized_titles.select(
        "form", F.xxhash64("form").alias("form_hash")
    )
    hash_window = Window.partitionBy("remainder_hash")
    candidates = (
        normalized_titles.withColumn(
            "cut", F.explode(F.sequence(F.lit(0), F.length("form")))
        )
        .select("form_hash", "cut", F.xxhash64(variant).alias("remainder_hash"))
        .withColumn("sharers", F.count("*").over(hash_window))
        .filter(F.col("sharers") > 1)
    )
    representative = F.coalesce(
        F.max(F.when(is_original, F.col("form"))).over(Window.partitionBy("remainder")),
        F.min("form").over(Window.partitionBy("remainder", "cut")),
    )
    return (
        normalized_titles.join(candidates, "form_hash")
        .withColumn("remainder", variant)
        .select(F.col("form").alias("a"), representative.alias("b"))
        .filter(F.col("a") != F.col("b"))
    )
