"""URL allowlist and blocklist filtering, using hash prefixes of host-suffix and path-prefix expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagelens.frames import drop_nulls
from wagelens.llm.corpus import ascii_lower, null_to_empty

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = "allow",
    prefix_bytes: int = 4,
    num_salts: int = 16,
) -> DataFrame:
    """Return each page's `page_id`, `url`, `host`, `path`, matching `rule` and `verdict`.

    `rules` has `host`, `path` and `verdict` (allow or block). A rule matches URLs on its host or any subdomain whose
    path starts with the rule's path. The longest rule takes precedence, and ties resolve to block. If no rule matches,
    `rule` is null and the verdict is `default`.

    Each URL is expanded into candidate expressions, which are joined to the rules on the first `prefix_bytes` of
    their SHA-256 and then verified against the full digest. Spark broadcasts a small rule table. For a large one, the
    join key is salted into `num_salts` buckets to reduce skew, since most URLs share a few suffixes.

    The host is everything between `://` and the next `/`, `?` or `#`. A null URL, or one without `://`, has an empty
    host and path. URLs are never truncated. Rows are deduplicated by id and URL, null ids are preserved, other
    columns are ignored, and empty input returns no rows. Rules with a null host or verdict are ignored, and a rule
    without a path covers the whole host.
    """
    valid_rules = drop_nulls(rules, "host", "verdict").select(
        ascii_lower(F.col("host")).alias("host"),
        null_to_empty("path").alias("path"),
        "verdict",
    )
    salted_rules = valid_rules.select(
        F.concat("host", "path").alias("rule"),
        "verdict",
        _hash_host_and_path(F.col("host"), F.col("path")).alias("rule_digest"),
        F.explode(F.sequence(F.lit(0), F.lit(num_salts - 1))).alias("salt"),
    )
    candidate_matches = _build_lookup_keys(pages, valid_rules).join(
        salted_rules,
        (
            F.substring("digest", 1, prefix_bytes)
            == F.substring("rule_digest", 1, prefix_bytes)
        )
        & (F.pmod(F.hash("page_id", "url"), F.lit(num_salts)) == F.col("salt")),
        "left",
    )
    precedence = F.struct(
        F.length("rule"), F.col("verdict") == "block", "rule", "verdict"
    )
    return (
        candidate_matches.groupBy("page_id", "url")
        .agg(
            F.max(F.when(F.col("digest") == F.col("rule_digest"), precedence)).alias(
                "winner"
            )
        )
        .select(
            "page_id",
            *_parse_host_and_path(),
            "winner.rule",
            F.coalesce("winner.verdict", F.lit(default)).alias("verdict"),
            "url",
        )
    )


def _build_lookup_keys(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Compute a `digest` for each URL's host suffix and path prefix pairs, only at lengths used by some rule."""
    lengths = F.struct(
        F.size(F.split("host", r"\.")).alias("labels"),
        F.length("path").alias("characters"),
    )
    rule_lengths = rules.agg(F.collect_set(lengths)).scalar()
    urls = pages.select("page_id", "url", *_parse_host_and_path()).withColumns(
        {"own": lengths, "shapes": rule_lengths}
    )
    applicable_lengths = F.filter(
        "shapes",
        lambda rule: (rule.labels <= F.col("own.labels"))
        & (rule.characters <= F.col("own.characters")),
    )
    host_suffix = F.call_function(
        "substring_index", F.col("host"), F.lit("."), -F.col("labels")
    )
    return urls.select("*", F.inline_outer(applicable_lengths)).select(
        "page_id",
        "url",
        _hash_host_and_path(host_suffix, F.left("path", "characters")).alias("digest"),
    )


def _parse_host_and_path() -> list[Column]:
    host, path = (
        F.regexp_extract(null_to_empty("url"), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    return [ascii_lower(host).alias("host"), path.alias("path")]


def _hash_host_and_path(host: Column, path: Column) -> Column:
    return F.unhex(F.sha2(F.concat(host, path), 256))
