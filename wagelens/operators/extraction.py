"""Extract salaries and offers from stored listing pages. Each page is parsed in its input partition, without a shuffle."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagelens.frames import with_columns_evaluated_once
from wagelens.functions import salaries
from wagelens.functions.regions import UNKNOWN_REGION
from wagelens.sources.markup import outline, text_nodes


@dataclass(frozen=True)
class ExtractionRules:
    """Rules for recognising adverts. The defaults match the portals' current markup.

    Class patterns are case-insensitive regular expressions that may match anywhere in the attribute. `card_classes`
    has one pattern for each layout that shows adverts as cards.
    """

    advert_link: str = "/nabidka/"
    card_tags: tuple[str, ...] = ("article", "div")
    card_classes: Mapping[str, str] = field(
        default_factory=lambda: {
            "card": "offer|job|listing|search",
            "generic": "offer|job|listing",
        }
    )
    title_tags: tuple[str, ...] = ("h2", "h3", "a")
    title_class: str = "title|name|position"
    currencies: tuple[str, ...] = salaries.CURRENCIES
    min_salary: int = salaries.MIN_SALARY
    max_salary: int = salaries.MAX_SALARY

    def is_money(self, text: Column) -> Column:
        """Check whether a text node mentions one of the configured currencies."""
        return salaries.mentions_currency(text, self.currencies)

    def salary(self, text: Column) -> Column:
        """Parse the salary from a text node, or return null if it has none."""
        return F.when(
            self.is_money(text),
            salaries.parse_salary(text, self.min_salary, self.max_salary),
        )

    def title(self, element: Column) -> Column:
        """Return an element's text if its tag and class match the title rules, otherwise null."""
        is_title = element["tag"].isin(*self.title_tags) & element["class"].rlike(
            f"(?i){self.title_class}"
        )
        return F.when(is_title, element["text"])

    def is_advert_link(self, element: Column) -> Column:
        """Check whether an element links to an advert and has non-empty text to use as its title."""
        return (
            (element["tag"] == "a")
            & element["href"].contains(self.advert_link)
            & (element["text"] != "")
        )

    def is_card(self, element: Column) -> Column:
        """Check whether an element is a card in the page's layout `profile`."""
        matches = F.lit(False)
        for profile, pattern in self.card_classes.items():
            matches |= (F.col("profile") == profile) & element["class"].rlike(
                f"(?i){pattern}"
            )
        return element["tag"].isin(*self.card_tags) & matches


DEFAULT_RULES = ExtractionRules()


def extract_salary_mentions(pages: DataFrame) -> DataFrame:
    """Return one row per currency mention, with the page's columns, `position`, `text`, `outcome` and `salary_offer`."""
    mentions = F.posexplode(F.filter("texts", DEFAULT_RULES.is_money)).alias(
        "position", "text"
    )
    text = F.col("text")
    return (
        pages.withColumn("texts", text_nodes("html"))
        .select("*", mentions)
        .drop("html", "texts")
        .withColumns(
            {
                "position": F.col("position") + 1,
                "salary_offer": salaries.parse_salary(text),
            }
        )
        .withColumn(
            "outcome",
            F.when(F.isnull("salary_offer"), salaries.rejection_reason(text)).otherwise(
                "accepted"
            ),
        )
    )


def compute_salary_range_bias(pages: DataFrame) -> DataFrame:
    """Compute how much each portal's mean salary would rise if ranges used their midpoint instead of their lower bound."""
    mentions = extract_salary_mentions(pages.select("source", "html"))
    lower, upper = F.col("lower"), F.col("upper")
    return (
        with_columns_evaluated_once(
            mentions,
            lower=F.col("salary_offer"),
            upper=salaries.parse_range_end(F.col("text")),
        )
        .filter(lower.isNotNull())
        .groupBy("source")
        .agg(
            F.count("*").alias("salaries"),
            F.count_if(upper >= lower).alias("ranges"),
            (F.sum(lower) / F.count("*")).alias("avg_lower"),
            (F.sum(lower + F.greatest(lower, upper)) / (F.count("*") * 2)).alias(
                "avg_midpoint"
            ),
        )
        .withColumn("understatement", F.col("avg_midpoint") - F.col("avg_lower"))
    )


def with_portal(pages: DataFrame, portals: DataFrame) -> DataFrame:
    """Add the portal's layout `profile` and `max_pages` to each page. Pages from unknown portals are dropped."""
    return pages.join(portals, "source")


def extract_pages(
    pages: DataFrame, rules: ExtractionRules = DEFAULT_RULES
) -> DataFrame:
    """Parse pages that have a `profile`, replacing `html` with these columns:

    - `offers`: an array of `salary_offer` and `job_title` structs in page order, empty if there are none;
    - `method`: `link`, `card`, or `fallback` when a page that should have cards has none;
    - `failed`: whether the HTML is missing or could not be decoded, with the decoding error in `error`;
    - `rejected_mentions`: the number of currency mentions that were not plausible salaries.
    """
    passthrough_columns = [name for name in pages.columns if name != "html"]
    parsed = pages.withColumn(
        "outline", outline("html", rules.card_tags, ("a", *rules.title_tags))
    )
    # `salaries` is index-aligned with the page's `texts`; `titles` and `is_card` are aligned with its `elements`.
    annotated = with_columns_evaluated_once(
        parsed.select(
            *passthrough_columns,
            (F.isnull("html") | F.isnotnull("outline.error")).alias("failed"),
            "outline.*",
        ),
        salaries=F.transform("texts.text", rules.salary),
        titles=F.transform("elements", rules.title),
        is_card=F.transform("elements", rules.is_card),
        links=F.sort_array(
            F.transform(F.filter("elements", rules.is_advert_link), _link_marker)
        ),
    )
    method = (
        F.when(F.col("profile") == "link", "link")
        .when(F.array_contains("is_card", True), "card")
        .when(F.col("profile").isin(*rules.card_classes), "fallback")
    )
    annotated = with_columns_evaluated_once(
        annotated,
        method=method,
        paid=_non_null_markers("salaries"),
        titled=_non_null_markers("titles"),
    )
    annotated = with_columns_evaluated_once(
        annotated,
        **{
            f"next_{name}": _build_next_marker_index(name)
            for name in ("paid", "titled", "links")
        },
    )
    candidates = (
        F.when(
            F.col("method") == "link",
            F.zip_with("salaries", "texts.parent", _extract_link_offer),
        )
        .when(F.col("method") == "card", F.transform("elements", _extract_card_offer))
        .when(
            F.col("method") == "fallback",
            F.transform("salaries", lambda salary: _offer_struct(salary, F.lit(None))),
        )
        .otherwise(F.array())
    )
    offers = F.filter(candidates, lambda offer: offer["salary_offer"].isNotNull())
    rejected_count = F.size(F.filter("texts.text", rules.is_money)) - F.size(
        F.array_compact("salaries")
    )
    return with_columns_evaluated_once(annotated, offers=offers).select(
        *passthrough_columns,
        "offers",
        "method",
        "failed",
        "error",
        rejected_count.alias("rejected_mentions"),
    )


def explode_offers(extracted_pages: DataFrame) -> DataFrame:
    """Return one row per offer, with its page's columns, 1-based `position`, `salary_offer` and `job_title`."""
    exploded = extracted_pages.select(
        "*", F.posexplode("offers").alias("position", "offer")
    )
    return (
        exploded.withColumn("position", F.col("position") + 1)
        .select("*", "offer.*")
        .drop("offers", "offer")
    )


def with_region(pages: DataFrame, region_names: DataFrame) -> DataFrame:
    """Look up each page's `region`. Generic portals and null or unmatched slugs get `UNKNOWN_REGION`."""
    joined = pages.join(region_names, "region_slug", "left")
    region = F.when(F.col("profile") != "generic", F.col("region"))
    return joined.withColumn("region", F.coalesce(region, F.lit(UNKNOWN_REGION)))


def _offer_struct(salary: Column, title: Column) -> Column:
    return F.struct(
        salary.alias("salary_offer"), title.cast("string").alias("job_title")
    )


def _non_null_markers(array_column: str) -> Column:
    """Return a marker for each non-null array element, holding its index (`place`) and `value`."""
    markers = F.transform(
        array_column,
        lambda value, index: F.struct(index.alias("place"), value.alias("value")),
    )
    return F.filter(markers, lambda marker: marker["value"].isNotNull())


def _link_marker(link: Column, index: Column) -> Column:
    """Build a link's marker at its parent's index plus one, since parent indices start at -1 (the page root)."""
    return F.struct(
        (link["parent"] + 1).alias("place"), -index, link["text"].alias("value")
    )


def _build_next_marker_index(markers_column: str) -> Column:
    """Map each position up to the last of the sorted markers to the index of the first marker at or after it.

    Built once per page, this gives a constant-time lookup for each card or salary, however deeply cards are nested.
    """

    def backfill_index(marker: Column, index: Column) -> Column:
        return F.array_repeat(
            index,
            marker["place"]
            - F.coalesce(F.get(markers_column, index - 1)["place"], F.lit(-1)),
        )

    return F.flatten(F.transform(markers_column, backfill_index))


def _first_value_in_range(
    markers_column: str, start: Column, length: Column | int
) -> Column:
    marker = F.get(markers_column, F.get(f"next_{markers_column}", start))
    return F.when(marker["place"] < start + length, marker["value"])


def _extract_link_offer(salary: Column, parent: Column) -> Column:
    """Build an offer from a salary, taking the title from the last advert link with the same parent."""
    return _offer_struct(salary, _first_value_in_range("links", parent + 1, 1))


def _extract_card_offer(element: Column, index: Column) -> Column:
    """Build an offer from a card's first plausible salary and first title element."""
    salary = _first_value_in_range("paid", element["first_text"], element["texts"])
    title = F.nullif(
        _first_value_in_range("titled", index + 1, element["descendants"]), F.lit("")
    )
    return F.when(F.get("is_card", index), _offer_struct(salary, title))
