"""Classify offers into economic sectors by job title.

Labelled adverts take precedence: a word that occurs mostly in one sector's adverts maps to that sector. Titles
without such a word fall back to matching on sector names, and stay unassigned if that also fails.

Czech occupations tend to share a stem with their sector: "zdravotní sestra" with "Zdravotnictví", "zemědělec"
with "Zemědělství". Words are split into character trigrams, and only trigrams unique to one sector's names are
used. This excludes common suffixes such as "-nictví" and ensures that no trigram maps to two sectors.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wagelens.frames import drop_nulls, union_all
from wagelens.functions.titles import plain_words
from wagelens.operators.gap import pay_gap, pay_gap_pct
from wagelens.operators.tallies import FREQUENCY_COLUMN, row_count, count_by
from wagelens.operators.titles import tokenize_titles
from wagelens.session import materialize

_MIN_NAME_MATCH = 0.5
_MIN_LABEL_AGREEMENT = 0.4


def assign_sectors(
    titles: DataFrame, phrases: DataFrame, labels: DataFrame | None = None
) -> DataFrame:
    """Return the `sector` and `match` score (0 to 1) of each `job_title` with a word that strongly matches a sector.

    `labels` are adverts with a `job_title` and a `sector`. `phrases` pairs a `sector` with a representative
    `phrase`: its name or a curated keyword.
    """
    title_words = materialize(tokenize_titles(titles))
    word_matches = [
        _match_words_by_phrases(title_words.select("word"), phrases).withColumn(
            "labelled", F.lit(False)
        )
    ]
    if labels is not None:
        word_matches.append(
            _match_words_by_labels(labels).withColumn("labelled", F.lit(True))
        )
    return (
        title_words.join(materialize(union_all(word_matches)), "word")
        .groupBy("job_title")
        .agg(F.max(F.struct("labelled", "match", "sector")).alias("verdict"))
        .select("job_title", "verdict.sector", "verdict.match")
    )


def sector_comparison(titles: DataFrame, sector_wages: DataFrame) -> DataFrame:
    """Compute the offer count, `offer_share` and pay gap against the sector wage for each `sector` in `titles`.

    `titles` has the `compute_salary_sums` columns and a `sector`; unassigned titles are grouped under a null sector.
    `sector_wages` stores the sector name in `region`. If a sector has several wages, the maximum is used.
    """
    wages = sector_wages.groupBy(F.col("region").alias("sector")).agg(
        F.max("value").alias("avg_wage")
    )
    return (
        titles.groupBy("sector")
        .agg(
            F.count("job_title").alias("titles"),
            F.sum("salaries").alias("offers"),
            F.try_divide(F.sum("salary_sum"), F.sum("salaries")).alias("avg_offer"),
        )
        .withColumn(
            "offer_share",
            F.try_divide("offers", titles.agg(F.sum("salaries")).scalar()),
        )
        .join(wages, "sector", "left")
        .withColumns({"pay_gap": pay_gap(), "pay_gap_pct": pay_gap_pct()})
    )


def evaluate_assignments(titles: DataFrame, labels: DataFrame) -> DataFrame:
    """Return one row with the number of `test_labels`, their `assigned_share` and the assignment `precision`."""
    predictions = titles.select("job_title", F.col("sector").alias("guess"))
    assigned_count = row_count(F.isnotnull("guess"))
    correct_count = row_count(F.col("guess") == F.col("sector"))
    return (
        count_by(labels, "job_title", "sector")
        .join(predictions, "job_title", "left")
        .agg(
            row_count().alias("test_labels"),
            F.try_divide(assigned_count, row_count()).alias("assigned_share"),
            F.try_divide(correct_count, assigned_count).alias("precision"),
        )
    )


def _match_words_by_labels(labels: DataFrame) -> DataFrame:
    """Return words with a dominant `sector` in the labelled adverts, with its smoothed share as `match`.

    A town or seniority level can correlate spuriously with a sector by co-occurring with an occupation, so each
    title contributes only its highest-scoring word.
    """
    advert_counts = count_by(
        drop_nulls(labels, "job_title", "sector"), "job_title", "sector"
    )
    title_words = materialize(
        advert_counts.withColumn("word", F.explode(plain_words("job_title")))
    )
    # Add 1 to the denominator so that a single, possibly incorrect label scores below better-supported matches.
    word_scores = materialize(
        count_by(title_words, "word", "sector")
        .groupBy("word")
        .agg(
            (F.max(FREQUENCY_COLUMN) / (row_count() + 1)).alias("match"),
            F.max(F.struct(FREQUENCY_COLUMN, "sector")).alias("most"),
        )
        .select("word", "match", "most.sector")
        .filter(F.col("match") > _MIN_LABEL_AGREEMENT)
    )
    scores_by_title = (
        title_words.drop("sector").join(word_scores, "word").groupBy("job_title")
    )
    return (
        scores_by_title.agg(F.max(F.struct("match", "word", "sector")).alias("best"))
        .select("best.*")
        .distinct()
    )


def _match_words_by_phrases(words: DataFrame, phrases: DataFrame) -> DataFrame:
    """Return words containing most of a phrase word's sector-specific trigrams, with the overlap ratio as `match`."""
    phrase_trigrams = _explode_trigrams(
        phrases.select("sector", F.explode(plain_words("phrase")).alias("word"))
    )
    sector_specific_trigrams = (
        phrase_trigrams.withColumn(
            "rivals", F.size(F.collect_set("sector").over(Window.partitionBy("triple")))
        )
        .filter(F.col("rivals") == 1)
        .withColumn("clues", F.count("*").over(Window.partitionBy("sector", "word")))
        .select("triple", "sector", F.col("word").alias("sector_word"), "clues")
    )
    # Add 1 to the denominator so that a single shared trigram cannot produce a match.
    return (
        _explode_trigrams(words)
        .join(materialize(sector_specific_trigrams), "triple")
        .groupBy("word", "sector", "sector_word", "clues")
        .agg((F.count("*") / (F.col("clues") + 1)).alias("match"))
        .filter(F.col("match") > _MIN_NAME_MATCH)
        .select("word", "sector", "match")
    )


def _explode_trigrams(words: DataFrame) -> DataFrame:
    """Deduplicate rows and explode each `word` into distinct trigrams (`triple`). A space marks the start of a word."""
    padded = F.concat(F.lit(" "), "word")
    trigrams = F.transform(
        F.sequence(F.lit(1), F.length("word") - 1),
        lambda start: F.substring(padded, start, 3),
    )
    return words.distinct().withColumn("triple", F.explode(F.array_distinct(trigrams)))
