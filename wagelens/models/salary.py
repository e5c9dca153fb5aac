"""Predict the market salary for a job title, region and portal.

Log salary is modeled as the sum of four terms, each fitted to the residuals of the preceding terms:

- the overall level (intercept);
- the market, which is a region and portal pair;
- the occupation: a weighted mean of the title's word effects, favoring words with low salary variance;
- qualifiers: the additional effect of each word, such as "senior".

Word-level features let the model generalize to unseen titles. A term with no training data is zero.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagelens.frames import union_all
from wagelens.functions.salaries import MAX_SALARY, MIN_SALARY
from wagelens.functions.titles import plain_words
from wagelens.operators.titles import tokenize_titles
from wagelens.session import materialize
from wagelens.sources.store import TableStore

FEATURES = ["job_title", "region", "source"]

# Pseudo-counts that shrink each estimate toward zero, or a word's variance toward the overall variance.
_MARKET_PRIOR = 20
_OCCUPATION_PRIOR = 0.5
_VARIANCE_PRIOR = 2
_QUALIFIER_PRIOR = 20
# A word's weight is its inverse variance raised to this power, so a title's most informative word dominates.
_SHARPNESS = 4
_MIN_VARIANCE = 1e-6


@dataclass(frozen=True)
class SalaryModel:
    """The fitted terms: one row with the `level`, one row per market, and one row per word."""

    level: DataFrame
    markets: DataFrame
    words: DataFrame

    @classmethod
    def fit(cls, offers: DataFrame) -> "SalaryModel":
        """Fit the model on offers with plausible salaries. Each distinct title and market pair is one observation."""
        observations = offers.groupBy("job_title", _market_key()).agg(
            F.avg(F.log("salary_offer")).alias("log_salary")
        )
        observations = materialize(
            observations.select(
                "market", "log_salary", plain_words("job_title").alias("words")
            )
        )
        level = observations.agg(F.avg("log_salary").alias("level"))
        centered = observations.withColumn(
            "residual", F.col("log_salary") - level.scalar()
        )
        markets = materialize(
            centered.groupBy("market").agg(
                _shrunk_mean(_MARKET_PRIOR).alias("market_term")
            )
        )

        residual = F.col("residual") - F.col("market_term")
        title_stats = materialize(
            centered.join(markets, "market")
            .groupBy("words")
            .agg(
                F.count("*").alias("n"),
                F.sum(residual).alias("total"),
                F.sum(residual**2).alias("squares"),
            )
        )
        title_words = title_stats.withColumn("word", F.explode("words"))
        n, total = F.col("n"), F.col("total")
        overall_variance = title_stats.agg(F.sum("squares") / F.sum(n)).scalar()
        variance = (
            F.col("squares") - total**2 / n + overall_variance * _VARIANCE_PRIOR
        ) / (n - 1 + _VARIANCE_PRIOR)
        occupations = materialize(
            title_words.groupBy("word")
            .agg(*[F.sum(name).alias(name) for name in ("n", "total", "squares")])
            .select(
                "word",
                (total / (n + _OCCUPATION_PRIOR)).alias("occupation"),
                (F.greatest(variance, F.lit(_MIN_VARIANCE)) ** -_SHARPNESS).alias(
                    "weight"
                ),
            )
        )
        qualifiers = (
            title_words.join(occupations, "word")
            .groupBy("words", "n", "total")
            .agg(_occupation_term().alias("explained"))
            .withColumn("word", F.explode("words"))
            .groupBy("word")
            .agg(
                (
                    F.sum(total - n * F.col("explained"))
                    / (F.sum(n) + _QUALIFIER_PRIOR)
                ).alias("qualifier")
            )
        )
        return cls(level, markets, occupations.join(qualifiers, "word"))

    @classmethod
    def load(cls, store: TableStore) -> "SalaryModel":
        """Load a saved model from the store."""
        terms = store.read("salary_model")
        return cls(
            terms.filter(F.isnotnull("level")).select("level"),
            terms.filter(F.isnotnull("market")).select("market", "market_term"),
            terms.filter(F.isnotnull("word")).select(
                "word", "occupation", "weight", "qualifier"
            ),
        )

    def save(self, store: TableStore) -> None:
        """Store all terms in one table, so readers never mix terms from different model versions."""
        store.replace("salary_model", union_all([self.level, self.markets, self.words]))

    def predict(self, offers: DataFrame) -> DataFrame:
        """Add `predicted_salary`, which is null only if the training data was empty. Each title is scored once."""
        title_terms = (
            tokenize_titles(offers)
            .join(self.words, "word")
            .groupBy("job_title")
            .agg((_occupation_term() + F.sum("qualifier")).alias("title_term"))
        )
        log_salary = (
            self.level.scalar()
            + F.zeroifnull("market_term")
            + F.zeroifnull("title_term")
        )
        clipped_salary = F.least(
            F.greatest(F.exp("log_salary"), F.lit(MIN_SALARY)), F.lit(MAX_SALARY)
        )
        return (
            offers.withColumn("market", _market_key())
            .join(self.markets, "market", "left")
            .join(materialize(title_terms), "job_title", "left")
            .withColumn("log_salary", log_salary)
            .select(
                *offers.columns,
                F.when(F.isnotnull("log_salary"), clipped_salary).alias(
                    "predicted_salary"
                )
            )
        )


def _market_key() -> Column:
    """Build a null-safe string join key from the region and portal."""
    return F.to_json(F.array("region", "source")).alias("market")


def _shrunk_mean(pseudo_count: float) -> Column:
    return F.sum("residual") / (F.count("*") + pseudo_count)


def _occupation_term() -> Column:
    return F.sum(F.col("occupation") * F.col("weight")) / F.sum("weight")
