"""Predict an offer's region from its job title.

Titles often name a town. For each word, the model stores the region where it is advertised most and that
region's smoothed share. Prediction uses the title's highest-confidence word, falling back to the most frequent
region if all of its words are out of vocabulary.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wagelens.frames import union_all
from wagelens.functions.titles import plain_words
from wagelens.operators.tallies import FREQUENCY_COLUMN, row_count, count_by
from wagelens.operators.titles import tokenize_titles
from wagelens.session import materialize
from wagelens.sources.store import TableStore

# Smoothing pseudo-count per word, distributed across regions in proportion to their share of all offers.
_PRIOR_OFFERS = 10


@dataclass(frozen=True)
class RegionModel:
    """`verdicts` has a `predicted_region` and a `confidence` per `word`. The row with a null word is the default."""

    verdicts: DataFrame

    @classmethod
    def fit(cls, offers: DataFrame) -> "RegionModel":
        """Fit the model on offers with a title and a trusted region, or on a frequency table of such offers."""
        titles = count_by(offers, "job_title", "region")
        titles = materialize(
            titles.select(
                plain_words("job_title").alias("words"), "region", FREQUENCY_COLUMN
            )
        )
        overall_share = F.col(FREQUENCY_COLUMN) / titles.agg(row_count()).scalar()
        priors = materialize(
            count_by(titles, "region").select("region", overall_share.alias("share"))
        )
        offers_per_word = F.sum(FREQUENCY_COLUMN).over(Window.partitionBy("word"))
        smoothed_share = (F.col(FREQUENCY_COLUMN) + F.col("share") * _PRIOR_OFFERS) / (
            offers_per_word + _PRIOR_OFFERS
        )
        shares = (
            count_by(titles.withColumn("word", F.explode("words")), "word", "region")
            .join(priors, "region")
            .select("word", "region", smoothed_share.alias("share"))
        )
        top_region = F.max(
            F.struct(
                F.col("share").alias("confidence"),
                F.col("region").alias("predicted_region"),
            )
        )
        return cls(
            union_all([shares, priors])
            .groupBy("word")
            .agg(top_region.alias("best"))
            .select("word", "best.*")
        )

    @classmethod
    def load(cls, store: TableStore) -> "RegionModel":
        """Load a saved model from the store."""
        return cls(store.read("region_model"))

    def save(self, store: TableStore) -> None:
        """Store the model as a table."""
        store.replace("region_model", self.verdicts)

    def predict(self, offers: DataFrame) -> DataFrame:
        """Add `predicted_region` and `confidence`, which are null only if the training data was empty."""
        prediction = F.struct("confidence", "predicted_region")
        known_words = tokenize_titles(offers).join(self.verdicts, "word")
        title_predictions = known_words.groupBy("job_title").agg(
            F.max(prediction).alias("verdict")
        )
        default_prediction = (
            self.verdicts.filter(F.isnull("word")).select(prediction).scalar()
        )
        return (
            offers.join(materialize(title_predictions), "job_title", "left")
            .withColumn("verdict", F.coalesce("verdict", default_prediction))
            .select(*offers.columns, "verdict.predicted_region", "verdict.confidence")
        )
