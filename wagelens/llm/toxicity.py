"""Toxicity scoring with a factorization machine over hashed terms.

In addition to per-term weights, the model learns pairwise interactions, such as an insult combined with the mention
of a group, where neither term is toxic alone.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wagelens.frames import drop_nulls, create_literal_df
from wagelens.llm.corpus import null_to_empty, select_texts
from wagelens.llm.factorization import FactorizationMachine
from wagelens.llm.interactions import find_interacting_terms, sum_residuals_by_term
from wagelens.llm.terms import SIZE_TERM_IDS, get_term_indices
from wagelens.session import materialize, register_pickle_by_value, spread

register_pickle_by_value(__name__)

THRESHOLD = 0.5
# Chi-squared critical values for p = 0.01 and p = 5e-8.
SIGNIFICANT, SIGNIFICANT_PAIR = 6.63, 30.0

# A term with this G statistic gets the default regularization strength; higher values are penalized less.
_REFERENCE_G_STATISTIC = 12.0
_SIZE_TERM_G_STATISTIC = 40.0
_WEIGHT_PASSES, _FACTOR_PASSES = 12, 24
# Toxic examples are the minority class, which needs a larger margin to generalize (Cao et al., NeurIPS 2019).
_MARGIN = 4
# Cap the task count because each task in a training pass returns a model-sized array.
_MAX_TASKS = 32
_MODEL_SCHEMA = "terms array<long>, parameters array<array<double>>"


@dataclass(frozen=True)
class ToxicityModel:
    """A factorization machine and its vocabulary of hashed terms that predict the label, alone or in pairs."""

    vocabulary: pa.Array
    machine: FactorizationMachine

    def score(self, text_col: str = "text") -> Column:
        """Return the full text's toxicity probability, from 0 to 1 and biased high. Null or empty text has no terms."""
        machine = self.machine
        vocabulary = self.vocabulary

        def score_batch(texts: pa.Array) -> pa.Array:
            return pa.array(machine.predict(get_term_indices(texts, vocabulary)))

        return F.arrow_udf(score_batch, "double")(null_to_empty(text_col))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new Parquet directory so that later data can be scored with the same model."""
        row = self.vocabulary.tolist(), self.machine.parameters.tolist()
        create_literal_df(spark, [row], _MODEL_SCHEMA).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ToxicityModel":
        """Load a model written by `save`."""
        terms, parameters = spark.read.schema(_MODEL_SCHEMA).parquet(path).first()
        return cls(
            pa.array(terms, pa.int64()), FactorizationMachine(np.array(parameters))
        )


def fit_toxicity(
    docs_df: DataFrame,
    labels_df: DataFrame,
    max_examples: int = 50_000,
    rank: int = 8,
    min_evidence: float = SIGNIFICANT,
    min_pair_evidence: float = SIGNIFICANT_PAIR,
) -> ToxicityModel:
    """Train on up to `max_examples` full documents from `labels_df` (`doc_id`, `toxic`), sampled by id hash.

    Feature selection tests every term twice, with no cap on vocabulary size. First, a linear model is fitted on terms
    associated with either class by a G statistic of at least `min_evidence`. Its residuals are then searched for
    pairwise interactions that reach `min_pair_evidence`. Finally, weights and `rank` factors are fitted jointly for all
    selected terms. More significant terms are regularized less, as in the adaptive lasso (Zou, JASA 2006), and terms
    with no evidence stay at zero. Examples never leave the executors. With `rank=0` the model is a logistic regression.

    Label rows with a null or no matching document are ignored, and conflicting labels resolve to toxic. Documents that
    share an id are deduplicated to the lexicographically greatest text. Other columns are ignored. Unless both classes
    are present, every text gets the same score, which is 1/3 if there are no examples.
    """
    sample_df = _sample_labelled_docs(docs_df, labels_df, max_examples)
    num_examples, num_toxic = sample_df.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    log_odds = np.log((num_toxic + 0.5) / (num_examples - num_toxic + 1))
    if num_toxic in (0, num_examples):
        return ToxicityModel(
            pa.array([], pa.int64()), FactorizationMachine.constant(0, log_odds)
        )

    size_terms = dict.fromkeys(SIZE_TERM_IDS.tolist(), _SIZE_TERM_G_STATISTIC)
    linear_terms = _extend_vocabulary(
        size_terms,
        _select_significant_terms(sample_df, num_examples, num_toxic, min_evidence),
    )
    train_df = _encode_examples(sample_df, linear_terms)
    linear_model = FactorizationMachine.constant(len(linear_terms), log_odds).fitted(
        train_df, _compute_penalties(linear_terms), _WEIGHT_PASSES
    )
    residuals_df = sample_df.join(
        F.broadcast(_compute_residuals(train_df, linear_model)), "doc_id"
    )
    all_terms = _extend_vocabulary(
        linear_terms, find_interacting_terms(residuals_df, min_pair_evidence)
    )
    if len(all_terms) > len(linear_terms):
        train_df = _encode_examples(sample_df, all_terms)
    model = linear_model.widened(len(all_terms), rank).fitted(
        train_df, _compute_penalties(all_terms), _FACTOR_PASSES, _MARGIN
    )
    return ToxicityModel(pa.array(all_terms.keys(), pa.int64()), model)


def score_toxicity(docs_df: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's `doc_id`, toxicity `score` and `predicted` label.

    Texts are processed in chunks without truncation, and null text is treated as empty. Duplicate rows and null ids are
    scored normally, and a score of exactly 0.5 is toxic. Other columns are ignored, and empty input returns no rows.
    """
    scores_df = spread(select_texts(docs_df)).select(
        "doc_id", model.score().alias("score")
    )
    return scores_df.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def drop_toxic(docs_df: DataFrame, model: ToxicityModel) -> DataFrame:
    """Filter out rows that `score_toxicity` would label toxic, preserving all columns and avoiding a shuffle."""
    return docs_df.filter(model.score() < THRESHOLD)


def _sample_labelled_docs(
    docs_df: DataFrame, labels_df: DataFrame, max_examples: int
) -> DataFrame:
    """Return the `label` and `text` of each sampled `doc_id`, materialized so the corpus is scanned only once."""
    label = F.max(F.col("toxic").cast("boolean").cast("int")).alias("label")
    doc_labels_df = (
        drop_nulls(labels_df, "doc_id", "toxic").groupBy("doc_id").agg(label)
    )
    sample_df = materialize(
        doc_labels_df.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples)
    )
    joined_df = (
        select_texts(docs_df)
        .join(F.broadcast(sample_df), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.max("text").alias("text"))
    )
    return spread(materialize(joined_df))


def _select_significant_terms(
    sample_df: DataFrame, num_examples: int, num_toxic: int, min_evidence: float
) -> DataFrame:
    """Return each `term` that occurs in two or more examples with a G statistic (`evidence`) of at least `min_evidence`."""

    def compute_deviance(toxic: Column, clean: Column) -> Column:
        cells = [
            (toxic, num_toxic / num_examples),
            (clean, 1 - num_toxic / num_examples),
        ]
        return sum(
            F.when(n > 0, 2 * n * F.log(n / ((toxic + clean) * prior))).otherwise(0)
            for n, prior in cells
        )

    # With residuals of +1 and -1, a term's `above` and `below` sums are its toxic and clean example counts.
    counts_df = sum_residuals_by_term(
        sample_df.withColumn("residual", 2.0 * F.col("label") - 1)
    )
    toxic, clean = F.col("above"), F.col("below")
    g_statistic = compute_deviance(toxic, clean) + compute_deviance(
        num_toxic - toxic, num_examples - num_toxic - clean
    )
    return counts_df.filter((toxic + clean > 1) & (g_statistic >= min_evidence)).select(
        "term", g_statistic.alias("evidence")
    )


def _extend_vocabulary(
    term_scores: dict[int, float], terms_df: DataFrame
) -> dict[int, float]:
    """Append new terms to a vocabulary. Existing terms keep their index and take the higher score."""
    return term_scores | {
        term: max(score, term_scores.get(term, 0))
        for term, score in sorted(terms_df.collect())
    }


def _compute_penalties(term_scores: dict[int, float]) -> np.ndarray:
    return (
        _REFERENCE_G_STATISTIC / np.maximum([*term_scores.values()], SIGNIFICANT)
    ) ** 2


def _encode_examples(sample_df: DataFrame, term_scores: dict[int, float]) -> DataFrame:
    """Replace each text with its vocabulary indices (`terms`), materialized for reuse across training passes."""
    vocabulary = pa.array(term_scores.keys(), pa.int64())

    def encode_batch(texts: pa.Array) -> pa.Array:
        return get_term_indices(texts, vocabulary)

    terms = F.arrow_udf(encode_batch, "array<int>")("text").alias("terms")
    return materialize(sample_df.select("doc_id", "label", terms)).coalesce(_MAX_TASKS)


def _compute_residuals(train_df: DataFrame, model: FactorizationMachine) -> DataFrame:
    def predict_batch(terms: pa.Array) -> pa.Array:
        return pa.array(model.predict(terms))

    residual = F.col("label") - F.arrow_udf(predict_batch, "double")("terms")
    return materialize(train_df.select("doc_id", residual.alias("residual")))
