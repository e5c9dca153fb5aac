"""A factorization machine (Rendle, ICDM 2010) over sets of terms, with a logistic output, fitted on the executors."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wagelens.session import register_pickle_by_value

register_pickle_by_value(__name__)

_FACTOR_INIT_SCALE = 0.01
# Initial step sizes for the bias, a weight with the default penalty and a factor, followed by the step size limits.
_BIAS_STEP = 0.1
_WEIGHT_STEP = 0.02
_FACTOR_STEP = 0.05
_LARGEST_FIRST_STEP, _LARGEST_STEP = 0.3, 1.0
# Roll back an epoch whose cost exceeds the best cost by this factor.
_BACKOFF_FACTOR = 10
# L1 and L2 penalties for weights and factors, before the per-term multiplier is applied.
_WEIGHT_PENALTIES = 0.1, 1.0
_FACTOR_PENALTIES = 2.0, 2.0
# With a lower multiplier, a single misclassified long text would update the factors of all its terms at once.
_MIN_FACTOR_MULTIPLIER = 0.5


@dataclass(frozen=True)
class FactorizationMachine:
    """Model log-odds as the sum of a bias, a weight per term present and a factor dot product per pair present.

    Examples are lists of distinct term ids. `parameters` has one column per term and a final column for the bias.
    Its first row holds the weights, and each remaining row holds one latent factor dimension.
    """

    parameters: np.ndarray

    @classmethod
    def constant(cls, terms: int, log_odds: float) -> "FactorizationMachine":
        """Create a bias-only model that predicts the same log-odds for every example."""
        return cls(np.append(np.zeros(terms), log_odds)[None])

    @property
    def bias(self) -> float:
        return self.parameters[0, -1]

    @property
    def weights(self) -> np.ndarray:
        return self.parameters[0, :-1]

    @property
    def factors(self) -> np.ndarray:
        return self.parameters[1:, :-1]

    def widened(self, terms: int, rank: int) -> "FactorizationMachine":
        """Return a copy with the weights zero-padded to `terms` entries and small random factors from a fixed seed."""
        parameters = np.random.default_rng(0).normal(
            0, _FACTOR_INIT_SCALE, (rank + 1, terms + 1)
        )
        parameters[0], parameters[:, -1] = 0, 0
        parameters[0, : len(self.weights)], parameters[0, -1] = self.weights, self.bias
        return FactorizationMachine(parameters)

    def predict(self, examples: pa.ListArray) -> np.ndarray:
        """Return the probability of label 1 for each example."""
        return _logistic(
            self._forward(*_get_sparse_indices(examples), len(examples))[0]
        )

    def loss_and_gradient(
        self, examples: DataFrame, margin: float = 0
    ) -> tuple[float, np.ndarray]:
        """Compute the log loss and gradient over `examples` (`terms`, `label`). Each task returns its partial sums."""

        def sum_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            if results := [
                self._backward(batch["terms"], batch["label"].to_numpy(), margin)
                for batch in batches
            ]:
                loss, gradient = map(sum, zip(*results))
                yield pa.record_batch(
                    {"loss": [loss], "gradient": [gradient.tobytes()]}
                )

        partials = (
            examples.select("terms", "label")
            .mapInArrow(sum_partition, "loss double, gradient binary")
            .collect()
        )
        gradient = sum(
            np.frombuffer(row.gradient).reshape(self.parameters.shape)
            for row in partials
        )
        gradient[1:] -= gradient[0] * self.parameters[1:]
        return sum(row.loss for row in partials), gradient

    def fitted(
        self, examples: DataFrame, penalties: np.ndarray, epochs: int, margin: float = 0
    ) -> "FactorizationMachine":
        """Train from this model for `epochs` on materialized `examples` (`terms`, `label`) and return the best model.

        The best model has the lowest log loss plus elastic-net penalty; `penalties` holds the per-term multipliers. The
        loss subtracts `margin` from the log-odds of positive examples. Updates use Rprop: steps follow the gradient's
        sign and grow while it is unchanged (Igel and Hüsken, Neurocomputing 2003), so few epochs are needed.
        The result does not depend on how the examples are partitioned.
        """
        rank = len(self.factors)
        multipliers = np.pad(
            [penalties, *[np.maximum(penalties, _MIN_FACTOR_MULTIPLIER)] * rank],
            [(0, 0), (0, 1)],
        )
        lasso, ridge = (
            np.array([_WEIGHT_PENALTIES, *[_FACTOR_PENALTIES] * rank]).T[:, :, None]
            * multipliers
        )
        params = self.parameters
        steps = np.full_like(self.parameters, _FACTOR_STEP)
        prev_signs = 0
        steps[0] = np.append(
            np.minimum(_WEIGHT_STEP / np.sqrt(penalties), _LARGEST_FIRST_STEP),
            _BIAS_STEP,
        )
        best_params = params
        best_gradient = None
        best_cost = np.inf
        for _ in range(epochs):
            loss, gradient = FactorizationMachine(params).loss_and_gradient(
                examples, margin
            )
            if (
                cost := loss + (lasso * np.abs(params) + ridge * params**2 / 2).sum()
            ) < best_cost:
                best_params = params
                best_gradient = gradient
                best_cost = cost
            elif cost > _BACKOFF_FACTOR * best_cost:
                params = best_params
                gradient = best_gradient
                steps = steps / 2
                prev_signs = 0
            reg_gradient = gradient + ridge * params
            signs = np.sign(reg_gradient + lasso * np.sign(params)) * (
                (params != 0) | (np.abs(reg_gradient) > lasso)
            )
            agreement = signs * prev_signs
            steps = np.minimum(
                steps * np.select([agreement > 0, agreement < 0], [1.2, 0.5], 1),
                _LARGEST_STEP,
            )
            prev_signs = signs * (agreement >= 0)
            new_params = params - prev_signs * steps
            params = np.where((new_params * params < 0) & (lasso > 0), 0, new_params)
        return FactorizationMachine(best_params)

    def _forward(
        self, rows: np.ndarray, terms: np.ndarray, batch_size: int
    ) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return the log-odds and per-dimension factor sums. Squaring a sum covers all pairs in linear time."""
        active = np.flatnonzero(self.factors.any(axis=0)[terms])
        sums = [
            np.bincount(rows[active], factor[terms[active]], batch_size)
            for factor in self.factors
        ]
        linear = self.weights - (self.factors**2).sum(axis=0) / 2
        return (
            self.bias
            + np.bincount(rows, linear[terms], batch_size)
            + sum(total**2 for total in sums) / 2,
            sums,
        )

    def _backward(
        self, examples: pa.ListArray, labels: np.ndarray, margin: float
    ) -> tuple[float, np.ndarray]:
        """Return the log loss and its gradient, before correcting the gradient for self-interactions."""
        rows, terms = _get_sparse_indices(examples)
        log_odds, sums = self._forward(rows, terms, len(examples))
        log_odds = log_odds - margin * labels
        errors = quantize_for_sum(_logistic(log_odds) - labels)
        gradient = np.zeros_like(self.parameters)
        for gradient_row, total in zip(gradient, [1, *sums]):
            gradient_row[:] = np.bincount(
                terms, quantize_for_sum(errors * total)[rows], len(gradient_row)
            )
        gradient[0, -1] = errors.sum()
        return (
            quantize_for_sum(np.logaddexp(0, log_odds) - labels * log_odds).sum(),
            gradient,
        )


def quantize_for_sum(values: np.ndarray) -> np.ndarray:
    """Round to 24 fractional bits, so that sums are exact and therefore independent of order."""
    return np.rint(values * 2.0**24) * 2.0**-24


def _get_sparse_indices(examples: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and term id of every term occurrence."""
    rows = np.arange(len(examples)).repeat(examples.value_lengths().to_numpy())
    return rows, examples.flatten().to_numpy().astype(np.intp)


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2
