"""Single-pass ridge regression on categorical and numeric features.

Spark aggregates the normal equations, whose size depends on feature cardinality rather than row count.
Predictions are native column expressions.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate, combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.functions.basics import look_up
from tripflow.session import get_shuffle_partitions


@dataclass(frozen=True)
class AdditiveModel:
    """Linear model: label = intercept + one effect per categorical feature + a slope times each numeric feature."""

    intercept: float
    effects: dict[str, list[float]]
    slopes: dict[str, float]
    label_mean: float
    explained_share: float

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        label: str,
        cardinalities: Mapping[str, int],
        numeric_cols: Sequence[str],
        prior_rows: float,
    ) -> "AdditiveModel":
        """Fit to non-null columns. ``cardinalities`` maps each zero-indexed categorical column to its level count.

        All rows have full weight. Each effect is shrunk towards zero by ``prior_rows`` zero-effect pseudo-observations.
        """
        *offsets, intercept_idx = accumulate(cardinalities.values(), initial=0)
        moments = _gram_matrix(
            df,
            dict(zip(cardinalities, offsets, strict=True)),
            intercept_idx,
            [*numeric_cols, label],
        )
        xtx, xty = moments[:-1, :-1], moments[:-1, -1]
        penalty = np.where(np.arange(len(xty)) < intercept_idx, prior_rows, 1e-6)
        observed = np.flatnonzero(xtx.diagonal())
        weights = np.zeros(len(xty))
        weights[observed] = np.linalg.solve(
            xtx[np.ix_(observed, observed)] + np.diag(penalty[observed]), xty[observed]
        )

        num_rows = max(xtx[intercept_idx, intercept_idx], 1)
        ss_total = moments[-1, -1] - xty[intercept_idx] ** 2 / num_rows
        ss_residual = moments[-1, -1] - 2 * weights @ xty + weights @ xtx @ weights
        *effects, (intercept, *slopes) = (
            part.tolist() for part in np.split(weights, [*offsets[1:], intercept_idx])
        )
        return cls(
            intercept=intercept,
            effects=dict(zip(cardinalities, effects, strict=True)),
            slopes=dict(zip(numeric_cols, slopes, strict=True)),
            label_mean=float(xty[intercept_idx] / num_rows),
            explained_share=float(1 - ss_residual / ss_total) if ss_total > 0 else 0.0,
        )

    def prediction(self) -> Column:
        """Return the prediction as an expression over the feature columns used in training."""
        effects = (look_up(values, name) for name, values in self.effects.items())
        return sum(
            [*effects, *(slope * F.col(name) for name, slope in self.slopes.items())],
            F.lit(self.intercept),
        )


def _gram_matrix(
    df: DataFrame,
    offsets: Mapping[str, int],
    intercept_idx: int,
    numeric_cols: list[str],
) -> np.ndarray:
    """Compute X'X, where X holds the one-hot features at their ``offsets``, a constant, then the numeric columns."""
    factors = ["1D", *numeric_cols]
    pairs = combinations_with_replacement(range(len(factors)), 2)
    moments = [
        F.expr(f"sum({factors[i]} * {factors[j]}) AS sum_{i}_{j}") for i, j in pairs
    ]
    group_moments = df.groupBy(*offsets).agg(*moments)

    # Each term is (column index in X, index into factors); categorical features use the constant factor.
    terms = [(f"{offset} + {name}", 0) for name, offset in offsets.items()]
    terms += [(intercept_idx + factor, factor) for factor in range(len(factors))]
    entries = ", ".join(
        f"struct(int({row}) AS row, int({column}) AS column, sum_{i}_{j} AS value)"
        for (row, i), (column, j) in combinations_with_replacement(terms, 2)
    )
    repartitioned = group_moments.repartition(
        get_shuffle_partitions(df.sparkSession), *offsets
    )
    entry_sums = (
        repartitioned.selectExpr(f"inline(array({entries}))")
        .groupBy("row", "column")
        .sum("value")
        .toArrow()
    )
    row, column, value = (values.to_numpy() for values in entry_sums.columns)
    gram = np.zeros((intercept_idx + len(factors),) * 2)
    gram[row, column] = gram[column, row] = value
    return gram
