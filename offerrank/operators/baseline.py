"""Logistic regression baseline, solved to full precision so that its scores depend only on the data.

MLlib's L-BFGS plateaus at about six digits of accuracy after roughly a hundred passes. With few features, Newton's
method converges fully in under ten passes, each a single aggregation whose size depends only on the feature count.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerrank.functions.values import typed_literal
from offerrank.operators.sampling import balanced_weight
from offerrank.schema import LABEL, SCORE
from offerrank.session import cached

MAX_ITERATIONS = 200
STEP_TOLERANCE = 1e-7


@dataclass(frozen=True)
class LogisticBaseline:
    """Logistic regression model. ``coefficients`` holds the intercept followed by one value per input column."""

    inputs: tuple[str, ...]
    coefficients: tuple[float, ...]

    @classmethod
    def fit(
        cls,
        features_df: DataFrame,
        input_cols: Sequence[str],
        class_counts: dict[int, int],
    ) -> "LogisticBaseline":
        """Minimize the summed class-balanced log loss plus the L2 penalty ``||w||^2 / 2``, excluding the intercept."""
        penalty = np.diag([0.0] + [1.0] * len(input_cols))
        accepted = np.zeros(len(penalty))
        accepted_loss = math.inf
        step = np.zeros(len(penalty))
        with cached(
            features_df.select(
                *input_cols, LABEL, balanced_weight(class_counts).alias("_weight")
            )
        ) as train_df:
            for _ in range(MAX_ITERATIONS):
                candidate = accepted + step
                loss, gradient, hessian = cls(
                    tuple(input_cols), tuple(candidate)
                )._derivatives(train_df)
                loss += candidate @ penalty @ candidate / 2
                if loss > accepted_loss * (1 + 1e-10):
                    step /= 2
                    continue
                accepted, accepted_loss = candidate, loss
                step = -np.linalg.solve(
                    hessian + penalty, gradient + penalty @ candidate
                )
                # Test convergence on the change in margins, which stays well defined when features are collinear.
                if step @ hessian @ step <= STEP_TOLERANCE**2 * hessian[0, 0]:
                    return cls(tuple(input_cols), tuple(accepted + step))
        raise ArithmeticError(
            f"The logistic baseline did not converge in {MAX_ITERATIONS} passes"
        )

    def with_score(self, features_df: DataFrame) -> DataFrame:
        """Add the predicted probability of the positive class."""
        return (
            self._with_margin(features_df)
            .withColumn(SCORE, F.expr("1 / (1 + exp(-_margin))"))
            .drop("_margin")
        )

    @property
    def _terms(self) -> list[str]:
        return ["1", *self.inputs]

    def _with_margin(self, features_df: DataFrame) -> DataFrame:
        """Add ``_margin``. The coefficients are one array literal, so every pass reuses the same generated code."""
        margin_sql = " + ".join(
            f"_coefficients[{i}] * {term}" for i, term in enumerate(self._terms)
        )
        with_coefficients_df = features_df.withColumn(
            "_coefficients", typed_literal(self.coefficients, "array<double>")
        )
        return with_coefficients_df.selectExpr(
            "* EXCEPT (_coefficients)", f"{margin_sql} AS _margin"
        )

    def _derivatives(self, train_df: DataFrame) -> tuple[float, np.ndarray, np.ndarray]:
        """Compute the unregularized loss, its gradient and its Hessian."""
        terms = self._terms
        upper_indices = np.triu_indices(len(self._terms))
        per_row_df = self._with_margin(train_df).selectExpr(
            *self.inputs,
            "1 / (1 + exp(-_margin)) AS _p",
            f"_weight * (greatest(_margin, 0) + log1p(exp(-abs(_margin))) - {LABEL} * _margin) AS _loss",
            f"_weight * (_p - {LABEL}) AS _slope",
            "_weight * _p * (1 - _p) AS _bend",
        )
        loss, gradient, hessian_upper = per_row_df.selectExpr(
            "sum(_loss)",
            f"array({', '.join(f'sum(_slope * {term})' for term in terms)})",
            f"array({', '.join(f'sum(_bend * {terms[i]} * {terms[j]})' for i, j in zip(*upper_indices, strict=True))})",
        ).first()
        hessian = np.zeros((len(terms), len(terms)))
        hessian[upper_indices] = hessian.T[upper_indices] = hessian_upper
        return loss, np.array(gradient), hessian
