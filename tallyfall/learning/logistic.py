"""Logistic regression, fitted with Spark ML, persisted as a small table and scored as a column expression."""

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, avg, col, count, count_if, exp, expr

from tallyfall.functions.frames import create_small_dataframe
from tallyfall.sources.tables import Table


@dataclass(frozen=True)
class LogisticModel:
    """Fitted weights by feature, with the feature means and row counts of the training set."""

    intercept: float
    weights: dict[str, float]
    means: dict[str, float]
    observations: int
    positives: int

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        features: Sequence[str],
        label: str,
        ridge: float,
        tolerance: float = 1e-5,
    ) -> "LogisticModel":
        """Minimise the mean log loss plus ``ridge`` times the sum of the squared weights.

        ``df`` is scanned more than once and should be cached or materialized. If either class is missing,
        the result is an intercept-only model that predicts the smoothed positive rate for every row.
        """
        observations, positives, *averages = df.agg(
            count("*"), count_if(label), *map(avg, features)
        ).head()
        means = {
            name: average or 0.0
            for name, average in zip(features, averages, strict=True)
        }
        if not 0 < positives < observations:
            odds = (positives + 0.5) / (observations - positives + 0.5)
            return cls(
                math.log(odds),
                dict.fromkeys(features, 0.0),
                means,
                observations,
                positives,
            )
        examples = df.select(
            array_to_vector(array(*features)).alias("features"),
            col(label).cast("double").alias("label"),
        )
        model = LogisticRegression(
            regParam=2 * ridge, standardization=False, tol=tolerance, maxIter=200
        ).fit(examples)
        weights = dict(
            zip(features, model.coefficients.toArray().tolist(), strict=True)
        )
        return cls(model.intercept, weights, means, observations, positives)

    @classmethod
    def load(cls, table: Table) -> "LogisticModel":
        """Load the model most recently saved to the table."""
        rows = table.read().collect()
        weights, means = (
            {row["feature"]: row[column] for row in rows}
            for column in ("weight", "mean")
        )
        return cls(weights=weights, means=means, **table.notes())

    def save(self, table: Table) -> None:
        """Overwrite the table with one row per feature."""
        rows = [
            (name, weight, self.means[name]) for name, weight in self.weights.items()
        ]
        df = create_small_dataframe(
            table.spark, rows, "feature string, weight double, mean double"
        ).coalesce(1)
        table.replace(
            df,
            intercept=self.intercept,
            observations=self.observations,
            positives=self.positives,
        )

    def log_odds(self) -> Column:
        """Return the linear predictor for each row."""
        return (
            expr(
                " + ".join(
                    f"{weight!r}D * {name}" for name, weight in self.weights.items()
                )
            )
            + self.intercept
        )

    def probability(self) -> Column:
        """Return the predicted probability for each row."""
        return 1 / (1 + exp(-self.log_odds()))

    def effect(self, features: Iterable[str]) -> Column:
        """Return the contribution of the given features to the log odds, relative to their training means."""
        return expr(
            " + ".join(
                f"{self.weights[name]!r}D * ({name} - {self.means[name]!r}D)"
                for name in features
            )
        )
