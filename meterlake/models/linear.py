"""Regularised MLlib linear model over hashed categorical features, shared by the trip-level predictions."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.errors import ConvergenceError, DataError
from meterlake.logs import log
from meterlake.operators.labels import filter_valid
from meterlake.sources.scratch import materialize_with_metrics

# Feature hashing bounds the model size regardless of zone and vendor cardinality, and needs no indexing pass.
NUM_HASHED_FEATURES = 2**14
# Training should stop on tolerance. Reaching this limit is a convergence failure, and the model is not saved.
MAX_ITERATIONS = 1_000


@dataclass(frozen=True)
class ModelSpec:
    """A model specification, defined by SQL expressions over trip columns.

    The model estimates ``target`` for the valid trips that match ``scope``. The ``prediction`` expression converts
    the raw ``estimate`` into the column named by ``output``. Each value of each feature in ``categories`` gets a
    coefficient; null and unseen values have no effect. ``prior_trips`` is the L2 regularisation strength expressed
    as a number of average trips, and shrinks the coefficients of rare values towards zero. Set ``logistic`` for a
    boolean target.
    """

    scope: str
    target: str
    categories: Mapping[str, str]
    output: str
    prediction: str
    prior_trips: float
    logistic: bool = False

    def train(self, trips: DataFrame, path: str) -> None:
        """Fit the model and save it to ``path``, which must not already exist.

        Trips with identical features are pre-aggregated into weighted rows in a single scan, so the cost of each
        solver iteration is bounded by feature cardinality rather than by the number of trips.
        """
        labelled_df = self._described(trips).withColumn(
            "label", F.expr(self.target).cast("double")
        )
        weight = F.count("*").alias("weight")
        if self.logistic:
            weighted_df = labelled_df.groupBy(*self.categories, "label").agg(weight)
        else:
            weighted_df = labelled_df.groupBy(*self.categories).agg(
                F.avg("label").alias("label"), weight
            )
        weighted_df, metrics = materialize_with_metrics(
            weighted_df, trips=F.sum("weight")
        )
        if not metrics["trips"]:
            raise DataError(f"there are no trips to learn {self.output} from")

        estimator = (
            LogisticRegression(family="binomial")
            if self.logistic
            else LinearRegression(solver="l-bfgs")
        )
        estimator.setParams(
            weightCol="weight",
            regParam=self.prior_trips / metrics["trips"],
            standardization=False,
            maxIter=MAX_ITERATIONS,
            tol=1e-4,
        )
        model = estimator.fit(self._hashed(weighted_df))
        if model.summary.totalIterations >= MAX_ITERATIONS:
            raise ConvergenceError(
                f"the model of {self.output} did not converge in {MAX_ITERATIONS} iterations"
            )
        model.save(path)
        log.info(
            "learned %s from %d trips and stored the model in %s",
            self.output,
            metrics["trips"],
            path,
        )

    def predict(self, trips: DataFrame, path: str) -> DataFrame:
        """Score the valid trips in scope with the model saved at ``path``. Requires no shuffle."""
        features_df = self._hashed(self._described(trips))
        if self.logistic:
            scored_df = LogisticRegressionModel.load(path).transform(features_df)
            scored_df = scored_df.withColumn(
                "estimate", vector_to_array("probability")[1]
            )
        else:
            scored_df = (
                LinearRegressionModel.load(path)
                .setPredictionCol("estimate")
                .transform(features_df)
            )
        return scored_df.selectExpr(
            *trips.columns, f"{self.prediction} AS {self.output}"
        )

    def _described(self, trips: DataFrame) -> DataFrame:
        feature_exprs = (f"{sql} AS {name}" for name, sql in self.categories.items())
        return filter_valid(trips).filter(self.scope).selectExpr("*", *feature_exprs)

    def _hashed(self, rows: DataFrame) -> DataFrame:
        feature_columns = list(self.categories)
        hasher = FeatureHasher(
            numFeatures=NUM_HASHED_FEATURES,
            inputCols=feature_columns,
            categoricalCols=feature_columns,
        )
        return hasher.setOutputCol("features").transform(rows)
