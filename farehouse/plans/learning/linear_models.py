"""Train linear models on weighted examples, persist them and use them for scoring.

Features are deliberately coarse. Trips with identical features are aggregated into one weighted
example, so trips are scanned once and the cost of a solver iteration is independent of trip count.
"""

from abc import ABC, abstractmethod
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farehouse.functions.measures import row_count
from farehouse.storage.location import Location
from farehouse.storage.scratch import materialize
from farehouse.storage.tables import (
    Namespace,
    current_version,
    next_version,
    new_pending_folder,
)

# L2 regularization strength, expressed as an equivalent number of trips.
_PRIOR_TRIPS = 2.0


@dataclass(frozen=True)
class Features:
    """Model features as named SQL expressions. ``numbers`` must never be null.

    Categorical features are hashed into ``slots`` buckets, so no vocabulary is fitted or stored.
    """

    numbers: Mapping[str, str]
    categories: Mapping[str, str]
    slots: int

    @property
    def columns(self) -> list[Column]:
        numeric_exprs = [
            f"DOUBLE({sql}) AS {name}" for name, sql in self.numbers.items()
        ]
        categorical_exprs = [
            f"ifnull(STRING({sql}), 'none') AS {name}"
            for name, sql in self.categories.items()
        ]
        return [F.expr(sql) for sql in numeric_exprs + categorical_exprs]

    def vectorize(self, df: DataFrame) -> DataFrame:
        """Add the ``features`` vector to a DataFrame that contains :attr:`columns`."""
        hasher = FeatureHasher(
            numFeatures=self.slots, inputCols=list(self.categories), outputCol="hashed"
        )
        assembler = VectorAssembler(
            inputCols=[*self.numbers, "hashed"], outputCol="features"
        )
        return assembler.transform(hasher.transform(df))


class StoredModel(ABC):
    """A model persisted in ``<namespace>/models/<name>``, with a new version per training run.

    An instance has no version until it is trained, unless ``reuse`` selects the latest saved one.
    """

    def __init__(
        self, namespace: Namespace, name: str, features: Features, reuse: bool = False
    ):
        self.folder = namespace.folder / "models" / name
        self.features = features
        self.version = current_version(self.folder) if reuse else None

    def train(self, trips_df: DataFrame, label: Column) -> None:
        """Fit and save a new model version, unless the training data is empty."""
        examples_df = materialize(self._examples(trips_df, label))
        (total_weight,) = examples_df.agg(F.sum("weight")).first()
        if total_weight is None:
            return
        estimator = self._estimator(
            weightCol="weight",
            regParam=_PRIOR_TRIPS / total_weight,
            standardization=False,
        )
        pending_dir = new_pending_folder(self.folder)
        estimator.fit(self.features.vectorize(examples_df)).save(pending_dir.path)
        self.version = next_version(self.folder)
        pending_dir.move_to(self.version)

    def score(self, trips_df: DataFrame) -> DataFrame:
        """Add the saved model's prediction as ``estimate``, or null if there is no version."""
        if self.version is None:
            return trips_df.withColumn("estimate", F.lit(None).cast("double"))
        features_df = self.features.vectorize(
            trips_df.select("*", *self.features.columns)
        )
        return self._estimates(self.version, features_df).selectExpr(
            *trips_df.columns, "estimate"
        )

    @abstractmethod
    def _examples(self, trips_df: DataFrame, label: Column) -> DataFrame:
        """Aggregate trips into examples with features, a ``label`` and a trip count ``weight``."""

    @abstractmethod
    def _estimator(self, **params: object) -> Estimator:
        """Create the estimator for this model type."""

    @abstractmethod
    def _estimates(self, version: Location, features_df: DataFrame) -> DataFrame:
        """Load a model version and add its prediction as ``estimate``."""


class ProbabilityModel(StoredModel):
    """Logistic regression model that predicts the probability that a boolean label is true."""

    def _examples(self, trips_df: DataFrame, label: Column) -> DataFrame:
        grouped = trips_df.groupBy(
            *self.features.columns, label.cast("double").alias("label")
        )
        return grouped.agg(row_count().alias("weight"))

    def _estimator(self, **params: object) -> Estimator:
        return LogisticRegression(family="binomial", tol=1e-5, **params)

    def _estimates(self, version: Location, features_df: DataFrame) -> DataFrame:
        scored_df = LogisticRegressionModel.load(version.path).transform(features_df)
        return scored_df.withColumn(
            "estimate", vector_to_array(F.col("probability"))[1]
        )


class MeanModel(StoredModel):
    """Linear regression model that predicts the mean of a numeric label."""

    def _examples(self, trips_df: DataFrame, label: Column) -> DataFrame:
        grouped = trips_df.groupBy(*self.features.columns)
        return grouped.agg(F.avg(label).alias("label"), row_count().alias("weight"))

    def _estimator(self, **params: object) -> Estimator:
        return LinearRegression(solver="normal", **params)

    def _estimates(self, version: Location, features_df: DataFrame) -> DataFrame:
        scored_df = LinearRegressionModel.load(version.path).transform(features_df)
        return scored_df.withColumnRenamed("prediction", "estimate")
