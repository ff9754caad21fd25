"""Text classification by k-nearest neighbours voting."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, greatest, lit, size, struct

from reviewmill.models.base import Classifier, TrainingSet, with_class_probabilities
from reviewmill.operators.ranking import get_top_n_per_group
from reviewmill.operators.sparse_search import fingerprint, with_nearest
from reviewmill.workspace import materialize

# Recall is estimated on a sample, so allow for sampling error to reach 90% over all rows.
RECALL = 0.93


@dataclass(frozen=True, eq=False)
class NearestNeighbours(Classifier):
    """Outputs the keys of the top ``count`` training rows by dot product as ``neighbours``.

    Duplicates add no cost: at most ``count`` rows with identical features can be returned, so the
    rest are dropped. The search is exact if the rows can be broadcast; otherwise it is approximate
    and targets ``RECALL``.
    """

    examples: DataFrame
    count: int
    classes: int

    @classmethod
    def fit(cls, training: TrainingSet, count: int = 5) -> Self:
        fingerprinted_df = training.rows.withColumn("_vector", fingerprint("features"))
        candidates_df = get_top_n_per_group(
            fingerprinted_df, ["_vector"], [training.key], count, "_copy"
        )
        neighbour = struct(col(training.key).alias("key"), "label").alias("neighbour")
        return cls(
            materialize(candidates_df.select(neighbour, "features")),
            count,
            training.classes,
        )

    def score(self, rows: DataFrame) -> DataFrame:
        nearest_df = with_nearest(rows, self.examples, self.count, RECALL)
        neighbours_df = nearest_df.withColumn("neighbours", col("nearest.key"))

        def vote_fraction(label: int) -> Column:
            votes = size(F.filter("nearest.label", lambda vote: vote == label))
            return votes / greatest(size("nearest"), lit(1))

        probabilities = array(*map(vote_fraction, range(self.classes)))
        return with_class_probabilities(
            neighbours_df, probabilities, self.classes
        ).drop("nearest")

    def save(self, spark: SparkSession, path: str) -> dict:
        self.examples.write.parquet(path)
        return {"count": self.count, "classes": self.classes}

    @classmethod
    def load(cls, spark: SparkSession, path: str, settings: dict) -> Self:
        return cls(spark.read.parquet(path), **settings)
