"""Shared classifier interfaces and helpers, and a model pairing a classifier with preprocessing."""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import dataclass
from typing import ClassVar, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count_if

from reviewmill.functions import text
from reviewmill.functions.arrays import argmax
from reviewmill.models.features import Encoder
from reviewmill.operators.arrow import matrix_to_list_column, as_matrix

# Tokenizers, keyed by the names recorded in saved models.
TERM_RULES = {
    "words": text.feature_words,
    "tokens": text.tokens,
    "prepared": lambda column: text.remove_single_letters(text.split_at_spaces(column)),
}


@dataclass(frozen=True, eq=False)
class TrainingSet:
    """Materialized rows with a unique ``key``, 0-based ``label`` and ``features`` below ``width``."""

    rows: DataFrame
    key: str
    width: int
    class_sizes: np.ndarray

    @classmethod
    def of(cls, rows: DataFrame, key: str, width: int, classes: int = 2) -> Self:
        counts = (count_if(col("label") == label) for label in range(classes))
        return cls(rows, key, width, np.array(rows.agg(*counts).first()))

    @property
    def classes(self) -> int:
        return len(self.class_sizes)

    @property
    def size(self) -> int:
        return int(self.class_sizes.sum())


class Classifier(ABC):
    """A fitted model over ``features``."""

    # The output column that an ensemble uses as a binary model's score for label 1.
    support: ClassVar[str] = "probability"

    @abstractmethod
    def score(self, rows: DataFrame) -> DataFrame:
        """Append the model's output columns, ending with ``predicted``."""

    @abstractmethod
    def save(self, spark: SparkSession, path: str) -> dict:
        """Write the model to a new directory and return the settings that ``load`` needs."""

    @classmethod
    @abstractmethod
    def load(cls, spark: SparkSession, path: str, settings: dict) -> Self:
        """Load a saved model."""


def with_class_probabilities(
    rows: DataFrame, probabilities: Column, classes: int
) -> DataFrame:
    """Add ``probability`` of label 1 (binary) or ``probabilities`` (multiclass), then ``predicted``."""
    if classes == 2:
        predicted = (col("probability") > 0.5).cast("int")
        return rows.withColumn("probability", probabilities[1]).withColumn(
            "predicted", predicted
        )
    scored = rows.withColumn("probabilities", probabilities)
    return scored.withColumn("predicted", argmax("probabilities"))


def softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def write_array(spark: SparkSession, array: np.ndarray, path: str) -> None:
    """Save parameters whose size depends on the model architecture, not on the vocabulary."""
    table = pa.table(
        {
            "row": np.arange(len(array), dtype=np.int32),
            "values": matrix_to_list_column(array),
        }
    )
    spark.createDataFrame(table).write.parquet(path)


def read_array(spark: SparkSession, path: str) -> np.ndarray:
    return as_matrix(spark.read.parquet(path).toArrow().sort_by("row")["values"])


@dataclass(frozen=True)
class TextModel:
    """A classifier with the tokenizer and vocabulary it was trained with."""

    term_rule: str
    encoder: Encoder
    classifier: Classifier

    def encode(self, documents: DataFrame, key: str, text_column: str) -> DataFrame:
        terms = TERM_RULES[self.term_rule](text_column)
        return self.encoder.encode(documents.withColumn("terms", terms), key)

    def score(self, documents: DataFrame, key: str, text_column: str) -> DataFrame:
        """Add the classifier's outputs to documents with a unique ``key`` and a text column."""
        return self.classifier.score(self.encode(documents, key, text_column)).drop(
            "features"
        )
