"""Encoders that convert a document's ``terms`` into model input ``features``."""

import uuid
from abc import ABC, abstractmethod
from dataclasses import dataclass, field
from functools import cached_property
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, arrow_udf, inline

from reviewmill.models.matrices import Matrix
from reviewmill.operators.arrow import (
    SparseRows,
    flatten_list_column,
    build_list_column,
    to_sparse_rows,
)
from reviewmill.text.sequences import fit_word_index
from reviewmill.text.term_ids import TermIdEncoder
from reviewmill.text.tfidf import inverse_document_frequency
from reviewmill.text.vocabulary import rank_terms, compute_term_statistics

_SPARSE_VECTOR = "struct<indices: array<int>, values: array<double>>"


@dataclass(frozen=True, eq=False)
class Encoder(ABC):
    """Base class for encoders backed by a materialised vocabulary of ``size`` terms.

    Models that share an encoder have the same ``uid``.
    """

    vocabulary: DataFrame
    size: int
    uid: str = field(default_factory=lambda: uuid.uuid4().hex)

    @abstractmethod
    def encode(self, documents: DataFrame, key: str) -> DataFrame:
        """Replace ``terms`` with ``features``, ignoring out-of-vocabulary terms."""

    @cached_property
    def _ids(self) -> TermIdEncoder:
        return TermIdEncoder(self.vocabulary)


class TokenIds(Encoder):
    """Encode each document as a sequence of word index ids, preserving token order."""

    @classmethod
    def fit(cls, documents: DataFrame, max_vocab_size: int | None = None) -> Self:
        return cls.of(fit_word_index(documents, max_vocab_size))

    @classmethod
    def of(cls, word_index: DataFrame) -> Self:
        """Create an encoder from a word index with a 1-based ``term_id``."""
        return cls(word_index, word_index.count())

    def encode(self, documents: DataFrame, key: str) -> DataFrame:
        return self._ids.translate(documents, key).withColumnRenamed(
            "term_ids", "features"
        )


class TermCounts(Encoder):
    """Encode each document as a sparse term count vector: sorted ``indices`` and ``values``."""

    @classmethod
    def fit(cls, documents: DataFrame) -> Self:
        return cls.of(rank_terms(compute_term_statistics(documents), "doc_freq"))

    @classmethod
    def of(cls, vocabulary: DataFrame) -> Self:
        """Create an encoder from a vocabulary with a 0-based ``term_id``."""
        return cls(vocabulary, vocabulary.count())

    @property
    def width(self) -> int:
        return max(1, self.size)

    def encode(self, documents: DataFrame, key: str) -> DataFrame:
        width = self.width

        @arrow_udf(_SPARSE_VECTOR)
        def count_terms(id_lists: pa.Array) -> pa.Array:
            term_ids, lengths = flatten_list_column(id_lists)
            flat_idx = np.repeat(np.arange(len(lengths)) * width, lengths) + term_ids
            flat_idx, counts = np.unique(flat_idx, return_counts=True)
            return _to_sparse_structs(
                SparseRows(*np.divmod(flat_idx, width), counts * 1.0, len(lengths))
            )

        term_ids_df = self._ids.translate(documents, key)
        return term_ids_df.withColumn("features", count_terms("term_ids")).drop(
            "term_ids"
        )


class Tfidf(TermCounts):
    """Encode each document as an L2-normalised TF-IDF vector, using smoothed IDF."""

    @classmethod
    def fit(cls, documents: DataFrame, num_docs: int | None = None) -> Self:
        """Fit on materialised documents. Pass ``num_docs``, if known, to avoid counting them."""
        idf = inverse_document_frequency(
            documents.count() if num_docs is None else num_docs
        )
        return cls.of(
            rank_terms(compute_term_statistics(documents), "doc_freq").withColumn(
                "idf", idf
            )
        )

    def encode(self, documents: DataFrame, key: str) -> DataFrame:
        counts_df = super().encode(documents, key)
        return self._idf.score(
            counts_df, "features", _SPARSE_VECTOR, _apply_tfidf_weights
        )

    @cached_property
    def _idf(self) -> Matrix:
        """Each term's IDF weight and global id, since a task may use its own local term ids."""
        idf_df = self.vocabulary.select("term_id", F.array("idf", "term_id")).toDF(
            "row", "values"
        )
        return Matrix.of(idf_df, self.width, 2)


def _apply_tfidf_weights(counts: pa.Array, terms: np.ndarray) -> pa.Array:
    vectors = to_sparse_rows(counts)
    idf, term_ids = terms[vectors.indices].T
    values = vectors.values * idf
    values /= np.sqrt(np.bincount(vectors.rows, values * values))[vectors.rows]
    return _to_sparse_structs(vectors._replace(indices=term_ids, values=values))


def _to_sparse_structs(vectors: SparseRows) -> pa.Array:
    arrays = (vectors.indices.astype(np.int32), vectors.values)
    list_columns = [
        build_list_column(array, vectors.rows, vectors.count) for array in arrays
    ]
    return pa.StructArray.from_arrays(list_columns, ["indices", "values"])


def explode_features(df: DataFrame, *columns: str) -> DataFrame:
    """Explode sparse ``features`` into (``feature``, ``value``) rows, keeping ``columns``."""
    entries = inline(arrays_zip("features.indices", "features.values"))
    return df.select(*columns, entries.alias("feature", "value"))
