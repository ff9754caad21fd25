"""Model parameter matrices with one row per feature, for vocabularies of any size.

A matrix within the broadcast threshold is held in memory and broadcast. A larger one is stored as
a table, and each task receives only the rows for the features it uses. Both run the same NumPy
functions, so the choice affects the query plan but not the result. A derived matrix uses the same
representation as its source.
"""

from __future__ import annotations

import weakref
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Iterator
from contextlib import AbstractContextManager, contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.types import DataType, StructType

from reviewmill.models.shards import (
    PACKED_SHARD_SCHEMA,
    Shard,
    pack,
    task_count,
    unpack,
)
from reviewmill.operators.arrow import matrix_to_list_column, as_matrix, as_numbers
from reviewmill.workspace import Scratch, materialize

HELD_BYTES_SETTING = "spark.reviewmill.model.broadcastBytes"
ROWS = "row int, values array<double>"

_HELD_BYTES = 64 << 20
_SCORED_ROWS = 2_048

Transform = Callable[..., np.ndarray]
Visitor = Callable[[Iterator[tuple[Shard, np.ndarray]]], Iterator[pa.RecordBatch]]
Scorer = Callable[[pa.Array, np.ndarray], pa.Array]


def _fits_in_memory(spark: SparkSession, height: int, width: int) -> bool:
    return 8 * height * width <= int(
        spark.conf.get(HELD_BYTES_SETTING, str(_HELD_BYTES))
    )


class Matrix(ABC):
    """A ``height`` by ``width`` matrix. Transforms receive aligned row blocks of each operand."""

    def __init__(self, spark: SparkSession, height: int, width: int):
        self.spark = spark
        self.height = height
        self.width = width

    @staticmethod
    def of(df: DataFrame, height: int, width: int, widest: int = 0) -> Matrix:
        """Build a matrix from a DataFrame with the ``ROWS`` schema, zero-filling missing rows.

        ``widest`` is the maximum width of any derived matrix and is used in the size check.
        """
        if not _fits_in_memory(df.sparkSession, height, max(width, widest)):
            return StoredMatrix.filled(df, height, width)
        collected = df.select("row", "values").toArrow()
        values = np.zeros((height, width))
        values[as_numbers(collected["row"])] = as_matrix(collected["values"]).reshape(
            -1, width
        )
        return InMemoryMatrix(df.sparkSession, values)

    @staticmethod
    def uniform(spark: SparkSession, height: int, width: int, seed: int) -> Matrix:
        """Build a matrix of uniform random values in [0, 1), determined by seed and position."""

        def generate_rows(start_row: int, num_rows: int) -> np.ndarray:
            bit_generator = np.random.PCG64(seed).advance(start_row * width)
            return np.random.Generator(bit_generator).random((num_rows, width))

        def add_random_values(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                values = generate_rows(batch["row"][0].as_py(), batch.num_rows)
                yield batch.append_column("values", matrix_to_list_column(values))

        if _fits_in_memory(spark, height, width):
            return InMemoryMatrix(spark, generate_rows(0, height))
        return StoredMatrix(
            _row_numbers(spark, height).mapInArrow(add_random_values, ROWS),
            height,
            width,
        )

    def save(self, path: str) -> dict:
        """Write the matrix to a new Parquet directory and return the shape that ``load`` needs."""
        self.table().write.parquet(path)
        return {"height": self.height, "width": self.width}

    @staticmethod
    def load(spark: SparkSession, path: str, shape: dict) -> Matrix:
        return Matrix.of(spark.read.schema(ROWS).parquet(path), **shape)

    @abstractmethod
    def table(self) -> DataFrame:
        """Return the full matrix as a DataFrame with the ``ROWS`` schema."""

    @abstractmethod
    def map(self, func: Transform, *others: Matrix) -> Matrix:
        """Apply the row-wise transform ``func`` and return a new matrix."""

    @abstractmethod
    def sum(self, func: Transform, *others: Matrix) -> np.ndarray:
        """Apply ``func`` to each block of rows and sum the small arrays it returns."""

    @abstractmethod
    def visit(
        self,
        shards_df: DataFrame,
        num_tasks: int,
        visitor: Visitor,
        schema: StructType | str,
    ) -> AbstractContextManager[DataFrame]:
        """Run ``visitor`` on each task's shards, each paired with the matrix rows for its features.

        If a shuffle is needed, the packed shards are partitioned by ID across ``num_tasks`` tasks.
        """

    @abstractmethod
    def score(self, rows: DataFrame, name: str, kind: str, scorer: Scorer) -> DataFrame:
        """Set column ``name``, of DDL type ``kind``, to ``scorer(features, weights)``.

        The weights may be a subset of the matrix rows, with feature indices remapped to match.
        """


class InMemoryMatrix(Matrix):
    def __init__(self, spark: SparkSession, values: np.ndarray):
        super().__init__(spark, *values.shape)
        self.values = values

    def table(self) -> DataFrame:
        columns = {
            "row": np.arange(self.height, dtype=np.int32),
            "values": matrix_to_list_column(self.values),
        }
        return self.spark.createDataFrame(pa.table(columns), ROWS)

    def map(self, func: Transform, *others: InMemoryMatrix) -> Matrix:
        return InMemoryMatrix(self.spark, self.sum(func, *others))

    def sum(self, func: Transform, *others: InMemoryMatrix) -> np.ndarray:
        return np.asarray(
            func(self.values, *(other.values for other in others)), np.float64
        )

    @contextmanager
    def visit(
        self,
        shards_df: DataFrame,
        num_tasks: int,
        visitor: Visitor,
        schema: StructType | str,
    ) -> Iterator[DataFrame]:
        broadcast = self.spark.sparkContext.broadcast(self.values)

        def visit_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return visitor(
                (shard, broadcast.value[shard.ids]) for shard in unpack(batches)
            )

        try:
            yield shards_df.mapInArrow(visit_partition, schema)
        finally:
            broadcast.destroy()

    def score(self, rows: DataFrame, name: str, kind: str, scorer: Scorer) -> DataFrame:
        broadcast = self.spark.sparkContext.broadcast(self.values)

        @arrow_udf(kind)
        def score_udf(features: pa.Array) -> pa.Array:
            return scorer(features, broadcast.value)

        return rows.withColumn(name, score_udf("features"))


class StoredMatrix(Matrix):
    """A matrix backed by scratch files.

    The files are released on garbage collection, unless ``table`` or ``score`` has exposed them
    to a query plan.
    """

    def __init__(self, df: DataFrame, height: int, width: int):
        super().__init__(df.sparkSession, height, width)
        scratch = Scratch(df)
        self._rows, self._release = scratch.rows, weakref.finalize(
            self, scratch.release
        )
        self._release.atexit = False

    @classmethod
    def filled(cls, df: DataFrame, height: int, width: int) -> StoredMatrix:
        values = coalesce(col("values").cast("array<double>"), lit([0.0] * width))
        all_rows_df = _row_numbers(df.sparkSession, height).join(df, "row", "left")
        return cls(all_rows_df.select("row", values.alias("values")), height, width)

    def table(self) -> DataFrame:
        self._release.detach()
        return self._rows

    def map(self, func: Transform, *others: StoredMatrix) -> Matrix:
        def map_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                values = func(*map(as_matrix, batch.columns[1:])).astype(np.float64)
                yield pa.record_batch(
                    {"row": batch["row"], "values": matrix_to_list_column(values)}
                )

        width = self._on_no_rows(func, others).shape[1]
        return StoredMatrix(
            self._beside(others).mapInArrow(map_partition, ROWS), self.height, width
        )

    def sum(self, func: Transform, *others: StoredMatrix) -> np.ndarray:
        zeros = self._on_no_rows(func, others)

        def sum_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            total = sum(
                (func(*map(as_matrix, batch.columns[1:])) for batch in batches), zeros
            )
            yield pa.record_batch({"at": np.arange(total.size), "part": total.ravel()})

        partial_sums_df = self._beside(others).mapInArrow(
            sum_partition, "at long, part double"
        )
        totals = partial_sums_df.groupBy("at").sum("part").toArrow().sort_by("at")
        return as_numbers(totals[1]).reshape(zeros.shape)

    @contextmanager
    def visit(
        self,
        shards_df: DataFrame,
        num_tasks: int,
        visitor: Visitor,
        schema: StructType | str,
    ) -> Iterator[DataFrame]:
        """Send each task the deduplicated matrix rows it needs, followed by its shards in order."""
        width = self.width

        def pair_with_weights(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[tuple[Shard, np.ndarray]]:
            row_ids = [np.int32([])]
            weights = [np.zeros((0, width))]
            for batch in batches:
                if num_weight_rows := batch["shard"].null_count:
                    row_ids.append(as_numbers(batch["row"][:num_weight_rows]))
                    weights.append(as_matrix(batch["values"][:num_weight_rows]))
                for shard in unpack([batch[num_weight_rows:]]):
                    if len(row_ids) > 1:
                        row_ids = [np.concatenate(row_ids)]
                        weights = [np.concatenate(weights)]
                    yield shard, weights[0][np.searchsorted(row_ids[0], shard.ids)]

        assigned_df = shards_df.withColumn(
            "task", pmod("shard", lit(num_tasks)).cast("int")
        )
        required_rows_df = assigned_df.select(
            "task", explode("ids").alias("row")
        ).distinct()
        combined_df = assigned_df.unionByName(
            required_rows_df.join(self._rows, "row"), allowMissingColumns=True
        )
        sorted_df = combined_df.repartitionById(num_tasks, "task").sortWithinPartitions(
            "shard", "row"
        )
        yield sorted_df.mapInArrow(
            lambda batches: visitor(pair_with_weights(batches)), schema
        )

    def score(self, rows: DataFrame, name: str, kind: str, scorer: Scorer) -> DataFrame:
        def pack_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, batch.num_rows, _SCORED_ROWS):
                    yield pack(0, batch.slice(start, _SCORED_ROWS))

        def score_shards(
            shards_with_weights: Iterator[tuple[Shard, np.ndarray]],
        ) -> Iterator[pa.RecordBatch]:
            for shard, weights in shards_with_weights:
                result = scorer(shard.rows["features"], weights)
                yield pa.record_batch({"own": shard.rows["own"], "result": result})

        nested_df = rows.select(struct("*").alias("own"), "features")
        shards_df = nested_df.mapInArrow(pack_shards, PACKED_SHARD_SCHEMA)
        shard_id = xxhash64(monotonically_increasing_id())
        shards_df = materialize(shards_df.withColumn("shard", shard_id))
        schema = StructType([nested_df.schema["own"]]).add(
            "result", DataType.fromDDL(kind)
        )
        self._release.detach()
        with self.visit(
            shards_df, task_count(self.spark, shards_df.count()), score_shards, schema
        ) as scored_df:
            scored_row = col("own").withField(name, col("result"))
            return scored_df.select(scored_row.alias("own")).select("own.*")

    def _beside(self, others: Iterable[StoredMatrix]) -> DataFrame:
        joined_df = self._rows
        for index, other in enumerate(others):
            joined_df = joined_df.join(
                other._rows.toDF("row", f"values_{index}"), "row"
            )
        return joined_df

    def _on_no_rows(self, func: Transform, others: Iterable[Matrix]) -> np.ndarray:
        return np.asarray(
            func(*(np.zeros((0, matrix.width)) for matrix in (self, *others))), float
        )


def _row_numbers(spark: SparkSession, height: int) -> DataFrame:
    return spark.range(height).select(col("id").cast("int").alias("row"))
