"""Read input tables as streams, run queries to completion and upsert their results by key."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, lit

from reviewmill.operators.ranking import get_top_n_per_group
from reviewmill.sources.folders import is_folder, glob_paths
from reviewmill.sources.stored import MergeOnReadTable, StoredTable
from reviewmill.sources.tables import SCHEMAS, read_table, table_path
from reviewmill.workspace import materialize, resolve_output_folder

BATCHES = 3
BATCH_BYTES_SETTING = "spark.reviewmill.stream.batchBytes"

_BATCH_BYTES = 1 << 30
_PART_ROWS = 250_000


class StreamJob:
    """A named streaming job that checkpoints to the output folder.

    Each run processes all available input and then stops. The next run with the same output folder
    resumes from the last committed batch, whether the previous run completed or was interrupted.
    """

    def __init__(self, spark: SparkSession, output_dir: str | None, name: str):
        self.spark = spark
        self.output_dir = resolve_output_folder(spark, output_dir)
        self.folder = f"{self.output_dir}/streams/{name}"

    def source(self, data_dir: str, table: str, batches: int = BATCHES) -> DataFrame:
        """Read an input table as a stream whose micro-batch size does not grow with the table.

        A folder is read incrementally as files arrive, with a byte limit per trigger. A single
        file is treated as a snapshot that may be overwritten: each run processes only the rows
        not seen by earlier runs, in at least ``batches`` micro-batches.
        """
        path = table_path(data_dir, table)
        reader = self.spark.readStream.schema(SCHEMAS[table])
        if is_folder(self.spark, path):
            batch_bytes = self.spark.conf.get(BATCH_BYTES_SETTING, str(_BATCH_BYTES))
            return reader.option("maxBytesPerTrigger", batch_bytes).parquet(path)

        input_dir = f"{self.folder}/input"
        parallelism = self.spark.sparkContext.defaultParallelism
        new_df = read_table(self.spark, data_dir, table)
        if existing_files := glob_paths(
            self.spark, f"{table_path(input_dir, table)}/part-*"
        ):
            new_df = materialize(
                new_df.exceptAll(read_table(self.spark, input_dir, table))
            )
        if not (existing_files and new_df.isEmpty()):
            writer = new_df.repartition(batches * parallelism).write.mode("append")
            writer.option("maxRecordsPerFile", _PART_ROWS).parquet(
                table_path(input_dir, table)
            )
        return reader.option("maxFilesPerTrigger", parallelism).parquet(
            table_path(input_dir, table)
        )

    def run(
        self, stream_df: DataFrame, handle_batch: Callable[[DataFrame, int], object]
    ) -> None:
        """Call ``handle_batch`` with each micro-batch's new or updated rows and its batch ID."""
        writer = stream_df.writeStream.outputMode("update").foreachBatch(handle_batch)
        checkpoint_dir = f"{self.folder}/progress"
        query = writer.trigger(availableNow=True).start(
            checkpointLocation=checkpoint_dir
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def keep_latest(
        self, changes_df: DataFrame, keys: Sequence[str], table: str
    ) -> DataFrame:
        """Run a streaming aggregation, upsert its updates into a table and return that table."""
        target_table = UpsertTable(
            self.spark, f"{self.output_dir}/{table}", changes_df, keys
        )
        self.run(changes_df, target_table.upsert)
        return target_table.read()


class UpsertTable(MergeOnReadTable):
    """A stored table with the schema of ``template_df`` that keeps the latest row per key.

    Upserting a batch is idempotent.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        template_df: DataFrame,
        keys: Sequence[str],
        fold_after: int = 32,
    ):
        def get_latest_records(df: DataFrame) -> DataFrame:
            return get_top_n_per_group(df, keys, [desc("batch_no")], 1, "rank").drop(
                "rank"
            )

        super().__init__(
            StoredTable(spark, path, _with_batch_number(template_df, 0).schema),
            get_latest_records,
            fold_after,
        )

    def upsert(self, changes_df: DataFrame, batch_id: int) -> None:
        self.add(_with_batch_number(changes_df, batch_id))

    def read(self) -> DataFrame:
        return super().read().drop("batch_no")


def _with_batch_number(df: DataFrame, batch_id: int) -> DataFrame:
    return df.withColumn("batch_no", lit(batch_id).cast("bigint"))
