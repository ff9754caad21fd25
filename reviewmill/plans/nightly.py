"""Orchestrate the nightly pipeline from raw tables to staging, dimensions, facts and marts."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from reviewmill.plans.landing import load_all_feeds
from reviewmill.plans.staging import ALL_DAYS, RunDateRange
from reviewmill.plans.warehouse import (
    REPORT_YEAR,
    Warehouse,
    get_table_layer,
    get_stored_table,
)
from reviewmill.sources.stored import StoredTable
from reviewmill.sources.tables import read_table
from reviewmill.workspace import resolve_output_folder, map_concurrently

# Tables within a step depend only on earlier steps and are written concurrently.
STEPS = (
    ("staged_reviews", "staged_details", "date_dimension", "time_dimension"),
    ("app_dimension", "review_dimension", "user_dimension"),
    ("review_fact", "app_info_fact", "mart_sentiment_dataset", "mart_topic_reviews"),
    (
        "mart_app_reviews",
        "mart_year_reviews",
        "mart_update_insight",
        "mart_update_release",
    ),
)


def nightly_warehouse_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_day: date | None = None,
    last_day: date | None = None,
    year: int = REPORT_YEAR,
) -> DataFrame:
    """Stage the date range, rebuild all dimensions, facts and marts, and return table row counts.

    Without a date range, the run is a full refresh, equivalent to running in an empty directory.
    A full refresh, or the first run in an output directory, also stages the backfill and default
    versions. Every write is tagged with the run label, and a run is logged only on completion, so
    retrying an interrupted call reuses the label and resumes with the missing tables.
    """
    output_dir = resolve_output_folder(spark, output_dir)
    return _run_pipeline(
        spark,
        data_dir,
        output_dir,
        RunDateRange.of(first_day, last_day),
        year,
        loaded={},
    )


def warehouse_from_deliveries(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_day: date | None = None,
    last_day: date | None = None,
    year: int = REPORT_YEAR,
) -> DataFrame:
    """Load the new files of all four feeds, then run the nightly pipeline on the raw tables.

    This runs end to end, from landing files to marts, and is resumable like the nightly run.
    """
    output_dir = resolve_output_folder(spark, output_dir)
    loaded = load_all_feeds(read_table(spark, data_dir, "landing_files"), output_dir)
    return _run_pipeline(
        spark, data_dir, output_dir, RunDateRange.of(first_day, last_day), year, loaded
    )


def _run_pipeline(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    date_range: RunDateRange,
    year: int,
    loaded: Mapping[str, DataFrame],
) -> DataFrame:
    run_log = StoredTable(spark, f"{output_dir}/reports/nightly_run")
    completed_runs = len(run_log.labels())
    run_label = f"run{completed_runs + 1}_{date_range}_{year}"
    with_migrations = not completed_runs or date_range == ALL_DAYS
    warehouse = Warehouse(
        spark,
        data_dir,
        output_dir,
        days=date_range,
        with_migrations=with_migrations,
        year=year,
        loaded=loaded,
    )
    publish = partial(warehouse.publish, label=run_label)
    sources, dimensions, facts, marts = STEPS

    map_concurrently(spark, publish, sources)
    if any(
        run_label not in get_stored_table(spark, output_dir, table_name).labels()
        for table_name in dimensions + facts
    ):
        warehouse.keep("current_reviews", "current_details")
    for step in (dimensions, facts, marts):
        map_concurrently(spark, publish, step)

    row_counts = (
        getattr(warehouse, table_name).select(
            lit(get_table_layer(table_name)).alias("layer"),
            lit(table_name).alias("table_name"),
            count("*").alias("row_count"),
        )
        for step in STEPS
        for table_name in step
    )
    return run_log.replace(reduce(DataFrame.unionByName, row_counts), run_label).read()
