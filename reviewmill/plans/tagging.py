"""Ingest a manually completed tagging sheet and evaluate its topic assignments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    explode,
    lit,
    trim,
    when,
)

from reviewmill.models.evaluation import class_report, confusion_counts
from reviewmill.plans.topics import CONFIDENT_CONTRIBUTION, SHEET_COLUMNS, TOPICS
from reviewmill.sources.formats import build_delimited_format
from reviewmill.sources.stored import StoredTable
from reviewmill.sources.tables import SCHEMAS
from reviewmill.workspace import materialize, resolve_output_folder

TAGGED_SHEET_FORMAT = build_delimited_format(",", line_end=None)

# Manually edited cells can contain anything, so read every column as a string.
_RAW_SHEET_SCHEMA = ", ".join(f"{name} string" for name in SHEET_COLUMNS)
_NUMERIC_COLUMN_TYPES = {
    "document_no": "bigint",
    "score": "bigint",
    "dominant_topic": "bigint",
    "contribution": "double",
    "topic_tag": "bigint",
}


def score_tagged_sheet(
    spark: SparkSession, sheet_path: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest a completed ``topic_tagging_sheet`` and evaluate its topics against the manual tags.

    Records with a missing or invalid ``document_no``, or a tag that is neither empty nor a valid
    topic, are quarantined in ``rejected/tagged_reviews``. The rest are upserted into
    ``raw/tagged_reviews`` by ``document_no``. Returns a classification report for each ``scope``:
    'all' tagged records and the 'confident' subset.
    """
    output_dir = resolve_output_folder(spark, output_dir)
    raw_df = materialize(
        TAGGED_SHEET_FORMAT.reader(spark, _RAW_SHEET_SCHEMA).load(sheet_path)
    )
    tag = trim(coalesce("topic_tag", lit("")))
    has_document_no = col("document_no").try_cast("bigint").isNotNull()
    is_valid = tag.isin("", *map(str, range(TOPICS))) & has_document_no
    rejected_table = StoredTable(
        spark, f"{output_dir}/rejected/tagged_reviews", _RAW_SHEET_SCHEMA
    )
    rejected_table.append_new(raw_df.filter(~is_valid), raw_df.columns)

    casts = {
        name: col(name).try_cast(dtype) for name, dtype in _NUMERIC_COLUMN_TYPES.items()
    }
    valid_df = raw_df.filter(is_valid).withColumns(casts)
    tagged_table = StoredTable(
        spark, f"{output_dir}/raw/tagged_reviews", SCHEMAS["tagged_reviews"]
    )
    unchanged_df = tagged_table.read().join(valid_df, "document_no", "left_anti")
    tagged_table.replace(unchanged_df.union(valid_df.select(*unchanged_df.columns)))

    confident_scope = when(col("contribution") >= CONFIDENT_CONTRIBUTION, "confident")
    predictions_df = valid_df.dropna(subset=["topic_tag", "dominant_topic"]).select(
        explode(array_compact(array(lit("all"), confident_scope))).alias("scope"),
        col("topic_tag").alias("label"),
        col("dominant_topic").alias("predicted"),
    )
    return class_report(confusion_counts(predictions_df, ["scope"]), ["scope"])
