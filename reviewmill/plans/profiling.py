"""Profile the reviews and create samples and dataset splits for modelling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    avg,
    col,
    count,
    count_if,
    explode,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnull,
    least,
    length,
    lit,
    map_from_arrays,
    percentile,
    percentile_approx,
    stddev_samp,
    struct,
    when,
)

from reviewmill.functions import labels, text
from reviewmill.operators.sampling import draw_positions, three_way_split
from reviewmill.sources.tables import read_table, repartition_small_scan
from reviewmill.text.reviews import (
    load_deduplicated_reviews,
    polar_reviews,
    review_texts,
)
from reviewmill.workspace import materialize, create_local_dataframe

PERCENTILES = (25, 50, 75, 90)


def count_missing_values(df: DataFrame) -> DataFrame:
    """Count nulls and empty strings per column, along with total and complete row counts."""

    def build_column_stats(col_name: str, data_type: str):
        is_empty = col(col_name) == "" if data_type == "string" else lit(False)
        return struct(
            lit(col_name).alias("column_name"),
            count("*").alias("row_count"),
            count(when(is_complete, 1)).alias("complete_rows"),
            count_if(isnull(col_name)).alias("null_count"),
            count_if(is_empty).alias("empty_count"),
        )

    is_complete = ~array_contains(array(*map(isnull, df.columns)), True)
    stats_df = df.agg(
        array(*(build_column_stats(*column) for column in df.dtypes)).alias("columns")
    )
    return stats_df.select(inline("columns"))


def review_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing values in each column of both raw review tables."""
    play_counts, ios_counts = (
        count_missing_values(read_table(spark, data_dir, table_name)).select(
            lit(table_name).alias("table_name"), "*"
        )
        for table_name in ("play_reviews", "ios_reviews")
    )
    return play_counts.unionByName(ios_counts)


def rating_distribution(
    spark: SparkSession, data_dir: str, threshold: int = 10_000
) -> DataFrame:
    """Return the review count and share of each rating that has enough reviews to sample from.

    For small tables, ``threshold`` is capped at 2% of all reviews.
    """
    counts = materialize(
        load_deduplicated_reviews(spark, data_dir).groupBy("score").count()
    )
    effective_threshold = least(
        lit(threshold), counts.agg(F.sum("count")).scalar() / 50
    )
    eligible_ratings = counts.filter(
        col("score").isNotNull() & (col("count") > effective_threshold)
    )
    return eligible_ratings.select(
        col("score").alias("rating"),
        labels.sentiment("score").alias("sentiment"),
        col("count").alias("reviews"),
        eligible_ratings.agg(F.sum("count")).scalar().alias("total"),
    ).withColumn("share", col("reviews") / col("total"))


def review_length_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize review lengths in characters and tokens, to help choose a sequence length.

    The quantiles are exact. They need one counter per distinct length, not one per review.
    """
    measures = {
        "characters": length(text.strip_tags("review_text")),
        "tokens": F.size(text.tokens("review_text")),
    }

    def build_summary_stats(measure: str):
        quantiles = percentile(measure, [percent / 100 for percent in PERCENTILES])
        return struct(
            lit(measure).alias("measure"),
            count("*").alias("reviews"),
            avg(measure).alias("mean_length"),
            stddev_samp(measure).alias("std_length"),
            F.min(measure).cast("bigint").alias("min_length"),
            *(
                quantiles[i].alias(f"p{percent}")
                for i, percent in enumerate(PERCENTILES)
            ),
            F.max(measure).cast("bigint").alias("max_length"),
        )

    lengths = review_texts(spark, data_dir).withColumns(measures)
    return lengths.agg(array(*map(build_summary_stats, measures)).alias("rows")).select(
        inline("rows")
    )


def _read_review_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    raw_reviews = read_table(spark, data_dir, "play_reviews").select(
        "app_name", "review_text"
    )
    return repartition_small_scan(raw_reviews.filter(col("review_text").isNotNull()))


def review_length_quantiles_approx(
    spark: SparkSession, data_dir: str, rank_error: float = 0.001
) -> DataFrame:
    """Estimate each app's quantiles of review length in tokens, without deduplicating reviews."""
    quantiles = percentile_approx(
        F.size(text.tokens("review_text")).cast("bigint"),
        [percent / 100 for percent in PERCENTILES],
        round(1 / rank_error),
    )
    app_quantiles = (
        _read_review_texts(spark, data_dir)
        .groupBy("app_name")
        .agg(count("*").alias("row_count"), quantiles.alias("quantiles"))
    )
    percentile_map = map_from_arrays(lit(list(PERCENTILES)), "quantiles")
    return app_quantiles.select(
        "*", explode(percentile_map).alias("percent", "token_length")
    ).select("app_name", "percent", "row_count", "token_length")


def vocabulary_size_approx(
    spark: SparkSession, data_dir: str, sketch_bits: int = 15
) -> DataFrame:
    """Estimate the number of distinct tokens per app and overall, without collecting them.

    Each app gets a HyperLogLog sketch (standard error 0.6% at 15 bits). The overall estimate comes
    from the union of those sketches, so the text is scanned only once.
    """
    app_sketches = (
        _read_review_texts(spark, data_dir)
        .select("app_name", explode(text.tokens("review_text")).alias("token"))
        .groupBy("app_name")
        .agg(
            count("*").alias("tokens"),
            hll_sketch_agg("token", sketch_bits).alias("sketch"),
        )
    )
    totals = app_sketches.rollup("app_name").agg(
        when(grouping("app_name") == 1, "all").otherwise("app").alias("scope"),
        F.sum("tokens").alias("tokens"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("distinct_tokens"),
    )
    # A rollup over empty input has no grand total row, but the report still needs one.
    zero_total_df = create_local_dataframe(spark, [("", "all", 0, 0)], totals.schema)
    return (
        totals.fillna("", "app_name")
        .unionByName(zero_total_df)
        .groupBy("scope", "app_name")
        .agg(*(F.max(name).alias(name) for name in ("tokens", "distinct_tokens")))
    )


def sentiment_balanced_sample(
    spark: SparkSession,
    data_dir: str,
    threshold: int = 100_000,
    size: int = 700,
    seed: int = 42,
) -> DataFrame:
    """Deterministically sample ``size`` reviews per frequent sentiment class for manual labelling.

    For small tables, ``threshold`` is capped at 2% of all reviews.
    """
    labelled_df = load_deduplicated_reviews(spark, data_dir).withColumn(
        "sentiment", labels.sentiment("score")
    )
    reviews = materialize(labelled_df)
    sampled_df = draw_positions(reviews, "sentiment", "review_id", seed, first=size)
    return sampled_df.filter(
        col("stratum_rows") > min(threshold, reviews.count() / 50)
    ).select(*reviews.columns, col("draw_no").cast("int"))


def stratified_three_way_split(
    spark: SparkSession, data_dir: str, seed: int = 42
) -> DataFrame:
    """Split the labelled reviews into training, validation and test sets, stratified by label."""
    reviews = materialize(polar_reviews(spark, data_dir).select("review_id", "label"))
    return three_way_split(reviews, "label", "review_id", seed)
