"""Queries that run each operator on a full table in a data directory and summarise each row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    count,
    crc32,
    format_string,
    length,
    sha2,
    size,
    sort_array,
)

from reviewmill.llm.decontamination import find_contamination
from reviewmill.llm.documents import word_count
from reviewmill.llm.language import fit_language_model, identify_languages
from reviewmill.llm.lines import remove_repeated_lines
from reviewmill.llm.mixing import (
    resample_sources,
    repetition_rates,
    source_sizes,
    assign_weights_round_robin,
    with_best_seeds,
)
from reviewmill.llm.near_duplicates import near_duplicate_groups
from reviewmill.llm.quality import clean_lines, with_text_statistics
from reviewmill.llm.sentences import remove_repeated_passages
from reviewmill.llm.suffixes import remove_repeated_bytes
from reviewmill.llm.urls import (
    ALLOW,
    BLOCK,
    classify_urls,
    label_by_sites,
    mine_rules,
    site_rules,
)
from reviewmill.sources.tables import repartition_small_scan, table_path
from reviewmill.workspace import materialize

SOURCE_WEIGHTS = (5, 2, 1)
SITE_RULES = {
    "org/": ALLOW,
    "example.org/es/": BLOCK,
    "example.org/en/1": BLOCK,
    "com/fr/": ALLOW,
    "com/de/": BLOCK,
}


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table_name))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(read_corpus_table(spark, data_dir, "documents"))


def is_held_out() -> Column:
    """Check whether a document is in the 20% holdout set excluded from language model training."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % 5).eqNullSafe(0)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language with a model trained without the holdout set."""
    documents = read_documents(spark, data_dir)
    model = fit_language_model(documents.filter(~is_held_out()))
    predictions = identify_languages(documents, model)
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word and repetition counts, and whether it passes quality filters."""
    cleaned = clean_lines(with_text_statistics(read_documents(spark, data_dir)))
    return cleaned.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        (col("kept") & ~col("base_failed")).alias("kept"),
        size("removed_lines").cast("long").alias("n_removed_lines"),
        "lost_share",
    )


def compute_document_sizes(documents: DataFrame) -> DataFrame:
    """Return each document's ``source`` and ``size`` in words, materialised to avoid recounting."""
    return materialize(documents.select("doc_id", "source", word_count().alias("size")))


def build_mixture_plan(doc_sizes: DataFrame) -> DataFrame:
    """Compute the sampling ``rate`` and ``seed`` that bring each source to its target weight.

    ``doc_sizes`` is the output of ``compute_document_sizes``.
    """
    sources = assign_weights_round_robin(
        source_sizes(doc_sizes, col("size")), SOURCE_WEIGHTS
    )
    return with_best_seeds(repetition_rates(sources), doc_sizes, col("size"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample sources to their target weights and report the words sampled from each document."""
    doc_sizes = compute_document_sizes(read_documents(spark, data_dir))
    resampled = resample_sources(
        doc_sizes, build_mixture_plan(doc_sizes), col("seed"), list_unused=True
    )
    report_columns = ["doc_id", "size", "source_size", "target"]
    copy_counts = resampled.groupBy(*report_columns, "source").agg(
        count("copy").alias("copies")
    )
    sampled_words = (col("size") * col("copies")).alias("taken")
    return copy_counts.select(*report_columns, sampled_words, "copies", "source")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words in each document are covered by a 10-gram from a benchmark item."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    contamination = find_contamination(read_documents(spark, data_dir), benchmark)
    item_ids = array_join(sort_array(col("items").cast("array<string>")), ",")
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("items").cast("long").alias("n_items"),
        sha2(item_ids, 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate cluster."""
    groups = near_duplicate_groups(read_documents(spark, data_dir))
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with exact and near duplicates of earlier lines removed."""
    cleaned = remove_repeated_lines(read_documents(spark, data_dir))
    return cleaned.select("doc_id", "n_lines", "n_removed_lines", "text")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked, using site rule matches as training labels."""
    pages = read_corpus_table(spark, data_dir, "pages")
    rules = site_rules(spark, SITE_RULES)
    classified = classify_urls(pages, rules, mine_rules(label_by_sites(pages, rules)))
    tokens = array_join("rule_tokens", " ").alias("rule_tokens")
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", tokens, "confidence"
    )


def deduplicated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what remains of each document after removing repeated 200-byte substrings."""
    return remove_repeated_bytes(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept_bytes")).alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with previously seen sentence sequences removed."""
    return remove_repeated_passages(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_sentences",
        "n_removed_sentences",
        size("removed_spans").cast("long").alias("n_removed_spans"),
        "text",
    )
