"""All jobs in one place. Each takes a session and an input path, and returns a DataFrame."""

from reviewmill.plans.audits import (
    fact_key_coverage,
    release_review_summary,
    replay_daily_staging,
)
from reviewmill.plans.landing import (
    daily_delivery_check,
    delivered_files,
    export_play_review_files,
    landing_file_audit,
    load_ios_details,
    load_ios_reviews,
    load_play_details,
    load_play_reviews,
)
from reviewmill.plans.merge import merge_fetched_reviews
from reviewmill.plans.nightly import nightly_warehouse_run, warehouse_from_deliveries
from reviewmill.plans.profiling import (
    rating_distribution,
    review_length_quantiles_approx,
    review_length_summary,
    review_null_counts,
    sentiment_balanced_sample,
    stratified_three_way_split,
    vocabulary_size_approx,
)
from reviewmill.plans.sentiment import (
    cleaning_variant_comparison,
    persist_sentiment_predictions,
    score_review_history,
    sentiment_class_report,
    sentiment_cnn,
    sentiment_confusion_matrix,
    sentiment_decision_tree,
    sentiment_linear_svm,
    sentiment_logistic,
    sentiment_lstm,
    sentiment_naive_bayes,
    sentiment_nearest_centroid,
    sentiment_nearest_neighbours,
    sentiment_random_forest,
    sentiment_stacking_ensemble,
    sentiment_three_class,
    sentiment_voting_ensemble,
    train_sentiment_baselines,
    train_sentiment_networks,
)
from reviewmill.plans.staging_jobs import (
    backfill_play_reviews,
    default_versions_ios,
    default_versions_play,
    stage_ios_details,
    stage_ios_reviews,
    stage_play_details,
    stage_play_reviews,
)
from reviewmill.plans.tagging import score_tagged_sheet
from reviewmill.plans.topics import (
    dominant_topics,
    topic_accuracy_on_tags,
    topic_coherence,
    topic_model_sweep,
    topic_model_train,
    topic_summary,
    topic_tagging_sheet,
)
from reviewmill.plans.warehouse_jobs import (
    app_dimension,
    app_info_fact,
    current_app_details,
    current_reviews,
    load_date_dimension,
    load_time_dimension,
    mart_app_reviews,
    mart_sentiment_dataset,
    mart_sentiment_sample,
    mart_topic_reviews,
    mart_update_insight,
    mart_update_release,
    mart_year_reviews,
    query_warehouse,
    review_dimension,
    review_fact,
    user_dimension,
)
from reviewmill.streaming.loading import stream_load_play_reviews, stream_stage_reviews
from reviewmill.streaming.scoring import stream_score_sentiment
from reviewmill.streaming.tracking import (
    stream_app_releases,
    stream_daily_sentiment,
    stream_latest_reviews,
)
from reviewmill.text.corpus import (
    bag_of_words,
    export_processed_reviews,
    topic_corpus,
    topic_vocabulary,
)
from reviewmill.text.encoding import encode_new_reviews
from reviewmill.text.reviews import clean_review_text, review_tokens
from reviewmill.text.sequences import padded_sequences, word_index
from reviewmill.text.stages import prepare_with_custom_stages
from reviewmill.text.tfidf import tfidf_accent_folded, tfidf_weights

__all__ = [
    "app_dimension",
    "app_info_fact",
    "backfill_play_reviews",
    "bag_of_words",
    "clean_review_text",
    "cleaning_variant_comparison",
    "current_app_details",
    "current_reviews",
    "daily_delivery_check",
    "default_versions_ios",
    "default_versions_play",
    "delivered_files",
    "dominant_topics",
    "encode_new_reviews",
    "export_play_review_files",
    "export_processed_reviews",
    "fact_key_coverage",
    "landing_file_audit",
    "load_date_dimension",
    "load_ios_details",
    "load_ios_reviews",
    "load_play_details",
    "load_play_reviews",
    "load_time_dimension",
    "mart_app_reviews",
    "mart_sentiment_dataset",
    "mart_sentiment_sample",
    "mart_topic_reviews",
    "mart_update_insight",
    "mart_update_release",
    "mart_year_reviews",
    "merge_fetched_reviews",
    "nightly_warehouse_run",
    "padded_sequences",
    "persist_sentiment_predictions",
    "prepare_with_custom_stages",
    "query_warehouse",
    "rating_distribution",
    "release_review_summary",
    "replay_daily_staging",
    "review_dimension",
    "review_fact",
    "review_length_quantiles_approx",
    "review_length_summary",
    "review_null_counts",
    "review_tokens",
    "score_review_history",
    "score_tagged_sheet",
    "sentiment_balanced_sample",
    "sentiment_class_report",
    "sentiment_cnn",
    "sentiment_confusion_matrix",
    "sentiment_decision_tree",
    "sentiment_linear_svm",
    "sentiment_logistic",
    "sentiment_lstm",
    "sentiment_naive_bayes",
    "sentiment_nearest_centroid",
    "sentiment_nearest_neighbours",
    "sentiment_random_forest",
    "sentiment_stacking_ensemble",
    "sentiment_three_class",
    "sentiment_voting_ensemble",
    "stage_ios_details",
    "stage_ios_reviews",
    "stage_play_details",
    "stage_play_reviews",
    "stratified_three_way_split",
    "stream_app_releases",
    "stream_daily_sentiment",
    "stream_latest_reviews",
    "stream_load_play_reviews",
    "stream_score_sentiment",
    "stream_stage_reviews",
    "tfidf_accent_folded",
    "tfidf_weights",
    "topic_accuracy_on_tags",
    "topic_coherence",
    "topic_corpus",
    "topic_model_sweep",
    "topic_model_train",
    "topic_summary",
    "topic_tagging_sheet",
    "topic_vocabulary",
    "train_sentiment_baselines",
    "train_sentiment_networks",
    "user_dimension",
    "vocabulary_size_approx",
    "warehouse_from_deliveries",
    "word_index",
]
