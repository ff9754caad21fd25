"""Jobs that train and evaluate unsupervised topic models on the reviews."""

from __future__ import annotations

from itertools import permutations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    inline,
    lit,
    pmod,
    struct,
    xxhash64,
)

from reviewmill.functions.arrays import collect_ordered
from reviewmill.models.coherence import coherence
from reviewmill.models.evaluation import METRICS, class_metrics, safe_divide
from reviewmill.models.features import TermCounts
from reviewmill.models.lda import (
    KEYWORDS,
    PASSES,
    Priors,
    TopicModel,
    fit_topic_models,
    top_terms,
)
from reviewmill.models.store import ModelStore
from reviewmill.operators.ranking import with_global_row_number, get_top_n_per_group
from reviewmill.plans.profiling import sentiment_balanced_sample
from reviewmill.plans.warehouse import Warehouse
from reviewmill.text.corpus import (
    export_csv,
    preprocess_documents,
    load_preprocessed_reviews,
    load_preprocessed_tagged_reviews,
    topic_corpus,
)
from reviewmill.text.lexicon import Lexicon
from reviewmill.text.vocabulary import build_pruned_vocabulary
from reviewmill.workspace import (
    materialize,
    resolve_output_folder,
    create_local_dataframe,
)

TOPICS = 4
STARTS = 3
REVIEW_TOPICS = "review_topics"
CONFIDENT_CONTRIBUTION = 0.9
SHEET_COLUMNS = (
    "document_no review_id review_text score sentiment draw_no dominant_topic contribution "
    "keywords topic_tag"
).split()
SWEEP = (
    *((topics, "symmetric") for topics in range(2, 11)),
    (5, "sparse"),
    (5, "asymmetric"),
)


def _build_bags_of_words(corpus: DataFrame, vectorizer: TermCounts) -> DataFrame:
    """Return term counts for the documents with at least one in-vocabulary term.

    Materialize before filtering. Otherwise Spark would encode each document twice, once for the
    filter and once for the result, using two Python workers per core.
    """
    encoded_df = vectorizer.encode(corpus.select("review_id", "terms"), "review_id")
    return materialize(encoded_df).filter(F.size("features.indices") > 0)


def _fit_topic_model(
    corpus: DataFrame, vectorizer: TermCounts, priors: Priors, passes: int
) -> TopicModel:
    bow_df = _build_bags_of_words(corpus, vectorizer)
    return fit_topic_models(bow_df, "review_id", vectorizer, [priors], passes, STARTS)[
        0
    ]


def fit_review_topics(corpus: DataFrame, topics: int = TOPICS) -> TopicModel:
    """Fit a sparse-prior topic model to a materialized corpus using its pruned vocabulary."""
    return _fit_topic_model(
        corpus,
        TermCounts.of(build_pruned_vocabulary(corpus)),
        Priors.sparse(topics),
        PASSES,
    )


def get_valid_tagged_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the preprocessed reviews whose manual tag is a valid topic."""
    return load_preprocessed_tagged_reviews(spark, data_dir).filter(
        col("topic_tag").between(0, TOPICS - 1)
    )


def _compute_mean_coherences(
    corpus: DataFrame, terms_by_model: list[list[list[str]]]
) -> list[float | None]:
    """Compute each model's mean topic coherence from its top terms in one pass over the corpus."""
    unique_topics = list(
        {
            tuple(sorted(terms))
            for model_terms in terms_by_model
            for terms in model_terms
            if terms
        }
    )
    topics_df = create_local_dataframe(
        corpus.sparkSession,
        enumerate(unique_topics),
        "topic int, top_terms array<string>",
    )
    coherence_rows = coherence(
        corpus, "review_id", materialize(topics_df.coalesce(1))
    ).collect()
    scores = {unique_topics[row.topic]: row.coherence for row in coherence_rows}
    return [
        (
            float(np.mean([scores[tuple(sorted(terms))] for terms in model_terms]))
            if all(model_terms)
            else None
        )
        for model_terms in terms_by_model
    ]


def topic_model_train(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    topics: int = TOPICS,
    prior: str = "sparse",
    passes: int = PASSES,
    stem: bool = True,
    formalise: bool = True,
) -> DataFrame:
    """Fit and save a model on the topic mart's full vocabulary, and rank each topic's terms.

    ``prior`` is 'sparse', 'symmetric' or 'asymmetric'. The per-word likelihood bound and the
    coherence are saved with the model.
    """
    priors = Priors.named(prior, topics)
    mart_df = Warehouse(spark, data_dir).mart_topic_reviews.select(
        "review_id", "review"
    )
    lexicon = Lexicon.read(spark, data_dir, stem=stem, formalise=formalise)
    preprocessed_df = preprocess_documents(
        mart_df, "review_id", "review", lexicon, min_terms=0
    )
    corpus = materialize(preprocessed_df.select("review_id", "terms"))
    vectorizer = TermCounts.fit(corpus)
    model = _fit_topic_model(corpus, vectorizer, priors, passes)

    (mean_coherence,) = _compute_mean_coherences(corpus, [model.top_terms()])
    store = ModelStore(spark, resolve_output_folder(spark, output_dir))
    store.save_topics("mart_topics", model, coherence=mean_coherence)

    # Every topic includes every term, so the per-topic rank follows from the global row number.
    ordered_df = with_global_row_number(
        model.term_weights(), ["topic", desc("weight"), "term"], "term_rank"
    )
    rank = col("term_rank") % max(vectorizer.size, 1) + 1
    return ordered_df.withColumn("term_rank", rank.cast("int"))


def _with_topics(corpus: DataFrame, model: TopicModel) -> DataFrame:
    keywords = lit([", ".join(terms) for terms in model.top_terms()])[
        col("dominant_topic")
    ]
    return model.assign(corpus, "review_id").withColumn("keywords", keywords)


def dominant_topics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    topics: int = TOPICS,
) -> DataFrame:
    """Assign each review its topic distribution, dominant topic and that topic's keywords.

    The model is saved as ``review_topics`` and reloaded for inference. The assignments are also
    exported as CSV, alongside the preprocessed text.
    """
    output_dir = resolve_output_folder(spark, output_dir)
    corpus = materialize(topic_corpus(spark, data_dir))
    store = ModelStore(spark, output_dir)
    version = store.save_topics(REVIEW_TOPICS, fit_review_topics(corpus, topics))
    assignments_df = materialize(
        _with_topics(corpus, store.load_topics(REVIEW_TOPICS, version))
    )
    export_csv(
        assignments_df.drop("known_terms", "topic_shares"),
        output_dir,
        "dominant_topics",
    )
    return assignments_df.drop("review_processed")


def topic_tagging_sheet(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    size: int = 700,
    seed: int = 42,
) -> DataFrame:
    """Export the balanced sample with the saved model's topics as CSV for manual tagging.

    Sampled reviews with fewer than two terms are dropped, and ``topic_tag`` is left empty for the
    annotator; ``score_tagged_sheet`` ingests the completed sheet. A review's ``document_no`` is
    stable across sheets and fits a spreadsheet's numeric precision. If the output folder has no
    saved model, one is first fitted to all reviews.
    """
    output_dir = resolve_output_folder(spark, output_dir)
    store = ModelStore(spark, output_dir)
    if not store.versions(REVIEW_TOPICS):
        store.save_topics(
            REVIEW_TOPICS, fit_review_topics(load_preprocessed_reviews(spark, data_dir))
        )
    sample_df = sentiment_balanced_sample(spark, data_dir, size=size, seed=seed)
    preprocessed_df = preprocess_documents(
        sample_df, "review_id", "review_text", Lexicon.read(spark, data_dir)
    )
    sheet_df = _with_topics(
        preprocessed_df, store.load_topics(REVIEW_TOPICS)
    ).withColumns(
        {
            "document_no": pmod(xxhash64("review_id"), lit(10**15)),
            "topic_tag": lit(None).cast("bigint"),
        }
    )
    return export_csv(
        sheet_df.select(*SHEET_COLUMNS), output_dir, "topic_tagging_sheet"
    )


def topic_summary(
    spark: SparkSession, data_dir: str, topics: int = TOPICS
) -> DataFrame:
    """Summarise each topic: count of reviews it dominates, total weight and top three terms."""
    corpus = load_preprocessed_reviews(spark, data_dir)
    model = fit_review_topics(corpus, topics)
    summary_structs = (
        struct(
            lit(topic).alias("topic"),
            count_if(col("dominant_topic") == topic).alias("reviews"),
            coalesce(F.sum(col("topic_shares")[topic]), lit(0.0)).alias("total_weight"),
            count("*").alias("corpus_reviews"),
            lit(",\n".join(terms)).alias("top_terms"),
        )
        for topic, terms in enumerate(model.top_terms(3))
    )
    totals_df = model.assign(corpus, "review_id").agg(
        array(*summary_structs).alias("lines")
    )
    return totals_df.select(inline("lines"))


def topic_model_sweep(
    spark: SparkSession, data_dir: str, passes: int = PASSES
) -> DataFrame:
    """Fit models with 2 to 10 topics and several priors, and flag the most coherent one."""
    corpus = load_preprocessed_reviews(spark, data_dir)
    vectorizer = TermCounts.of(build_pruned_vocabulary(corpus))
    bow_df = _build_bags_of_words(corpus, vectorizer)
    candidate_priors = [Priors.named(prior, topics) for topics, prior in SWEEP]
    models = fit_topic_models(bow_df, "review_id", vectorizer, candidate_priors, passes)

    terms_by_model = top_terms(models)
    scores = _compute_mean_coherences(corpus, terms_by_model)
    best_index = 0 if None in scores else scores.index(max(scores))
    sizes = bow_df.count(), vectorizer.size
    rows = [
        (
            *SWEEP[i],
            *sizes,
            terms_by_model[i],
            model.word_bound,
            scores[i],
            i == best_index,
        )
        for i, model in enumerate(models)
    ]
    return create_local_dataframe(
        spark,
        rows,
        "topics int, prior string, documents bigint, vocabulary bigint, "
        "top_terms array<array<string>>, word_bound double, coherence double, best boolean",
    )


def topic_coherence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the coherence of the ten most frequent terms in each manually tagged topic."""
    tagged_df = materialize(load_preprocessed_tagged_reviews(spark, data_dir))
    term_counts_df = (
        tagged_df.dropna(subset="topic_tag")
        .select(col("topic_tag").alias("topic"), explode("terms").alias("term"))
        .groupBy("topic", "term")
        .count()
    )
    top_terms_df = get_top_n_per_group(
        term_counts_df, ["topic"], [desc("count"), "term"], KEYWORDS, "rank"
    )
    topics_df = top_terms_df.groupBy("topic").agg(
        collect_ordered("rank", "term").alias("top_terms")
    )
    coherence_df = coherence(tagged_df, "document_no", materialize(topics_df))
    return coherence_df.withColumnRenamed("topic", "topic_tag")


def match_topics_to_tags(contingency: np.ndarray) -> list[int]:
    """Map topics to tags one-to-one, maximising the sum of ``contingency[topic, tag]``."""
    topics = range(len(contingency))
    return list(
        max(permutations(topics), key=lambda tags: contingency[topics, tags].sum())
    )


def topic_accuracy_on_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the topic model against the manual tags, overall and for confident predictions."""
    model = fit_review_topics(load_preprocessed_reviews(spark, data_dir))
    tagged_df = get_valid_tagged_reviews(spark, data_dir)
    is_confident = (col("contribution") >= CONFIDENT_CONTRIBUTION).cast("int")
    grouped = model.assign(tagged_df, "document_no").groupBy(
        is_confident, "dominant_topic", "topic_tag"
    )
    contingency = np.zeros((2, TOPICS, TOPICS), int)
    for *indices, document_count in grouped.count().collect():
        contingency[*indices] = document_count

    contingency_by_scope = {"all": contingency.sum(axis=0), "confident": contingency[1]}
    topic_to_tag = match_topics_to_tags(contingency_by_scope["all"])
    confusion_df = create_local_dataframe(
        spark,
        [
            (scope, tag, topic_to_tag[topic], int(document_count))
            for scope, matrix in contingency_by_scope.items()
            for (topic, tag), document_count in np.ndenumerate(matrix)
        ],
        "scope string, label bigint, predicted bigint, reviews bigint",
    )
    scope_window = Window.partitionBy("scope")
    return class_metrics(confusion_df, ["scope"]).select(
        "scope",
        col("class").alias("topic_tag"),
        F.max("support").over(Window.partitionBy("class")).alias("tagged"),
        "support",
        "predicted",
        "hits",
        *METRICS,
        safe_divide(
            F.sum("hits").over(scope_window), F.sum("support").over(scope_window)
        ).alias("accuracy"),
    )
