"""Jobs that train, evaluate and apply sentiment models.

Unless documented otherwise, each job trains a classifier on word TF-IDF features to label Play
Store reviews as negative (0) or positive (1), saves the model as ``sentiment_<kind>`` and returns
the 25% holdout set with the model's outputs.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, size, when

from reviewmill.embeddings.pretrained import usable_word_vectors
from reviewmill.embeddings.training import saved_vectors
from reviewmill.functions import labels, text, times
from reviewmill.functions.keys import random_sort_key, is_holdout
from reviewmill.models import evaluation
from reviewmill.models.base import TextModel
from reviewmill.models.ensembles import Members, StackingEnsemble, VotingEnsemble
from reviewmill.models.experiment import (
    HoldoutExperiment,
    compare_models,
    evaluate_network,
    fit_network,
)
from reviewmill.models.features import TokenIds
from reviewmill.models.networks import NetworkConfig
from reviewmill.models.store import BASELINES, ModelStore, parse_model_versions
from reviewmill.operators.sampling import three_way_split
from reviewmill.plans.warehouse import REPORT_YEAR, Warehouse
from reviewmill.plans.warehouse_jobs import mart_sentiment_sample
from reviewmill.sources.stored import StoredTable
from reviewmill.text.lexicon import Lexicon
from reviewmill.text.reviews import graded_reviews, polar_reviews
from reviewmill.text.sequences import get_or_create_word_index
from reviewmill.workspace import (
    materialize,
    resolve_output_folder,
    map_concurrently,
    run_concurrently,
)

VOTING_MODELS = (
    "decision_tree",
    "random_forest",
    "logistic",
    "naive_bayes",
    "nearest_centroid",
    "linear_svm",
    "nearest_neighbours",
)
STACKING_MODELS = ("logistic", "naive_bayes", "nearest_centroid", "linear_svm")
BASELINE_ENSEMBLE = "baseline_voting"

NETWORKS = {
    "sentiment_lstm": NetworkConfig(
        learning_rate=0.01, lstm_units=64, embedding_dropout=0.2
    ),
    "sentiment_cnn": NetworkConfig(
        learning_rate=0.002,
        filter_widths=(2, 3, 4, 5, 6),
        hidden_units=128,
        text_dropout=0.1,
        hidden_dropout=0.2,
    ),
}
# Models saved by the two training jobs on the sampled mart, in voting order.
MART_BASELINES = {f"baseline_{kind}": kind for kind in VOTING_MODELS}
MART_NETWORKS = {"network_lstm": "lstm", "network_cnn": "cnn"}

_PREDICTIONS_SCHEMA = "review_id string, review string, sentiment string"


def build_word_experiment(
    reviews: DataFrame,
    key: str = "review_id",
    text_column: str = "review_text",
    classes: int = 2,
) -> HoldoutExperiment:
    """Build a holdout experiment on the word features of labelled reviews."""
    documents = reviews.withColumn("terms", text.feature_words(text_column))
    return HoldoutExperiment(documents, key, "words", classes)


def _train_and_score(
    spark: SparkSession, data_dir: str, output_dir: str | None, kind: str
) -> DataFrame:
    experiment = build_word_experiment(polar_reviews(spark, data_dir))
    model = experiment.fit(kind)
    ModelStore(spark, resolve_output_folder(spark, output_dir)).save(
        f"sentiment_{kind}", model
    )
    return experiment.score(model)


def sentiment_logistic(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train logistic regression and return each holdout review's positive-class probability."""
    return _train_and_score(spark, data_dir, output_dir, "logistic")


def sentiment_decision_tree(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a decision tree and score each holdout review by its leaf's positive-class fraction."""
    return _train_and_score(spark, data_dir, output_dir, "decision_tree")


def sentiment_random_forest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a 100-tree random forest and score each holdout review by its mean leaf probability."""
    return _train_and_score(spark, data_dir, output_dir, "random_forest")


def sentiment_linear_svm(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a linear support vector machine and return each holdout review's margin."""
    return _train_and_score(spark, data_dir, output_dir, "linear_svm")


def sentiment_nearest_centroid(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each holdout review's distance to the negative and positive class centroids."""
    return _train_and_score(spark, data_dir, output_dir, "nearest_centroid")


def sentiment_naive_bayes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train multinomial naive Bayes and return each holdout review's positive-class probability."""
    return _train_and_score(spark, data_dir, output_dir, "naive_bayes")


def sentiment_nearest_neighbours(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Classify each holdout review by a vote of its five nearest neighbours in the training set."""
    return _train_and_score(spark, data_dir, output_dir, "nearest_neighbours")


def sentiment_three_class(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train logistic regression on negative (0), neutral (1) and positive (2) reviews."""
    reviews = graded_reviews(spark, data_dir)
    experiment = build_word_experiment(reviews, classes=len(labels.SENTIMENT_NAMES))
    model = experiment.fit("logistic")
    ModelStore(spark, resolve_output_folder(spark, output_dir)).save(
        "sentiment_three_class", model
    )
    return experiment.score(model)


def _score_naive_bayes_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    experiment = build_word_experiment(polar_reviews(spark, data_dir))
    return experiment.score(experiment.fit("naive_bayes"))


def sentiment_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the naive Bayes confusion matrix on the holdout set."""
    return evaluation.confusion_matrix(
        _score_naive_bayes_holdout(spark, data_dir), classes=2
    )


def sentiment_class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report precision, recall, F1 and support of naive Bayes, per class and overall."""
    counts = evaluation.confusion_counts(_score_naive_bayes_holdout(spark, data_dir))
    return evaluation.class_report(counts)


def cleaning_variant_comparison(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare logistic regression on plain words, words without stop words and words with emoji."""
    reviews = materialize(polar_reviews(spark, data_dir))
    words = text.feature_words("review_text")
    stop_words = Lexicon.read(spark, data_dir, stem=False, formalise=False)
    variants = {
        "plain": reviews.withColumn("terms", words),
        "no_stop_words": stop_words.apply(
            reviews.select("review_id", "label", words.alias("words")), "review_id"
        ),
        "with_emoji": reviews.withColumn(
            "terms", concat(words, text.emoji("review_text"))
        ),
    }

    def fit_variant(documents: DataFrame) -> tuple[HoldoutExperiment, TextModel]:
        # Out-of-vocabulary terms are ignored, so "tokens" works for all three variants.
        experiment = HoldoutExperiment(documents, "review_id", "tokens")
        return experiment, experiment.fit("logistic")

    trials = dict(
        zip(variants, map_concurrently(spark, fit_variant, variants.values()))
    )
    return compare_models(
        trials, "variant", resolve_output_folder(spark, output_dir), "cleaning_variants"
    )


def train_sentiment_baselines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train seven baseline classifiers on the sampled mart, save them and compare their accuracy.

    They are saved as ``baseline_<kind>``, and together as the ensemble ``baseline_voting``. Metrics
    are computed after reloading the models from the model store.
    """
    output_dir = resolve_output_folder(spark, output_dir)
    experiment = _save_baselines(
        _build_labelled_sample(spark, data_dir, output_dir), output_dir
    )
    models = VotingEnsemble.load(
        ModelStore(spark, output_dir), BASELINE_ENSEMBLE
    ).members.models
    trials = {kind: (experiment, model) for kind, model in zip(BASELINES, models)}
    return compare_models(trials, "model", output_dir, "sentiment_baselines")


def _build_labelled_sample(
    spark: SparkSession, data_dir: str, output_dir: str
) -> DataFrame:
    sample = mart_sentiment_sample(spark, data_dir, output_dir)
    return sample.select(
        "review_key", "review", labels.polarity("rating").alias("label")
    )


def _save_baselines(sample: DataFrame, output_dir: str) -> HoldoutExperiment:
    experiment = build_word_experiment(sample, "review_key", "review")
    store = ModelStore(sample.sparkSession, output_dir)
    members = experiment.fit_and_save(store, "baseline", BASELINES)
    store.record(BASELINE_ENSEMBLE, {"members": members})
    return experiment


def train_sentiment_networks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    vectors: str = "cbow",
    saved_dir: str | None = None,
) -> DataFrame:
    """Train the LSTM and CNN on the sampled mart, using the saved word index and embeddings.

    The index and ``vectors`` ('cbow', 'skipgram' or 'subwords') are loaded from ``saved_dir``, by
    default the output folder, and are built only if missing. The networks are saved with the index
    as ``network_lstm`` and ``network_cnn``, alongside their losses and reports. Returns the
    reloaded models' predictions on the 20% test split, with per-review counts of tokens that have
    an id and tokens that have an embedding.
    """
    output_dir = resolve_output_folder(spark, output_dir)
    sample = _build_labelled_sample(spark, data_dir, output_dir)
    return _save_networks(
        sample, data_dir, output_dir, MART_NETWORKS, vectors, saved_dir
    )


def _save_networks(
    sample: DataFrame,
    data_dir: str,
    output_dir: str,
    names: Iterable[str],
    vectors: str = "cbow",
    saved_dir: str | None = None,
) -> DataFrame:
    spark, key, saved_dir = sample.sparkSession, "review_key", saved_dir or output_dir
    word_index, embeddings, documents = run_concurrently(
        spark,
        lambda: TokenIds.of(get_or_create_word_index(spark, data_dir, saved_dir)),
        lambda: saved_vectors(spark, data_dir, saved_dir, vectors),
        lambda: _with_tokens(
            three_way_split(sample, "label", key, seed=""), key, "review"
        ),
    )
    store = ModelStore(spark, output_dir)
    join_embeddings = partial(embeddings.join, on="term")

    def train_and_evaluate(name: str) -> DataFrame:
        config = NETWORKS[f"sentiment_{MART_NETWORKS[name]}"]
        model = fit_network(
            documents, key, "tokens", 2, config, join_embeddings, word_index
        )
        scored = evaluate_network(model, documents, key, store, name)
        return scored.withColumn("model", lit(MART_NETWORKS[name]))

    def count_encoded_tokens(encoder: TokenIds, count_column: str) -> DataFrame:
        encoded = encoder.encode(documents.filter(col("split_name") == "test"), key)
        return encoded.select(key, size("features").alias(count_column))

    embedded_index = TokenIds.of(
        materialize(word_index.vocabulary.join(embeddings, "term", "left_semi"))
    )
    scored = reduce(
        DataFrame.unionByName, map_concurrently(spark, train_and_evaluate, names)
    )
    scored = scored.join(count_encoded_tokens(word_index, "known_tokens"), key)
    return scored.join(
        count_encoded_tokens(embedded_index, "embedded_tokens"), key
    ).select(
        "model",
        key,
        "label",
        "known_tokens",
        "embedded_tokens",
        "probability",
        "predicted",
    )


def _load_ensemble_members(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    wanted: Mapping[str, int | None],
) -> Members:
    """Load the requested models, first training any missing sampled-mart baselines or networks."""
    store = ModelStore(spark, output_dir)
    missing_baselines = [
        MART_BASELINES[name] for name in store.absent(wanted) if name in MART_BASELINES
    ]
    missing_networks = [name for name in store.absent(wanted) if name in MART_NETWORKS]

    def train_baselines() -> None:
        if missing_baselines:
            build_word_experiment(sample, "review_key", "review").fit_and_save(
                store, "baseline", missing_baselines
            )

    def train_networks() -> None:
        if missing_networks:
            _save_networks(sample, data_dir, output_dir, missing_networks)

    if missing_baselines or missing_networks:
        sample = _build_labelled_sample(spark, data_dir, output_dir)
        run_concurrently(spark, train_baselines, train_networks)
    return Members.load(store, store.resolved(wanted))


def score_review_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    members: str = ",".join([*MART_BASELINES, *MART_NETWORKS]),
    first_year: int | None = None,
    last_year: int | None = None,
) -> DataFrame:
    """Score the review mart with a voting ensemble of saved models and persist the predictions.

    ``members`` lists model names with optional versions, as in 'first,second:3', and defaults to
    the seven baselines and both networks. The ensemble is saved as ``history_voting``. If no years
    are given, all reviews with text are scored, including those without a date. Rows already in
    the predictions table are not overwritten.
    """
    output_dir = resolve_output_folder(spark, output_dir)

    def load_reviews() -> DataFrame:
        year = F.year(times.utc_day("created_date")).alias("review_year")
        mart = Warehouse(spark, data_dir).review_texts.dropna(subset="review")
        mart = mart.select("review_id", "review", "rating", year)
        if first_year or last_year:
            mart = mart.filter(
                col("review_year").between(first_year or 0, last_year or 9999)
            )
        return materialize(mart)

    load_members = partial(
        _load_ensemble_members,
        spark,
        data_dir,
        output_dir,
        parse_model_versions(members),
    )
    member_models, reviews = run_concurrently(spark, load_members, load_reviews)
    ensemble = VotingEnsemble(member_models)
    ensemble.save(ModelStore(spark, output_dir), "history_voting")
    sentiment = col("predicted").cast("string").alias("sentiment")
    scored = ensemble.score(reviews, "review_id", "review")
    scored = materialize(scored.select(*reviews.columns, "member_supports", sentiment))
    table = StoredTable(
        spark, f"{output_dir}/mart/sentiment_history", _PREDICTIONS_SCHEMA
    )
    table.append_new(scored, ["review_id"])
    return scored


def persist_sentiment_predictions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    year: int = REPORT_YEAR,
    first_month: int = 9,
    ensemble: str = BASELINE_ENSEMBLE,
) -> DataFrame:
    """Score mart reviews from ``first_month`` to year end and append them to a predictions table.

    ``ensemble`` names a saved voting ensemble. It defaults to the baseline ensemble, which is
    trained first if missing from the output folder. Reviews already in the table are not rescored.
    Returns the stored predictions for those months.
    """
    output_dir = resolve_output_folder(spark, output_dir)
    store = ModelStore(spark, output_dir)

    def load_or_train_ensemble() -> VotingEnsemble:
        if ensemble == BASELINE_ENSEMBLE and not store.versions(ensemble):
            _save_baselines(
                _build_labelled_sample(spark, data_dir, output_dir), output_dir
            )
        return VotingEnsemble.load(store, ensemble)

    def load_reviews() -> DataFrame:
        mart = (
            Warehouse(spark, data_dir, year=year)
            .keep("app_dimension")
            .mart_year_reviews
        )
        period_reviews = mart.filter(
            col("created_date")
            >= times.timestamp_from_day_micros(date(year, first_month, 1))
        )
        return materialize(period_reviews.select("review_id", "review").dropna())

    voting_ensemble, reviews = run_concurrently(
        spark, load_or_train_ensemble, load_reviews
    )
    table = StoredTable(
        spark, f"{output_dir}/mart/sentiment_predictions", _PREDICTIONS_SCHEMA
    )
    scored = voting_ensemble.score(
        table.unseen(reviews, ["review_id"]), "review_id", "review"
    )
    table.append(scored.withColumn("sentiment", col("predicted").cast("string")))
    return table.read().join(reviews, "review_id", "left_semi")


def sentiment_voting_ensemble(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    with_networks: bool = False,
) -> DataFrame:
    """Score the holdout set with a voting ensemble that sums the saved models' support scores.

    Only members missing from the output folder are trained. ``with_networks`` adds an LSTM and a
    CNN, ``voting_lstm`` and ``voting_cnn``, whose training data excludes the holdout set.
    """
    store = ModelStore(spark, resolve_output_folder(spark, output_dir))
    reviews = materialize(polar_reviews(spark, data_dir).drop("score"))
    kind_by_name = {f"sentiment_{kind}": kind for kind in VOTING_MODELS}
    if missing := store.absent(kind_by_name):
        build_word_experiment(reviews).fit_and_save(
            store, "sentiment", map(kind_by_name.get, missing)
        )
    networks = ["voting_lstm", "voting_cnn"] if with_networks else []
    if missing := store.absent(networks):
        _save_voting_networks(spark, data_dir, store, reviews, missing)
    versions = store.resolved(dict.fromkeys([*kind_by_name, *networks]))
    ensemble = VotingEnsemble(Members.load(store, versions))
    ensemble.save(store, "sentiment_voting")
    holdout = reviews.filter(is_holdout("review_id"))
    return ensemble.score(holdout, "review_id", "review_text").drop("review_text")


def sentiment_stacking_ensemble(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a meta-model on the outputs of four sentiment models and score the holdout set."""
    store = ModelStore(spark, resolve_output_folder(spark, output_dir))
    experiment = build_word_experiment(polar_reviews(spark, data_dir))
    members = Members.load(
        store, experiment.fit_and_save(store, "sentiment", STACKING_MODELS)
    )
    ensemble = StackingEnsemble.fit(members, experiment.training.rows, "review_id")
    ensemble.save(store, "sentiment_stacking")
    return ensemble.score(experiment.test, "review_id")


def _with_tokens(
    split_reviews: DataFrame, key: str = "review_id", text_column: str = "review_text"
) -> DataFrame:
    terms = text.tokens(text_column).alias("terms")
    return materialize(split_reviews.select(key, "label", "split_name", terms))


def _fit_network(
    spark: SparkSession,
    data_dir: str,
    documents: DataFrame,
    name: str,
    classes: int = 2,
) -> TextModel:
    def join_embeddings(word_index: DataFrame) -> DataFrame:
        return word_index.join(usable_word_vectors(spark, data_dir), "term")

    return fit_network(
        documents, "review_id", "tokens", classes, NETWORKS[name], join_embeddings
    )


def _save_voting_networks(
    spark: SparkSession,
    data_dir: str,
    store: ModelStore,
    reviews: DataFrame,
    names: Iterable[str],
) -> None:
    """Train and save networks on the non-holdout reviews, reserving 20% for early stopping."""
    split = (
        when(is_holdout("review_id"), "test")
        .when(random_sort_key("review_id", 42) < "33", "valid")
        .otherwise("train")
    )
    documents = _with_tokens(reviews.withColumn("split_name", split))

    def train_and_save(name: str) -> None:
        config_name = name.replace("voting", "sentiment")
        store.save(name, _fit_network(spark, data_dir, documents, config_name))

    map_concurrently(spark, train_and_save, names)


def _run_network_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    name: str,
    with_neutral: bool,
) -> DataFrame:
    reviews = (graded_reviews if with_neutral else polar_reviews)(spark, data_dir)
    documents = _with_tokens(
        three_way_split(materialize(reviews), "label", "review_id", seed=42)
    )
    model = _fit_network(
        spark, data_dir, documents, name, classes=3 if with_neutral else 2
    )
    model_name = f"{name}_three_class" if with_neutral else name
    store = ModelStore(spark, resolve_output_folder(spark, output_dir))
    return evaluate_network(model, documents, "review_id", store, model_name)


def sentiment_lstm(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    with_neutral: bool = False,
) -> DataFrame:
    """Train an LSTM with pretrained embeddings and score a stratified 20% test split.

    ``with_neutral`` makes the labels negative (0), neutral (1) and positive (2).
    """
    return _run_network_job(spark, data_dir, output_dir, "sentiment_lstm", with_neutral)


def sentiment_cnn(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    with_neutral: bool = False,
) -> DataFrame:
    """Train a CNN with five filter widths and score a stratified 20% test split.

    ``with_neutral`` makes the labels negative (0), neutral (1) and positive (2).
    """
    return _run_network_job(spark, data_dir, output_dir, "sentiment_cnn", with_neutral)
