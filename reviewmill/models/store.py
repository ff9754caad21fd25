"""Save and load models by name and version.

``<name>/v<version>.json`` holds a model's metadata and points to its parameter and vocabulary
folders. It is written last, so an interrupted save does not create a version. Models trained
together share one copy of their vocabulary, and saving never modifies an earlier version.
"""

from __future__ import annotations

import json
import re
import threading
import uuid
from collections.abc import Iterable, Mapping

from pyspark.sql import SparkSession

from reviewmill.models.base import TextModel
from reviewmill.models.features import Encoder, TermCounts, Tfidf, TokenIds
from reviewmill.models.lda import Priors, TopicModel
from reviewmill.models.linear import (
    LinearSvm,
    LogisticRegression,
    NaiveBayes,
    NearestCentroid,
)
from reviewmill.models.matrices import Matrix
from reviewmill.models.neighbours import NearestNeighbours
from reviewmill.models.networks import NeuralClassifier
from reviewmill.models.trees import DecisionTree, RandomForest
from reviewmill.sources import folders
from reviewmill.sources.stored import StoredTable

# Classifiers trained on TF-IDF features, keyed by the names used in reports.
BASELINES = {
    "logistic": LogisticRegression,
    "decision_tree": DecisionTree,
    "random_forest": RandomForest,
    "linear_svm": LinearSvm,
    "nearest_centroid": NearestCentroid,
    "naive_bayes": NaiveBayes,
    "nearest_neighbours": NearestNeighbours,
}

_CLASSES = {
    cls.__name__: cls
    for cls in (*BASELINES.values(), NeuralClassifier, TermCounts, Tfidf, TokenIds)
}


def parse_model_versions(spec: str) -> dict[str, int | None]:
    """Read a list of saved models such as ``"first, second:3"``; no version means the newest."""
    entries = (entry.strip().partition(":") for entry in spec.split(","))
    return {name: int(version) if version else None for name, _, version in entries}


class ModelStore:
    """A versioned model store under an output folder."""

    def __init__(self, spark: SparkSession, output_dir: str):
        self.spark = spark
        self.output_dir = output_dir
        self.root = f"{output_dir}/models"
        self._vocabulary_lock = threading.Lock()

    def versions(self, name: str) -> list[int]:
        """Return the fully saved versions of a model, oldest first."""
        paths = folders.glob_paths(self.spark, f"{self.root}/{name}/v*.json")
        return sorted(int(re.search(r"/v(\d+)\.json$", path)[1]) for path in paths)

    def describe(self, name: str, version: int | None = None) -> dict:
        """Return the metadata for a model version, defaulting to the latest."""
        versions = self.versions(name)
        version = version or max(versions, default=None)
        if version not in versions:
            raise FileNotFoundError(
                f"{self.root} has no model {name!r} of version {version}"
            )
        path = f"{self.root}/{name}/v{version}.json"
        return json.loads(folders.read_text(self.spark, path))

    def absent(self, names: Iterable[str]) -> list[str]:
        """Return the model names that have no saved version."""
        return [name for name in names if not self.versions(name)]

    def resolved(self, requested: Mapping[str, int | None]) -> dict[str, int]:
        """Resolve the requested model versions, replacing ``None`` with the latest version."""
        return {
            name: self.describe(name, version)["version"]
            for name, version in requested.items()
        }

    def record(self, name: str, metadata: dict) -> int:
        """Write ``metadata`` as the next version of ``name`` and return that version."""
        version = max(self.versions(name), default=0) + 1
        text = json.dumps({"name": name, "version": version, **metadata}, indent=2)
        folders.write_text(self.spark, f"{self.root}/{name}/v{version}.json", text)
        return version

    def save(self, name: str, model: TextModel) -> int:
        parameter_folder = self.new_parameter_folder(name)
        metadata = {
            "term_rule": model.term_rule,
            "encoder": self._save_encoder(model.encoder),
            "classifier": type(model.classifier).__name__,
            "parameters": parameter_folder,
            "settings": model.classifier.save(
                self.spark, f"{self.root}/{parameter_folder}"
            ),
        }
        return self.record(name, metadata)

    def load(self, name: str, version: int | None = None) -> TextModel:
        metadata = self.describe(name, version)
        path = f"{self.root}/{metadata['parameters']}"
        classifier = _CLASSES[metadata["classifier"]].load(
            self.spark, path, metadata["settings"]
        )
        return TextModel(
            metadata["term_rule"], self._load_encoder(metadata["encoder"]), classifier
        )

    def save_topics(self, name: str, model: TopicModel, **scores: float | None) -> int:
        parameter_folder = self.new_parameter_folder(name)
        metadata = {
            "encoder": self._save_encoder(model.dictionary),
            "parameters": parameter_folder,
            "shape": model.weights.save(f"{self.root}/{parameter_folder}"),
            "priors": model.priors._asdict(),
            "word_bound": model.word_bound,
        }
        return self.record(name, metadata | scores)

    def load_topics(self, name: str, version: int | None = None) -> TopicModel:
        metadata = self.describe(name, version)
        weights = Matrix.load(
            self.spark, f"{self.root}/{metadata['parameters']}", metadata["shape"]
        )
        dictionary = self._load_encoder(metadata["encoder"])
        return TopicModel(
            dictionary, Priors(**metadata["priors"]), weights, metadata["word_bound"]
        )

    @staticmethod
    def new_parameter_folder(name: str) -> str:
        """Return a folder path, relative to the root, that is unique to this save attempt."""
        return f"{name}/parameters-{uuid.uuid4().hex}"

    def _vocabulary_table(self, uid: str) -> StoredTable:
        return StoredTable(self.spark, f"{self.root}/vocabularies/{uid}")

    def _save_encoder(self, encoder: Encoder) -> dict:
        with self._vocabulary_lock:
            self._vocabulary_table(encoder.uid).replace(encoder.vocabulary, "fitted")
        return {
            "kind": type(encoder).__name__,
            "size": encoder.size,
            "uid": encoder.uid,
        }

    def _load_encoder(self, metadata: dict) -> Encoder:
        vocabulary = self._vocabulary_table(metadata["uid"]).read()
        return _CLASSES[metadata["kind"]](vocabulary, metadata["size"], metadata["uid"])
