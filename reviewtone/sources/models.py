"""Model persistence. Each model is one Parquet row, so any table of such rows can serve as a registry."""

from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from functools import cached_property

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.feature import HashingTF, IDFModel, StopWordsRemover, Tokenizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from reviewtone import storage
from reviewtone.frames import create_local_df, union_all
from reviewtone.functions.labels import CLASS_NAMES, LABEL_ENCODINGS
from reviewtone.functions.text import ENGLISH_STOP_WORDS
from reviewtone.model import MAX_BUCKETS, SentimentModel, validate_num_features
from reviewtone.operators.scoring import as_mllib_classifier
from reviewtone.schemas import MODEL_SCHEMA
from reviewtone.sources.batches import Snapshots
from reviewtone.sources.tables import read_table

MAX_MODELS_AT_ONCE = 16
_WEIGHTS = tuple(f"weights_{name}" for name in CLASS_NAMES)


class ModelNotFoundError(LookupError):
    """There is no saved model under the given name or path."""


class ModelRegistry:
    """A table of saved models. Weights are loaded lazily, for a bounded number of models at a time."""

    def __init__(self, table: DataFrame, max_buckets: int = MAX_BUCKETS):
        self.table = table
        self.max_buckets = max_buckets

    @classmethod
    def in_folder(cls, spark: SparkSession, data_dir: str) -> "ModelRegistry":
        """Create a registry from the ``saved_models`` table in ``data_dir``."""
        return cls(read_table(spark, data_dir, "saved_models"))

    @cached_property
    def entries(self) -> list[dict]:
        """The name, deployment time and feature count of each model, oldest first. Does not read weights."""
        metadata = (
            self.table.select("model_name", "saved_at", "num_features")
            .toArrow()
            .to_pylist()
        )
        return sorted(
            metadata, key=lambda entry: (entry["saved_at"], entry["model_name"])
        )

    def schedule(self) -> list[tuple[datetime, str]]:
        """Return the deployment time and name of each model."""
        return [(entry["saved_at"], entry["model_name"]) for entry in self.entries]

    def get(self, name: str) -> SentimentModel:
        """Load a single model by name."""
        models = self.load([name])
        if not models:
            raise ModelNotFoundError(f"There is no saved model named {name!r}.")
        return models[0]

    def load(self, names: Sequence[str]) -> list[SentimentModel]:
        """Load the models with the given names."""
        return models_from_rows(self.table.filter(col("model_name").isin(list(names))))

    def groups(self) -> list[list[str]]:
        """Split the model names into one or more groups, sized by ``max_buckets`` and each group's largest model."""
        groups, max_features = [[]], 0
        for entry in self.entries:
            group_size = len(groups[-1]) + 1
            max_features = max(max_features, entry["num_features"])
            if groups[-1] and (
                group_size * max_features > self.max_buckets
                or group_size > MAX_MODELS_AT_ONCE
            ):
                groups.append([])
                max_features = entry["num_features"]
            groups[-1].append(entry["model_name"])
        return groups

    def for_all(
        self,
        evaluate: Callable[[list[SentimentModel]], DataFrame],
        out_dir: str | None = None,
    ) -> DataFrame:
        """Apply ``evaluate`` to each model group and union the results. Multiple groups are staged in ``out_dir``."""
        groups = self.groups()
        if len(groups) == 1:
            return evaluate(self._only_group)
        out_dir = storage.output_folder(
            self.table.sparkSession, "model-groups", out_dir
        )
        return union_all(
            storage.write_table(evaluate(self.load(names)), f"{out_dir}/{index}")
            for index, names in enumerate(groups)
        )

    @cached_property
    def _only_group(self) -> list[SentimentModel]:
        return self.load(self.groups()[0])


def model_to_row(spark: SparkSession, model: SentimentModel) -> DataFrame:
    """Serialize a model to a single registry row, with the current time as its deployment time."""
    params = (model.num_features, float(model.reg_param), float(model.elastic_net))
    row = (
        model.name,
        datetime.now(UTC),
        *params,
        model.intercepts,
        model.idf,
        *model.weights,
        model.stop_words,
    )
    return create_local_df(spark, [row], MODEL_SCHEMA)


def models_from_rows(rows: DataFrame) -> list[SentimentModel]:
    """Collect a small set of registry rows and deserialize them. Missing and null array elements default to 0."""

    def to_padded_array(values: list | None, length: int) -> np.ndarray:
        array = np.array(
            [value or 0.0 for value in (values or [])[:length]], dtype=float
        )
        return np.pad(array, (0, length - len(array)))

    # Truncation is safe: elements beyond MAX_BUCKETS are never used, and larger models fail validation below.
    truncated_df = rows.withColumns(
        {
            name: F.slice(name, 1, MAX_BUCKETS)
            for name in ("intercepts", "idf", *_WEIGHTS)
        }
    )
    models = []
    for row in truncated_df.toArrow().to_pylist():
        num_features = row["num_features"]
        validate_num_features(num_features)
        intercepts = to_padded_array(row["intercepts"], len(CLASS_NAMES))
        idf = to_padded_array(row["idf"], num_features)
        weights = np.stack(
            [to_padded_array(row[name], num_features) for name in _WEIGHTS]
        )
        stop_words = None if row["stop_words"] is None else tuple(row["stop_words"])
        params = (row["reg_param"], row["elastic_net"], stop_words)
        models.append(
            SentimentModel(row["model_name"], intercepts, idf, weights, *params)
        )
    return models


def save_model(spark: SparkSession, model: SentimentModel, path: str) -> None:
    """Save all fitted parameters, replacing the current model at ``path``.

    The model is written as a new version that only becomes visible once complete. A scoring job that
    starts during the write, or after a failed save, still loads the previous version.
    """
    versions = Snapshots(spark, path, MODEL_SCHEMA)
    version = versions.next_batch_id()
    if version and model.is_blank:
        raise ValueError(
            f"Model {model.name} was fitted on no examples, so it does not replace the one at {path}."
        )
    versions.write(model_to_row(spark, model), version)


def load_model(
    spark: SparkSession, path: str, coding: str = "standard"
) -> SentimentModel:
    """Load the latest model at ``path``, or a saved MLlib pipeline that uses the label encoding ``coding``."""
    models = models_from_rows(Snapshots(spark, path, MODEL_SCHEMA).latest())
    if models:
        return models[0]
    if not storage.exists(spark, f"{path}/metadata"):
        raise ModelNotFoundError(f"There is no saved model at {path}.")
    _validate_stages_complete(spark, path)
    return from_mllib_pipeline(
        PipelineModel.load(path), path.rstrip("/").rsplit("/", 1)[-1], coding
    )


def to_mllib_pipeline(
    model: SentimentModel, text_col: str = "review_text"
) -> PipelineModel:
    """Convert the model to built-in MLlib stages that any Spark application can save, load and apply."""
    stop_words = ENGLISH_STOP_WORDS if model.stop_words is None else model.stop_words
    return PipelineModel(
        [
            Tokenizer(inputCol=text_col, outputCol="words"),
            StopWordsRemover(
                inputCol="words",
                outputCol="terms",
                stopWords=list(stop_words),
                locale="en_US",
            ),
            HashingTF(
                inputCol="terms", outputCol="features", numFeatures=model.num_features
            ),
            as_mllib_classifier([model]),
        ]
    )


def from_mllib_pipeline(
    pipeline: PipelineModel, name: str, coding: str = "standard"
) -> SentimentModel:
    """Convert a fitted pipeline (tokenizer, stop words, hashing, optional IDF, logistic regression) without refitting.

    Preserves the feature count and stop words, and remaps classes from the ``coding`` encoding to the standard one.
    """
    stages = {type(stage): stage for stage in pipeline.stages}
    expected_types = [
        Tokenizer,
        StopWordsRemover,
        HashingTF,
        *stages.keys() & {IDFModel},
        LogisticRegressionModel,
    ]
    if [type(stage) for stage in pipeline.stages] != expected_types:
        raise ValueError(
            f"Expected the stages {[t.__name__ for t in expected_types]}, not {pipeline.stages}."
        )
    *feature_stages, classifier = pipeline.stages
    input_cols = [
        *(stage.getInputCol() for stage in feature_stages[1:]),
        classifier.getFeaturesCol(),
    ]
    for stage, required_col in zip(feature_stages, input_cols):
        if stage.getOutputCol() != required_col:
            raise ValueError(
                f"A stage is missing after {stage.uid}: nothing makes the column {required_col!r}."
            )
    hashing_tf = stages[HashingTF]
    if hashing_tf.getBinary():
        raise ValueError("Only pipelines with plain term counts can be taken over.")
    if classifier.numClasses > len(CLASS_NAMES):
        raise ValueError(
            f"Expected at most {len(CLASS_NAMES)} classes, not {classifier.numClasses}."
        )

    num_features = hashing_tf.getNumFeatures()
    idf = (
        stages[IDFModel].idf.toArray() if IDFModel in stages else np.ones(num_features)
    )
    coefficients = classifier.coefficientMatrix.toArray()
    # A binomial model only stores coefficients for the second class. The first is the reference class, with margin 0.
    class_slice = slice(
        classifier.numClasses - len(coefficients), classifier.numClasses
    )
    weights = np.zeros((len(CLASS_NAMES), num_features))
    intercepts = np.zeros(len(CLASS_NAMES))
    weights[class_slice], intercepts[class_slice] = (
        coefficients,
        classifier.interceptVector.toArray(),
    )
    intercepts[classifier.numClasses :] = -np.inf
    class_order = list(LABEL_ENCODINGS[coding])
    params = (
        classifier.getRegParam(),
        classifier.getElasticNetParam(),
        _custom_stop_words(stages[StopWordsRemover]),
    )
    return SentimentModel(
        name, intercepts[class_order], idf, weights[class_order], *params
    )


def _custom_stop_words(remover: StopWordsRemover) -> tuple[str, ...] | None:
    """Return the lowercase tokens that ``remover`` drops, or ``None`` if they match the default English stop words."""
    words = {
        word.lower()
        for word in remover.getStopWords()
        if word == word.lower() or not remover.getCaseSensitive()
    }
    return None if words == set(ENGLISH_STOP_WORDS) else tuple(sorted(words))


def _validate_stages_complete(spark: SparkSession, path: str) -> None:
    """Raise ``ValueError`` naming the first stage with missing metadata or weights, e.g. after a partial copy."""
    metadata = spark.read.json(
        f"{path}/metadata", "paramMap struct<stageUids: array<string>>"
    ).first()
    for uid in metadata.paramMap.stageUids or ():
        if not storage.find(spark, path, f"stages/*_{uid}/metadata/part-*"):
            raise ValueError(f"The model at {path} lacks its stage {uid}.")
        is_fitted = uid.startswith(("IDF", "LogisticRegression"))
        if is_fitted and not storage.find(spark, path, f"stages/*_{uid}/data/part-*"):
            raise ValueError(
                f"The model at {path} lacks the weights of its stage {uid}."
            )
