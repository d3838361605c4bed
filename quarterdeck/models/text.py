"""Headline sentiment scoring with a pluggable text classifier."""

import json
import logging
import posixpath
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Protocol

import numpy as np
from pyspark import Broadcast
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, NGram, SQLTransformer, Tokenizer
from pyspark.ml.functions import predict_batch_udf, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from quarterdeck.functions.columns import string_array
from quarterdeck.functions.sentiment import (
    SENTIMENTS,
    neutral_band_label,
    map_classes_to_sentiments,
)
from quarterdeck.functions.text import trim, words
from quarterdeck.runtime import register_pickle_by_value, small_table

register_pickle_by_value(__name__)
logger = logging.getLogger(__name__)

# Default maximum sequence length and inference batch size.
MAX_TOKENS = 48
BATCH_SIZE = 128

_NUM_HASH_FEATURES = 2**16
_MODEL_FILES = ("config.json", "tokenizer.json", "model.onnx")

BatchScorer = Callable[[np.ndarray], np.ndarray]


class TextModel(Protocol):
    """A classifier that predicts a probability for each of its ``classes`` from ``text``."""

    name: str
    classes: Sequence[str]

    def with_probabilities(self, texts: DataFrame) -> DataFrame:
        """Add the ``probabilities`` array column."""


def _preprocess_title(column: str, max_tokens: int) -> Column:
    return F.concat_ws(
        " ", F.slice(words(F.when(trim(column) != "", F.col(column))), 1, max_tokens)
    )


@dataclass(frozen=True)
class PipelineTextModel:
    """An MLlib pipeline that maps ``text`` to a ``probability`` vector over ``classes``."""

    name: str
    pipeline: PipelineModel
    classes: Sequence[str] = SENTIMENTS

    def with_probabilities(self, texts: DataFrame) -> DataFrame:
        """Add the ``probabilities`` array column."""
        probabilities = vector_to_array("probability").alias("probabilities")
        return self.pipeline.transform(texts).select(*texts.columns, probabilities)


@dataclass(frozen=True)
class BatchTextModel:
    """A non-Spark model. Each Python worker calls ``load`` once and caches the scorer.

    The scorer maps an array of texts to a matrix with one probability per text and class.
    """

    name: str
    load: Callable[[], BatchScorer]
    classes: Sequence[str] = SENTIMENTS
    batch_size: int = BATCH_SIZE

    def with_probabilities(self, texts: DataFrame) -> DataFrame:
        """Add the ``probabilities`` array column."""
        predict = predict_batch_udf(
            self.load, return_type=ArrayType(DoubleType()), batch_size=self.batch_size
        )
        return texts.withColumn("probabilities", predict("text"))


def fit_naive_bayes_model(
    labelled_df: DataFrame, max_tokens: int = MAX_TOKENS
) -> PipelineTextModel:
    """Fit Naive Bayes on the unigrams and bigrams of titles with a valid sentiment label."""
    label = F.array_position(F.lit(list(SENTIMENTS)), F.col("sentiment")) - 1
    valid_df = labelled_df.filter(
        F.isnotnull("title") & F.col("sentiment").isin(*SENTIMENTS)
    )
    train_df = valid_df.select(
        _preprocess_title("title", max_tokens).alias("text"), label.alias("label")
    )
    # One empty text per class smooths the priors and keeps unseen classes in the output vector.
    priors = small_table(
        labelled_df.sparkSession,
        [("", i) for i in range(len(SENTIMENTS))],
        "text string, label long",
    )
    stages = [
        Tokenizer(inputCol="text", outputCol="words"),
        NGram(n=2, inputCol="words", outputCol="pairs"),
        SQLTransformer(
            statement="SELECT *, concat(words, pairs) AS terms FROM __THIS__"
        ),
        HashingTF(
            inputCol="terms", outputCol="features", numFeatures=_NUM_HASH_FEATURES
        ),
        NaiveBayes(smoothing=0.1, rawPredictionCol="", predictionCol=""),
    ]
    return PipelineTextModel(
        "naive-bayes", Pipeline(stages=stages).fit(train_df.union(priors))
    )


def load_transformer(
    spark: SparkSession,
    folder: str,
    max_tokens: int = MAX_TOKENS,
    batch_size: int = BATCH_SIZE,
) -> BatchTextModel:
    """A pretrained transformer exported as ``model.onnx``, ``tokenizer.json`` and ``config.json``.

    The folder may be in any store that Spark reads. Its files, which the ONNX format keeps under
    2 GB, are broadcast, and one executor tries the model before it is returned.
    """
    files_df = spark.read.format("binaryFile").load(
        [f"{folder}/{name}" for name in _MODEL_FILES]
    )
    file_rows = files_df.select("_metadata.file_name", "content").collect()
    files = {name: bytes(content) for name, content in file_rows}
    id2label = json.loads(files["config.json"])["id2label"]
    classes = [id2label[str(i)] for i in range(len(id2label))]
    load = partial(_load_onnx_scorer, spark.sparkContext.broadcast(files), max_tokens)
    model = BatchTextModel(
        posixpath.basename(folder.rstrip("/")), load, classes, batch_size
    )
    test_prediction = model.with_probabilities(spark.sql("SELECT '' AS text")).first()
    if len(test_prediction.probabilities) != len(classes):
        raise ValueError(
            f"the model in {folder} does not give one score for each of {classes}"
        )
    return model


def _load_onnx_scorer(files: Broadcast, max_tokens: int) -> BatchScorer:
    from onnxruntime import InferenceSession, SessionOptions
    from tokenizers import Tokenizer as SubwordTokenizer

    tokenizer = SubwordTokenizer.from_buffer(files.value["tokenizer.json"])
    tokenizer.enable_truncation(max_tokens)
    pad_id = json.loads(files.value["config.json"]).get("pad_token_id") or 0
    tokenizer.enable_padding(pad_id=pad_id, length=max_tokens)
    options = SessionOptions()
    options.intra_op_num_threads = 1
    session = InferenceSession(files.value["model.onnx"], options)
    fields = {
        "input_ids": "ids",
        "attention_mask": "attention_mask",
        "token_type_ids": "type_ids",
    }

    def score(texts: np.ndarray) -> np.ndarray:
        encodings = tokenizer.encode_batch(texts.tolist())
        inputs = {
            spec.name: np.array(
                [getattr(e, fields[spec.name]) for e in encodings], np.int64
            )
            for spec in session.get_inputs()
        }
        logits = session.run(None, inputs)[0].astype(np.float64)
        return np.exp(logits - np.logaddexp.reduce(logits, axis=1, keepdims=True))

    return score


def load_with_fallback(
    load_preferred: Callable[[], TextModel], load_fallback: Callable[[], TextModel]
) -> TextModel:
    """Load the preferred model, or the fallback with a warning. Raise if both fail to load."""
    try:
        return load_preferred()
    except Exception as error:
        model = load_fallback()
        logger.warning(
            "Using the fallback model %s: %s", model.name, str(error).split("\n")[0]
        )
        return model


def classify_titles(
    headlines: DataFrame,
    model: TextModel,
    class_map: Mapping[str, str] | None = None,
    max_tokens: int = MAX_TOKENS,
) -> DataFrame:
    """Add the model's predictions for each ``title``. Blank titles are scored as empty text.

    ``p_negative``, ``p_neutral`` and ``p_positive`` aggregate the class probabilities according to
    ``map_classes_to_sentiments``, so they sum to 1. ``top_class`` is the most probable class (the
    first on a tie) and ``sentiment`` is the sentiment it maps to. ``class_scores`` lists all
    classes under the model's own labels, and ``scored_by`` is the model name. For a binary
    negative/positive model, low-confidence predictions are neutral, and ``binary_label`` and
    ``binary_score`` are also added. The labelling rules depend on these columns.
    """
    class_sentiments = map_classes_to_sentiments(model.classes, class_map)
    class_names = string_array(model.classes)
    scores = F.col("probabilities")
    top_score = F.array_max(scores)
    top_position = F.array_position(scores, top_score).cast("int")
    top_sentiment = F.element_at(string_array(class_sentiments), top_position)
    output_columns = {f"p_{sentiment}": F.lit(0.0) for sentiment in SENTIMENTS}
    for index, sentiment in enumerate(class_sentiments):
        output_columns[f"p_{sentiment}"] += scores[index]
    output_columns |= {
        "sentiment": top_sentiment,
        "top_class": F.element_at(class_names, top_position),
        "top_score": top_score,
        "class_scores": F.arrays_zip(
            class_names.alias("class_name"), scores.alias("score")
        ),
        "scored_by": F.lit(model.name),
    }
    if sorted(class_sentiments) == ["negative", "positive"]:
        output_columns |= {
            "sentiment": neutral_band_label(top_sentiment, top_score),
            "binary_label": F.upper(top_sentiment),
            "binary_score": top_score,
        }
    truncated_title = _preprocess_title("title", max_tokens).alias("text")
    texts = headlines.select(F.struct("*").alias("row"), truncated_title)
    scored = model.with_probabilities(texts).select("row.*", "probabilities")
    return scored.withColumns(output_columns).drop("probabilities")
