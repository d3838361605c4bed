"""Sentiment labelling of stored headlines, and reports on external labellers' files."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from quarterdeck.functions.sentiment import SENTIMENTS
from quarterdeck.functions.times import utc_date
from quarterdeck.models import text
from quarterdeck.operators import agreement, classes, labelling, news
from quarterdeck.operators.targets import TRAIN_END
from quarterdeck.plans.labelling import write_labelled_headlines
from quarterdeck.plans.panel import parse_labeller_headlines
from quarterdeck.queries import inputs
from quarterdeck.runtime import new_scratch_path, repartition_small_scan
from quarterdeck.sources.tables import read_table, write_table

# Config keys for exported transformer directories; see ``models.text.load_transformer``.
TRANSFORMER_SETTING = "spark.quarterdeck.transformer"
FALLBACK_TRANSFORMER_SETTING = "spark.quarterdeck.fallbackTransformer"


def _load_headlines_and_scores(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "headlines"), read_table(
        spark, data_dir, "title_scores"
    )


def _write_to_scratch(labelled: DataFrame) -> DataFrame:
    return write_labelled_headlines(
        labelled, new_scratch_path(labelled.sparkSession, "labelled")
    )


def _train_naive_bayes_model(spark: SparkSession, data_dir: str) -> text.TextModel:
    raw_df = read_table(spark, data_dir, "labelled_headlines")
    raw_df = repartition_small_scan(raw_df, "line_no", rows_per_task=50_000)
    train_df = parse_labeller_headlines(raw_df, inputs.LABELLER).filter(
        utc_date("ts") <= TRAIN_END
    )
    return text.fit_naive_bayes_model(train_df)


def lexicon_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lexicon-based compound sentiment score of each title."""
    scored = inputs.lexicon(spark, data_dir).score(inputs.load_titles(spark, data_dir))
    return scored.select("headline_id", "compound")


def class_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the three-class model's scores to three canonical class names."""
    return labelling.class_probabilities(read_table(spark, data_dir, "title_scores"))


def label_headlines_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the headlines labelled with the sentiment lexicon."""
    headlines = inputs.load_titles(spark, data_dir)
    return _write_to_scratch(
        labelling.label_by_lexicon(headlines, inputs.lexicon(spark, data_dir))
    )


def label_headlines_neutral_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the headlines labelled by the binary model, treating low confidence as neutral."""
    return _write_to_scratch(
        labelling.label_by_neutral_band(*_load_headlines_and_scores(spark, data_dir))
    )


def label_headlines_top_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the headlines labelled with the three-class model's most probable class."""
    return _write_to_scratch(
        labelling.label_by_top_class(*_load_headlines_and_scores(spark, data_dir))
    )


def label_headlines_gated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the headlines labelled by the three-class model with a simple neutral threshold."""
    return _write_to_scratch(
        labelling.label_by_gate(*_load_headlines_and_scores(spark, data_dir))
    )


def label_headlines_calibrated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the headlines labelled with a strict threshold, using the lexicon as a tiebreaker."""
    headlines, scores = _load_headlines_and_scores(spark, data_dir)
    lexicon = inputs.lexicon(spark, data_dir)
    return _write_to_scratch(labelling.label_by_calibration(headlines, scores, lexicon))


def classify_titles(
    spark: SparkSession,
    data_dir: str,
    load_model: Callable[[], text.TextModel] | None = None,
) -> DataFrame:
    """Score each title with the text model returned by ``load_model``.

    If no loader is given or loading fails, fall back to a naive Bayes classifier fitted on one
    labeller's training-period labels.
    """
    train_fallback = partial(_train_naive_bayes_model, spark, data_dir)
    model = (
        text.load_with_fallback(load_model, train_fallback)
        if load_model
        else train_fallback()
    )
    scores = text.classify_titles(inputs.load_titles(spark, data_dir), model)
    return scores.select(
        "headline_id", *[f"p_{name}" for name in SENTIMENTS], "sentiment"
    )


def label_headlines_pretrained(
    spark: SparkSession, data_dir: str, fallback_folder: str | None = None
) -> DataFrame:
    """Score each title with the configured transformer and write all class scores.

    If it fails to load, use the transformer in ``fallback_folder``, which defaults to the
    configured fallback. ``scored_by`` records which model was used. No labelled data is needed.
    """
    load_transformer = partial(text.load_transformer, spark)
    model = text.load_with_fallback(
        lambda: load_transformer(spark.conf.get(TRANSFORMER_SETTING)),
        lambda: load_transformer(
            fallback_folder or spark.conf.get(FALLBACK_TRANSFORMER_SETTING)
        ),
    )
    titles = inputs.load_titles(spark, data_dir).select("headline_id", "title")
    scores = text.classify_titles(titles, model).drop("title")
    return write_table(scores, new_scratch_path(spark, "title-scores"))


def news_quarterly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count headlines by sentiment per labeller, ticker and quarter."""
    return news.news_quarterly(inputs.labelled_headlines(spark, data_dir), ["labeller"])


def sentiment_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of positive, neutral and negative headlines per labeller."""
    headlines = inputs.labelled_headlines(spark, data_dir)
    distribution = classes.class_distribution(
        headlines, "sentiment", SENTIMENTS, ["labeller"]
    )
    return distribution.withColumnsRenamed(
        {"n_rows": "n_headlines", "share": "percent"}
    )


def labeller_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute disagreements and kappa for each pair of labellers on their shared stories."""
    return agreement.labeller_agreement(inputs.labelled_headlines(spark, data_dir))


def sentiment_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five titles per labeller and sentiment class."""
    headlines = inputs.labelled_headlines(spark, data_dir)
    return classes.class_examples(
        headlines, "sentiment", SENTIMENTS, "line_no", ["labeller"]
    )


def headline_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid headlines and distinct stocks per labeller."""
    return news.headline_coverage(
        inputs.labelled_headlines(spark, data_dir), ["labeller"]
    )


def headline_coverage_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts of stocks and stories per labeller and quarter."""
    return news.estimate_coverage(
        inputs.labelled_headlines(spark, data_dir), ["labeller"]
    )
