"""Queries that score the latest quarter, explain the scores and publish the results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterdeck.operators import reasons, scoring
from quarterdeck.operators.preparation import feature_map
from quarterdeck.operators.prices import QUARTER_KEY
from quarterdeck.plans import publishing
from quarterdeck.queries import inputs
from quarterdeck.runtime import materialize, new_scratch_path
from quarterdeck.sources.published import Publication
from quarterdeck.sources.tables import read_table


def train_and_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on all history and publish the latest quarter's picks with explanations."""
    facts, prices = inputs.load_facts_and_prices(spark, data_dir)
    headlines = read_table(spark, data_dir, "labelled_headlines")
    output_dir = new_scratch_path(spark, "published")
    return publishing.train_and_publish(
        facts, prices, headlines, output_dir, labeller=inputs.LABELLER
    )


def score_saved_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the latest quarter with the saved model, without retraining."""
    matrix = inputs.load_latest_quarter(spark, data_dir).matrix()
    return inputs.load_saved_model(spark, data_dir).score(matrix).drop("features")


def tree_attributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact per-feature Shapley values for each score in the latest quarter."""
    model = inputs.load_saved_model(spark, data_dir)
    exploded_attributions = F.explode(
        feature_map(model.features, F.col("attributions"))
    )
    return model.explain(inputs.load_latest_quarter(spark, data_dir).matrix()).select(
        *QUARTER_KEY,
        exploded_attributions.alias("feature", "attribution"),
        F.lit(model.base_value).alias("base_value"),
    )


def family_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top six metric families by contribution for each scored stock."""
    matrix = inputs.load_latest_quarter(spark, data_dir).matrix()
    explanations = publishing.explained(
        matrix, inputs.load_saved_model(spark, data_dir)
    )
    return reasons.explode_contributions(explanations.select("ticker", "contrib"))


def select_picks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the latest quarter's 20 long and 20 short picks."""
    picks = scoring.select_picks(score_saved_trees(spark, data_dir))
    return picks.select("side", "pick_rank", *QUARTER_KEY, "prob")


def top_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each pick's primary factor and two secondary factors as display text."""
    return reasons.top_reasons(inputs.load_picks(spark, data_dir), inputs.WORDING)


def publish_picks_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the picks as a single JSON document and read it back as one row per contribution."""
    picks = inputs.create_publication(spark, data_dir).read_picks()
    contributions = reasons.explode_contributions(picks, keep_empty=True)
    key_cols = ("side", "pick_rank", "contrib_rank")
    return contributions.select(
        *key_cols, "quarter", "ticker", "canonical_ticker", "prob", "metric", "percent"
    )


def run_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the input summary and fit metrics of a saved-model run, and read them back."""
    scoring_quarter = inputs.load_latest_quarter(spark, data_dir)
    model = inputs.load_saved_model(spark, data_dir)
    record = publishing.build_run_record(
        scoring_quarter,
        model,
        inputs.get_saved_model_settings(),
        has_attributions=False,
    )
    publisher = Publication(spark, new_scratch_path(spark, "published"))
    publisher.write_record(record)
    return publisher.read_record().drop("has_attributions")


def predictions_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each stock's probability with the current and prior values of 15 metrics."""
    predictions = materialize(inputs.load_predictions(spark, data_dir))
    Publication(spark, new_scratch_path(spark, "published")).write_predictions(
        predictions
    )
    base_cols = [*QUARTER_KEY, "p_outperf", "CurQuarter", "PrevQuarter"]
    metric_cols = [name for name in predictions.columns if name not in base_cols]
    return predictions.select(
        *base_cols, feature_map(metric_cols).alias("metric_values")
    )
