"""Queries for the feature panel, its labels and feature preprocessing.

Wide results return their features in a single map column keyed by feature name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterdeck.operators import folds, targets
from quarterdeck.operators.classes import class_distribution
from quarterdeck.operators.features import ALL_FEATURES
from quarterdeck.operators.preparation import (
    FeatureStats,
    FeatureScaler,
    estimate_feature_stats,
    feature_map,
    fit_feature_stats,
)
from quarterdeck.operators.prices import QUARTER_KEY
from quarterdeck.plans import audits
from quarterdeck.plans.panel import build_metrics, build_panel
from quarterdeck.queries import inputs
from quarterdeck.runtime import materialize, new_scratch_path
from quarterdeck.sources.csv_files import write_csv
from quarterdeck.sources.tables import read_table, write_table


def _materialise_as_feature_map(panel: DataFrame) -> DataFrame:
    stored_panel = write_table(panel, new_scratch_path(panel.sparkSession, "panel"))
    features = feature_map(ALL_FEATURES).alias("features")
    return stored_panel.select(*QUARTER_KEY, features, "next_excess_ret", "y_outperf")


def _load_labelled_with_stats(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, FeatureStats]:
    labelled = materialize(targets.select_labelled_rows(inputs.panel(spark, data_dir)))
    (stats,) = fit_feature_stats(labelled, ALL_FEATURES, [F.col("split") == "train"])
    return labelled, stats


def panel_base_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 18 valuation, return, volume and news metrics per ticker and quarter."""
    return build_metrics(
        *inputs.load_facts_and_prices(spark, data_dir),
        inputs.load_news_counts(spark, data_dir),
    )


def feature_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the labelled feature panel, with one column for each of the 63 features."""
    return _materialise_as_feature_map(inputs.panel(spark, data_dir))


def feature_panel_without_news(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feature panel without sentiment input, leaving its ten news features null."""
    return _materialise_as_feature_map(inputs.load_panel_without_news(spark, data_dir))


def point_in_time_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the 63-feature panel using only the filings available as of each quarter end."""
    panel_inputs = *inputs.load_facts_and_prices(
        spark, data_dir
    ), inputs.load_news_counts(spark, data_dir)
    return _materialise_as_feature_map(build_panel(*panel_inputs, point_in_time=True))


def universe_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which stocks are excluded from scoring and why, and which have unused headlines."""
    panel_inputs = *inputs.load_facts_and_prices(
        spark, data_dir
    ), inputs.load_news_counts(spark, data_dir)
    listings = read_table(spark, data_dir, "listings")
    return audits.write_coverage_audit(
        listings, *panel_inputs, new_scratch_path(spark, "coverage")
    )


def screen_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well each feature ranks next-quarter returns, by quarter and in both splits."""
    return audits.screen_features(
        inputs.panel(spark, data_dir), new_scratch_path(spark, "screening")
    )


def feature_redundancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise rank correlations between features over the training quarters."""
    output_dir = new_scratch_path(spark, "redundancy")
    return audits.write_redundancy_audit(inputs.panel(spark, data_dir), output_dir)


def outperform_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's next-quarter market outperformance label and train/test split."""
    return targets.with_split(inputs.load_targets(spark, data_dir))


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the size and class balance of the train and test splits."""
    return targets.split_summary(
        targets.select_labelled_rows(inputs.load_targets(spark, data_dir))
    )


def return_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket next-quarter excess returns into five classes and write the training distribution."""
    labelled = materialize(
        targets.select_labelled_rows(inputs.load_targets(spark, data_dir))
    )
    class_targets = targets.with_return_class(labelled)
    train_df = class_targets.filter("split = 'train'")
    distribution = class_distribution(
        train_df, "target_class", targets.RETURN_CLASSES, whole=1, places=3
    )
    write_csv(distribution, new_scratch_path(spark, "class-shares"))
    return class_targets.select(
        *QUARTER_KEY, "split", "next_excess_ret", "target_class"
    )


def expanding_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each training row its role in four expanding-window cross-validation folds."""
    train_df = materialize(
        outperform_targets(spark, data_dir).filter("split = 'train'")
    )
    fold_roles = folds.with_fold_roles(train_df, folds.expanding_folds(train_df))
    return fold_roles.select("fold", *QUARTER_KEY, "fold_role")


def train_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's exact clip bounds and median on the training split."""
    _, stats = _load_labelled_with_stats(spark, data_dir)
    return stats.to_frame(spark)


def train_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the training quantiles in a single pass, without materialising the panel."""
    train_df = targets.with_split(inputs.panel(spark, data_dir)).filter(
        "split = 'train'"
    )
    return estimate_feature_stats(train_df, ALL_FEATURES).to_frame(spark)


def prepared_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clip and impute the labelled rows using statistics from the training split."""
    labelled, stats = _load_labelled_with_stats(spark, data_dir)
    features = feature_map(ALL_FEATURES).alias("features")
    return stats.prepare(labelled).select(*QUARTER_KEY, "split", "y_outperf", features)


def standardized_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise the preprocessed rows for linear models, fitting on the training split."""
    labelled, stats = _load_labelled_with_stats(spark, data_dir)
    prepared = materialize(stats.model_input(labelled))
    scaler = FeatureScaler.fit(prepared.filter("split = 'train'"), len(ALL_FEATURES))
    features = feature_map(ALL_FEATURES, F.col("features")).alias("features")
    return scaler.standardize(prepared).select(
        *QUARTER_KEY, "split", "y_outperf", features
    )


def scoring_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preprocess the latest quarter's rows using statistics from all labelled history."""
    matrix = inputs.load_latest_quarter(spark, data_dir).matrix()
    return matrix.withColumn("features", feature_map(ALL_FEATURES, F.col("features")))
