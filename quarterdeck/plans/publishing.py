"""The quarterly job: train on all history, score the latest quarter, explain and publish."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterdeck.models.ensemble import TreeEnsemble
from quarterdeck.models.training import Classifier, Params, training_set
from quarterdeck.models.trees import fit_boosted_trees, importance_table
from quarterdeck.operators.portfolio import TOP_K
from quarterdeck.operators.ranking import ranking_metrics
from quarterdeck.operators.reasons import with_contributions
from quarterdeck.operators.scoring import ScoringQuarter, select_picks
from quarterdeck.plans.panel import build_news_counts, build_panel
from quarterdeck.runtime import materialize, run_concurrently
from quarterdeck.sources.published import Publication, RunRecord, RunSettings

# Hyperparameters for the gradient-boosted trees trained by the quarterly job.
PUBLISHED_MODEL_PARAMS = {"n_trees": 200, "depth": 3, "rate": 0.05}


def explained(df: DataFrame, model: TreeEnsemble) -> DataFrame:
    """Replace ``features`` with ``contrib``, the metric families contributing most to the score."""
    return with_contributions(model.explain(df), model.features).drop("features")


def build_explained_picks(
    scoring: ScoringQuarter,
    model: TreeEnsemble,
    top_k: int = TOP_K,
    min_prob: float = 0.0,
) -> DataFrame:
    """Select the long and short picks, computing ``contrib`` only for the selected rows."""
    return explained(
        select_picks(model.score(scoring.matrix()), top_k, min_prob), model
    )


def build_run_record(
    scoring: ScoringQuarter,
    model: Classifier,
    settings: RunSettings,
    has_attributions: bool,
) -> RunRecord:
    """Build the run metadata, including the training and scoring row counts and training AUC."""
    train_scores = model.with_probabilities(
        scoring.stats.model_input(scoring.history())
    )
    train_metrics = ranking_metrics(
        train_scores.selectExpr("y_outperf", "probabilities[1] AS score")
    ).first()
    return RunRecord(
        quarter=scoring.quarter,
        generated_at=settings.generated_at,
        train_auc=train_metrics.auc,
        n_train=train_metrics.n_rows,
        n_score=scoring.matrix().count(),
        feature_count=len(scoring.features),
        has_attributions=has_attributions,
        sentiment_source=settings.sentiment_source,
    )


def publish(
    scoring: ScoringQuarter,
    model: TreeEnsemble,
    settings: RunSettings,
    publisher: Publication,
) -> DataFrame:
    """Write the picks, the predictions and the run record.

    Returns every scored stock with its contributions and, if picked, its long or short rank.
    """
    scored = materialize(explained(model.score(scoring.matrix()), model))
    picks = select_picks(scored, settings.top_k, settings.min_prob)
    record, _, _ = run_concurrently(
        publisher.spark,
        lambda: build_run_record(scoring, model, settings, has_attributions=True),
        lambda: publisher.write_predictions(scoring.predictions_table(scored)),
        lambda: publisher.write_picks(picks, scoring.quarter, settings),
    )
    publisher.write_record(record)

    # Safe to broadcast: at most 2 * ``top_k`` tickers have a rank.
    ranks = picks.groupBy("ticker").agg(
        F.expr("max(IF(side = 'long', pick_rank, NULL)) AS long_rank"),
        F.expr("max(IF(side = 'short', pick_rank, NULL)) AS short_rank"),
    )
    return scored.join(F.broadcast(ranks), "ticker", "left").select(
        "ticker",
        "quarter",
        F.lit(record.n_train).cast("long").alias("n_train"),
        F.lit(record.train_auc).cast("double").alias("train_auc"),
        "p_outperf",
        "long_rank",
        "short_rank",
        "contrib",
    )


def train_and_publish(
    raw_facts: DataFrame,
    raw_prices: DataFrame,
    raw_headlines: DataFrame,
    folder: str,
    *,
    top_k: int = TOP_K,
    min_prob: float = 0.0,
    labeller: str | None = None,
    source_name: str | None = None,
    quarter: date | None = None,
    params: Params = PUBLISHED_MODEL_PARAMS,
) -> DataFrame:
    """Run the full job from the three raw inputs, overwriting any previous run in ``folder``.

    In addition to the ``publish`` outputs, writes the feature importances and saves the trees as a
    table for scoring later quarters. ``labeller`` filters the headlines to one labeller. If it is
    omitted, all headlines are used and the run record lists ``source_name`` as their source.
    """
    spark = raw_facts.sparkSession
    panel = materialize(
        build_panel(raw_facts, raw_prices, build_news_counts(raw_headlines, labeller))
    )
    scoring = ScoringQuarter.of(panel, quarter)
    booster = fit_boosted_trees(
        training_set(scoring.history(), scoring.stats), **params
    )

    publisher = Publication(spark, folder)
    publisher.write_importances(
        importance_table(spark, scoring.features, booster.importances)
    )
    trees = publisher.write_trees(booster.trees)
    settings = RunSettings(
        "gradient-boosted trees", params, labeller or source_name, top_k, min_prob
    )
    return publish(scoring, TreeEnsemble(trees, scoring.features), settings, publisher)
