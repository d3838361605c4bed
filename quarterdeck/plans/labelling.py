"""Write labelled headlines and the reports used to validate a labeller."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from quarterdeck.functions.sentiment import SENTIMENTS
from quarterdeck.models.text import (
    classify_titles,
    load_transformer,
    load_with_fallback,
)
from quarterdeck.operators.classes import class_distribution, class_examples
from quarterdeck.runtime import small_table, repartition_small_scan
from quarterdeck.sources.csv_files import read_csv, write_csv, write_reports
from quarterdeck.sources.files import require_empty_folder
from quarterdeck.sources.loaders import load_headlines
from quarterdeck.sources.tables import open_input, write_table

LABELLED_SCHEMA = (
    "headline_id bigint, ticker string, published string, title string, url string, "
    "sentiment string"
)


def write_labelled_headlines(labelled: DataFrame, folder: str) -> DataFrame:
    """Write ``headlines``, the class distribution and examples; return the saved headlines."""
    columns = ["headline_id", "ticker", "published", "title", "url", "sentiment"]
    counts = _write_and_count(labelled.select(*columns), f"{folder}/headlines")
    saved_headlines = read_csv(
        labelled.sparkSession, f"{folder}/headlines", LABELLED_SCHEMA
    )
    distribution = class_distribution(
        counts, "sentiment", SENTIMENTS, weight="n_headlines"
    )
    reports = {
        "distribution": distribution.withColumnRenamed("share", "percent"),
        "examples": class_examples(
            saved_headlines, "sentiment", SENTIMENTS, "headline_id"
        ),
    }
    write_reports(reports, folder)
    return saved_headlines


def _write_and_count(labelled: DataFrame, path: str) -> DataFrame:
    """Write the rows as CSV, counting ``n_headlines`` per ``sentiment`` in the same pass."""
    sentiment = F.col("sentiment")
    observation = Observation()
    class_counts = [F.count_if(sentiment == name).alias(name) for name in SENTIMENTS]
    other_count = F.count_if(~sentiment.isin(*SENTIMENTS)).alias("other")
    write_csv(labelled.observe(observation, *class_counts, other_count), path)
    schema = "sentiment string, n_headlines long"
    return small_table(labelled.sparkSession, observation.get.items(), schema)


def label_with_text_model(
    spark: SparkSession,
    headlines_path: str,
    model_folder: str,
    fallback_folder: str | None,
    folder: str,
    class_map: Mapping[str, str] | None = None,
) -> DataFrame:
    """Run an exported classifier over the CSV headline store and write the labelled headlines.

    Requires no labelled data. The fallback model is used, with a warning, only if the primary model
    fails to load. In addition to the ``write_labelled_headlines`` outputs, the full result of
    ``classify_titles`` is written to the Parquet table ``scores`` and returned.
    """
    require_empty_folder(spark, folder)
    load_primary, load_fallback = (
        partial(load_transformer, spark, path)
        for path in (model_folder, fallback_folder)
    )
    model = (
        load_with_fallback(load_primary, load_fallback)
        if fallback_folder
        else load_primary()
    )
    headlines = load_headlines(open_input(spark, headlines_path, "headline_id"))
    headlines = repartition_small_scan(headlines, "headline_id", rows_per_task=5_000)
    scores = write_table(
        classify_titles(headlines, model, class_map), f"{folder}/scores"
    )
    write_labelled_headlines(scores, folder)
    return scores
