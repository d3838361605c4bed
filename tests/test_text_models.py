"""Tests for scoring synthetic titles with fitted, caller-supplied and exported models."""

import numpy as np
import pytest

from quarterdeck.cli import main
from quarterdeck.models import text
from quarterdeck.operators.labelling import class_probabilities, label_by_neutral_band
from quarterdeck.plans.labelling import label_with_text_model
from quarterdeck.queries import sentiment as reports
from quarterdeck.sources.csv_files import read_csv
from tests import by_hand
from tests.comparing import assert_rows_equal, to_records
from tests.word_list_models import save_word_list_model

TITLES_SCHEMA = "headline_id long, title string"
PROBABILITY_COLUMNS = ["headline_id", "p_negative", "p_neutral", "p_positive"]


def test_exported_model_runs_on_executors(spark, table, tmp_path):
    word_logits = {"up": [5, 0, 0], "down": [0, 0, 5]}
    model_dir = str(tmp_path / "model")
    save_word_list_model(
        spark, model_dir, {"POS": 0, "NEU": 0.01, "NEG": 0}, word_logits
    )
    titles = table(
        enumerate(["sales up", "down Down up", None, "a " * 48 + "up"]), TITLES_SCHEMA
    )
    scores = text.classify_titles(
        titles, text.load_transformer(spark, model_dir, batch_size=3)
    )
    expected = enumerate(["positive", "negative", "neutral", "neutral"])
    assert_rows_equal(scores.select("headline_id", "sentiment"), expected)
    probability_rows = scores.select(PROBABILITY_COLUMNS).collect()
    assert [sum(row[1:]) for row in probability_rows] == pytest.approx([1] * 4)
    assert_rows_equal(class_probabilities(scores), probability_rows)


def test_unknown_classes_require_label_mapping(table):
    def load_predictor():
        return lambda texts: np.tile([0.1, 0.2, 0.3, 0.4], (len(texts), 1))

    model = text.BatchTextModel(
        "moods", load_predictor, ["bearish", "NEU", "hopeful", "bullish"]
    )
    titles = table([(1, "a")], TITLES_SCHEMA)
    label_map = {"bearish": "negative", "bullish": "positive"}
    with pytest.raises(ValueError, match="hopeful"):
        text.classify_titles(titles, model, label_map)
    scores = text.classify_titles(titles, model, {**label_map, "hopeful": "positive"})
    assert_rows_equal(
        scores.select(*PROBABILITY_COLUMNS, "sentiment"),
        [(1, 0.1, 0.2, 0.7, "positive")],
    )


def test_classify_command_labels_headlines_with_binary_model(spark, tmp_path):
    store_path = tmp_path / "store.csv"
    store_path.write_text("ticker,date,title,url\nA,,up,u\nA,,down,u\nA,,flat,u\n")
    word_logits = {"up": [0, 3], "down": [3, 0]}
    model_dir = str(tmp_path / "model")
    save_word_list_model(spark, model_dir, {"LABEL_0": 0.1, "LABEL_1": 0}, word_logits)
    main(
        [
            "classify",
            f"--headlines={store_path}",
            f"--model={model_dir}",
            f"--out={tmp_path}/out",
        ]
    )
    expected = [("up", "positive"), ("down", "negative"), ("flat", "neutral")]
    assert_rows_equal(
        read_csv(spark, f"{tmp_path}/out/headlines").select("title", "sentiment"),
        expected,
    )
    scores = spark.read.parquet(f"{tmp_path}/out/scores")
    relabelled_df = label_by_neutral_band(scores.select("headline_id", "title"), scores)
    assert_rows_equal(relabelled_df.drop("headline_id"), expected)


def test_fallback_model_is_used_only_if_it_loads(spark, tmp_path, caplog):
    store_path = tmp_path / "store.csv"
    store_path.write_text("title\nup\n")
    corrupt_dir = str(tmp_path / "broken")
    fallback_dir = str(tmp_path / "spare")
    for model_dir in (corrupt_dir, fallback_dir):
        save_word_list_model(spark, model_dir, {"NEG": 0, "POS": 0}, {"up": [0, 3]})
    (tmp_path / "broken/model.onnx").write_text("deliberately corrupted for the test")
    scores = label_with_text_model(
        spark, str(store_path), corrupt_dir, fallback_dir, f"{tmp_path}/out"
    )
    assert_rows_equal(scores.select("scored_by", "sentiment"), [("spare", "positive")])
    assert "fallback model spare" in caplog.text
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        label_with_text_model(
            spark,
            str(store_path),
            corrupt_dir,
            f"{tmp_path}/absent",
            f"{tmp_path}/none",
        )


def test_naive_bayes_handles_class_missing_from_training_data(table):
    examples = [
        ("sales up", "positive"),
        ("sales down", "negative"),
        (None, "neutral"),
    ] * 20
    model = text.fit_naive_bayes_model(
        table([*examples, ("up", "mixed")], "title string, sentiment string")
    )
    scores = text.classify_titles(
        table(enumerate(["UP", "down"]), TITLES_SCHEMA), model
    )
    assert_rows_equal(
        scores.select("headline_id", "sentiment"), [(0, "positive"), (1, "negative")]
    )


def test_fitted_model_agrees_with_later_labels(spark, small_data):
    predictions = to_records(reports.classify_titles(spark, small_data))
    headlines = by_hand.read_raw_rows(small_data, "headlines")
    assert len(predictions) == len(headlines)
    for row in predictions:
        probabilities = [row[f"p_{name}"] for name in text.SENTIMENTS]
        assert sum(probabilities) == pytest.approx(1) and row[
            f"p_{row['sentiment']}"
        ] == max(probabilities)

    def get_story_key(row):
        return by_hand.trim(row["title"]), by_hand.trim(row["url"])

    sentiment_by_id = {row["headline_id"]: row["sentiment"] for row in predictions}
    sentiment_by_story = {
        get_story_key(row): sentiment_by_id[row["headline_id"]] for row in headlines
    }
    matches = [
        sentiment_by_story[get_story_key(row)] == row["sentiment"]
        for row in by_hand.read_raw_rows(small_data, "labelled_headlines")
        if row["labeller"] == "alder"
        and (row["published"] or "").startswith(("2021", "2022"))
        if row["sentiment"] in text.SENTIMENTS
        and get_story_key(row) in sentiment_by_story
    ]
    assert np.mean(matches) > 0.65
