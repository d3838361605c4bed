"""Tests for lexicon scoring and mapping model outputs to sentiments. All titles are synthetic."""

import math
from unittest.mock import Mock

import pytest

from quarterdeck.functions.sentiment import SENTIMENTS
from quarterdeck.operators import labelling
from quarterdeck.operators.classes import class_distribution
from quarterdeck.operators.lexicon import MAX_INLINE_BYTES, Lexicon
from quarterdeck.plans.labelling import LABELLED_SCHEMA, write_labelled_headlines
from quarterdeck.sources.csv_files import read_csv
from tests.comparing import assert_rows_equal

LEXICON_ROWS = [
    ("good", "word", 2.0),
    ("bad", "word", -1.0),
    (":)", "word", 1.0),
    ("bad!", "word", None),
    ("odd", "word", math.nan),
    ("naïve", "word", -0.5),
    ("very", "booster", 0.3),
    ("barely", "booster", -0.2),
    ("not", "negator", None),
]
TITLES_SCHEMA = "headline_id long, title string"
SCORES_SCHEMA = (
    "headline_id long, class_scores array<struct<class_name: string, score: double>>"
)


@pytest.fixture(scope="module")
def words(table):
    return table(LEXICON_ROWS, "token string, kind string, valence double")


@pytest.mark.parametrize("max_inline", [MAX_INLINE_BYTES, 0], ids=["inlined", "joined"])
def test_lexicon_scoring_rules(table, words, max_inline):
    valence_sums = {
        None: 0,
        " \xa0": 0,
        "nothing listed!": 0,
        "odd bad!": 0,
        '"good", :)': 3,
        "very\xa0\n good": 2.3,
        "very barely x bad": -1 - 0.9 * 0.3 + 0.95 * 0.2,
        "very x y z good": 2,
        "not very good": 2.3 * -0.74,
        "not (not) x good": 2 * 0.74**2,
        "a GOOD day": 2.733,
        "A GOOD DAY": 2,
        "so NAÏVE": -1.233,
        "good, But: bad but good": 1 - 1.5 + 3,
        "good!!! yes!!!": 2 + 4 * 0.292,
        "good bad bad !": 0,
        "filler " * 20_000 + "good": 2,
    }
    scored = Lexicon(words, max_inline).score(
        table(enumerate(valence_sums), TITLES_SCHEMA)
    )
    expected = [
        (i, s / math.sqrt(s * s + 15)) for i, s in enumerate(valence_sums.values())
    ]
    assert_rows_equal(scored.drop("title"), expected)


def test_empty_lexicon_labels_headlines_neutral(table, words):
    labelled = labelling.label_by_lexicon(
        table([(1, "good")], TITLES_SCHEMA), Lexicon(words.limit(0))
    )
    assert_rows_equal(labelled, [(1, "good", 0.0, "neutral")])


def test_neutral_band_uses_double_precision(table):
    cases = [
        ("POSITIVE", 0.55, "neutral"),
        ("positive", 0.56, "positive"),
        (" POSITIVE", 0.9, "negative"),
        (None, 0.1, "negative"),
        ("POSITIVE", math.nan, None),
        ("POSITIVE", math.inf, None),
    ]
    rows = [(i, label, score) for i, (label, score, _) in enumerate(cases)]
    scores = table(
        rows * 2, "headline_id long, binary_label string, binary_score double"
    )
    headlines = table([(i,) for i in range(len(cases) + 1)], "headline_id long")
    expected = enumerate([*[case[2] for case in cases], None])
    assert_rows_equal(labelling.label_by_neutral_band(headlines, scores), expected)


def test_class_scores_handle_class_name_aliases(table):
    class_scores = [
        [
            ("neg", 0.1),
            ("LABEL_0", 0.4),
            ("Positive", 0.4),
            ("NEU", math.nan),
            (None, 0.9),
            None,
        ],
        [("sarcastic", 1.0)],
        [("label_2", 0.5), ("NEG", 0.1)],
        [("POS", None)],
        [],
        None,
    ]
    scores = table([*enumerate(class_scores)] * 2, SCORES_SCHEMA)
    probabilities = [(0, 0.4, 0.0, 0.4), (1, 0.0, 0.0, 0.0), (2, 0.1, 0.0, 0.5)]
    assert_rows_equal(labelling.class_probabilities(scores), probabilities)
    headlines = scores.select("headline_id").distinct()
    expected = enumerate(["negative", "sarcastic", "label_2", None, None, None])
    assert_rows_equal(labelling.label_by_top_class(headlines, scores), expected)


def test_neutral_thresholds_and_lexicon_tie_break(table, words):
    cases = [
        ((0.1, 0.8, 0.1), "bad", "neutral", "neutral"),
        ((0.5, 0.03, 0.47), "good", "negative", "negative"),
        ((0.2, 0.6, 0.2), "bad", "neutral", "negative"),
        ((0.2, 0.6, 0.2), None, "neutral", "positive"),
        ((0.26, 0.5, 0.24), "good", "negative", "positive"),
        ((0.3, 0.5, 0.2), "good", "negative", "negative"),
    ]
    scores = table(
        [(i, list(zip(SENTIMENTS, case[0]))) for i, case in enumerate(cases)],
        SCORES_SCHEMA,
    )
    headlines = table(
        [*enumerate(case[1] for case in cases), (9, "good")], TITLES_SCHEMA
    )
    gated = labelling.label_by_gate(headlines, scores)
    calibrated = labelling.label_by_calibration(headlines, scores, Lexicon(words))
    assert_rows_equal(
        gated.drop("title"), [*enumerate(case[2] for case in cases), (9, None)]
    )
    assert_rows_equal(
        calibrated.drop("title"), [*enumerate(case[3] for case in cases), (9, None)]
    )


def test_class_distribution_rounds_percentages_half_up_exactly(table):
    rows = (
        [("x", "positive")] * 201
        + [("x", "mixed")] * 19_799
        + [("x", None), ("y", None)]
    )
    distribution = class_distribution(
        table(rows, "by string, s string"), "s", ["positive"], ["by"]
    )
    assert_rows_equal(
        distribution, [("x", "positive", 201, 1.01), ("y", "positive", 0, 0.0)]
    )


def test_write_labelled_headlines_writes_distribution_and_examples(
    spark, table, tmp_path
):
    rows = [
        (i, " a", "", f"title {i}", None, "positive" if i else "negative")
        for i in range(8)
    ]
    assert_rows_equal(
        write_labelled_headlines(table(rows, LABELLED_SCHEMA), str(tmp_path)), rows
    )
    expected_distribution = [
        ("positive", "7", "87.5"),
        ("negative", "1", "12.5"),
        ("neutral", "0", "0.0"),
    ]
    assert_rows_equal(
        read_csv(spark, f"{tmp_path}/distribution"), expected_distribution
    )
    examples = read_csv(spark, f"{tmp_path}/examples").select("title")
    assert_rows_equal(examples, [(f"title {i}",) for i in range(6)])


@pytest.mark.parametrize(
    ("sentiments", "expected"),
    [
        (
            ["positive", "positive", "mixed", "", None],
            [("2", "50.0"), ("0", "0.0"), ("0", "0.0")],
        ),
        ([None], [("0", "0.0")] * 3),
        ([], [("0", "0.0")] * 3),
    ],
)
def test_distribution_is_computed_during_write_without_rescan(
    spark, table, tmp_path, monkeypatch, sentiments, expected
):
    distribution_spy = Mock(wraps=class_distribution)
    monkeypatch.setattr(
        "quarterdeck.plans.labelling.class_distribution", distribution_spy
    )
    rows = [
        (1 if label else None, "A", None, None, None, label) for label in sentiments
    ]
    assert_rows_equal(
        write_labelled_headlines(table(rows, LABELLED_SCHEMA), str(tmp_path)), rows
    )
    by_class = zip(("positive", "negative", "neutral"), expected)
    assert_rows_equal(
        read_csv(spark, f"{tmp_path}/distribution"),
        [(name, *stats) for name, stats in by_class],
    )
    assert distribution_spy.call_args.args[0].inputFiles() == []
