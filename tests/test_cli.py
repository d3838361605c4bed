"""End-to-end tests that run the CLI on input files."""

import json
import re
import shlex
from pathlib import Path

import pytest

from quarterdeck.cli import build_parser, main
from quarterdeck.plans.refresh import STAGES
from quarterdeck.sources.csv_files import read_csv
from quarterdeck.streaming.filings import current_facts
from quarterdeck.streaming.landing import read_batches
from tests.comparing import assert_rows_equal, to_records
from tests.feeds import PAYLOADS_SCHEMA, item, make_payload


def run(command: str, **options) -> None:
    flags = [f"--{name.replace('_', '-')}={value}" for name, value in options.items()]
    main([*command.split(), *flags])


def test_all_readme_commands_parse():
    readme = (
        (Path(__file__).parents[1] / "README.md")
        .read_text("utf-8")
        .replace("\\\n", " ")
    )
    commands = list(
        map(shlex.split, re.findall(r"^python -m quarterdeck (.+)", readme, re.M))
    )
    assert commands
    for argv in commands:
        assert build_parser().parse_args(argv).job.__name__ == argv[0]


def test_suppress_deduplicates_stories_across_runs(spark, table, tmp_path):
    for payload_id, titles in enumerate([["old", "old"], ["old", "new"]]):
        payloads = table(
            [make_payload(payload_id, "AA", *map(item, titles))], PAYLOADS_SCHEMA
        )
        payloads.write.parquet(str(tmp_path / "landing"), "append")
        run(
            "suppress",
            landing=tmp_path / "landing",
            out=tmp_path / "stories",
            horizon_hours=24,
        )
    stories = read_batches(spark, f"{tmp_path}/stories").select("title")
    assert_rows_equal(stories, [("old",), ("new",)])


def test_redundancy_drops_rank_correlated_log_feature(spark, tiny_data, tmp_path):
    facts, prices = (
        f"{tiny_data}/{name}.parquet" for name in ("filing_facts", "price_bars")
    )
    run("redundancy", facts=facts, prices=prices, out=tmp_path, min_corr=1)
    selection = dict(
        read_csv(spark, f"{tmp_path}/choice")["feature", "is_kept"].collect()
    )
    assert (len(selection), selection["PB"], selection["log1p_sum_volume"]) == (
        63,
        "true",
        "false",
    )


def test_collect_plan_and_label_end_to_end(spark, table, tmp_path):
    symbols = tmp_path / "symbols.csv"
    lexicon = tmp_path / "words.csv"
    store = tmp_path / "store"
    symbols.write_text("Symbol,Security\nAA,Made-up Company\n")
    lexicon.write_text("token,kind,valence\ngood,word,2\nnot,negator,\n")
    payloads = table(
        [make_payload(1, "AA", item("good"), item("not good"))], PAYLOADS_SCHEMA
    )
    payloads.write.parquet(str(tmp_path / "payloads"))
    search_options = {
        "symbols": symbols,
        "store": store,
        "since": "2020-01-01",
        "until": "2020-06-30",
    }

    run("collect", payloads=tmp_path / "payloads", mode="resume", **search_options)
    run("plan", out=tmp_path / "pending", **search_options)
    run(
        "label",
        headlines=store / "headlines",
        lexicon=lexicon,
        out=tmp_path / "labelled",
    )
    pending = read_csv(spark, f"{tmp_path}/pending").select("search_text")
    assert_rows_equal(pending, [("AA after:2020-04-01 before:2020-07-01",)])
    labelled = read_csv(spark, f"{tmp_path}/labelled/headlines").select(
        "title", "sentiment"
    )
    assert_rows_equal(labelled, [("good", "positive"), ("not good", "negative")])
    with pytest.raises(ValueError, match="--scores"):
        run(
            "label", headlines=store / "headlines", rule="gated", out=tmp_path / "gated"
        )


def test_refresh_resumes_after_last_completed_stage(spark, tiny_data, tmp_path, plans):
    def list_stage_files() -> set[Path]:
        return set((tmp_path / "out").glob("*/*.parquet"))

    options = {"data": tiny_data, "store": tmp_path / "store", "out": tmp_path / "out"}
    run("refresh", through="labelled_headlines", **options)
    completed_files = list_stage_files()
    assert {path.parent.name for path in completed_files} == set(STAGES[:2])
    run("refresh", top_k=2, **options)
    assert completed_files < list_stage_files()
    assert (
        sum("WindowGroupLimit" in plan for plan in plans) == 1
    ), "the picks are ranked once"
    picks = spark.read.parquet(f"{tmp_path}/out/picks").select("side", "pick_rank")
    assert_rows_equal(
        picks, [(side, rank) for side in ("long", "short") for rank in (1, 2)]
    )

    prices = f"{tiny_data}/price_bars.parquet"
    run("dashboard", published=tmp_path / "out", prices=prices, out=tmp_path / "shown")
    assert {path.name for path in (tmp_path / "shown").iterdir()} == {
        "cards",
        "price_history",
    }
    assert read_csv(spark, f"{tmp_path}/shown/cards").count() == 4


def test_streaming_output_matches_batch_report(spark, tiny_data, tmp_path):
    spark.read.parquet(f"{tiny_data}/filing_facts.parquet").write.parquet(
        f"{tmp_path}/landing"
    )
    run("stream filings", landing=tmp_path / "landing", out=tmp_path / "current")
    run("report latest_filings", data=tiny_data, out=tmp_path / "batch")
    streamed = (
        current_facts(spark, f"{tmp_path}/current").filter("NOT erased").drop("erased")
    )
    assert_rows_equal(
        streamed, map(dict.values, to_records(spark.read.parquet(f"{tmp_path}/batch")))
    )


def test_dashboard_answers_use_custom_or_default_wording(spark, tmp_path):
    # The picks and chat messages are synthetic test data.
    percentages = [("PE", 10), ("PB", 30), ("CapEx", 10.0000000001), ("Turnover", 5)]
    contrib = [
        {"metric": metric, "percent": percent} for metric, percent in percentages
    ]
    picks = {"shorts": [{"ticker": "AB-C", "contrib": contrib}]}
    (tmp_path / "picks.json").write_text(json.dumps(picks))
    (tmp_path / "asked.csv").write_text("body\nDo you recommend ab.c?\n")
    (tmp_path / "words.json").write_text('{"phrases": {"PB": "dear"}}')
    options = {"published": tmp_path, "messages": tmp_path / "asked.csv"}
    run("dashboard", wording=tmp_path / "words.json", out=tmp_path / "own", **options)
    run("dashboard", out=tmp_path / "plain", **options)
    custom, default = (
        spark.read.json(f"{tmp_path}/{name}/answers").first()
        for name in ("own", "plain")
    )
    assert (custom.verdict, custom.reasons) == ("short", ["dear", "PE", "CapEx"])
    assert (
        default.answer.startswith("AB-C is on the short list")
        and "book value" in default.answer
    )
