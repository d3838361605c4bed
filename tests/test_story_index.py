"""Tests for story index bucket pruning, deduplication and compaction, using synthetic stories."""

from pathlib import Path

import pytest

from quarterdeck.plans.collection import collect_new
from quarterdeck.sources.headline_store import HeadlineStore
from quarterdeck.sources.story_index import RUNS_PER_MERGE
from tests.comparing import assert_rows_equal
from tests.feeds import (
    LISTINGS_SCHEMA,
    PAYLOADS_SCHEMA,
    SEARCH_PLAN,
    item,
    make_payload,
)

URL = "https://a.example/1"


@pytest.fixture
def store(spark, tmp_path):
    (tmp_path / "headlines").mkdir()
    return HeadlineStore(spark, str(tmp_path), bytes_per_bucket=1_000)


def write_headlines_file(store, name, story_ids):
    lines = [
        "ticker,date,title,url",
        *(f"AA,,story {story_id},{URL}" for story_id in story_ids),
    ]
    Path(store.headlines_path, f"{name}.csv").write_text("\n".join(lines))


def make_title_rows(story_ids):
    return [(f"story {story_id}",) for story_id in story_ids]


def test_small_batch_reads_only_matching_buckets(spark, table, store):
    write_headlines_file(store, "seed", range(300))
    (run,) = store.index().runs
    assert run.n_buckets == 16
    run_dir = Path(store.folder, "index", "runs", run.name)
    target_bucket = (
        spark.read.parquet(str(run_dir)).filter("title = 'story 7'").first().bucket
    )
    for path in run_dir.glob("bucket=*/*.parquet"):
        if path.parent.name != f"bucket={target_bucket}":
            path.write_text("deliberately unreadable")

    payloads = table([make_payload(1, "AA", item("story 7"))], PAYLOADS_SCHEMA)
    assert collect_new(
        table([(1, "AA")], LISTINGS_SCHEMA), payloads, SEARCH_PLAN, store
    ).isEmpty()


def test_keys_are_shuffled_and_trimmed_once_and_items_parsed_once(table, store, plans):
    write_headlines_file(store, "seed", range(300))
    payloads = table(
        [make_payload(1, "AA", item("story 7"), item("story 300"))], PAYLOADS_SCHEMA
    )
    added_df = collect_new(
        table([(1, "AA")], LISTINGS_SCHEMA), payloads, SEARCH_PLAN, store
    )
    assert_rows_equal(added_df.select("title"), make_title_rows([300]))

    (indexing_plan,) = (plan for plan in plans if "FileScan csv" in plan)
    (lookup_plan,) = (plan for plan in plans if "/index/runs/" in plan)
    assert indexing_plan.count("Exchange") == 1
    assert "trim(" in indexing_plan and "trim(" not in lookup_plan
    assert sum("min_by(" in plan for plan in plans) == 1


def test_deduplication_handles_duplicate_padded_and_blank_stored_rows(table, store):
    lines = [
        *[f"AA,,story 1,{URL}"] * 50,
        f",, story 2\t,{URL} ",
        "AA,,story 3,",
        f"AA,, ,{URL}",
    ]
    Path(store.headlines_path, "seed.csv").write_text(
        "\n".join(["ticker,date,title,url", *lines])
    )
    payloads = table(
        [make_payload(1, "AA", *(item(*row) for row in make_title_rows([1, 2, 3, 3])))],
        PAYLOADS_SCHEMA,
    )
    added_df = collect_new(
        table([(1, "AA")], LISTINGS_SCHEMA), payloads, SEARCH_PLAN, store
    )
    assert_rows_equal(added_df.select("title"), make_title_rows([3]))


def test_index_compacts_runs_and_drops_stale_keys_from_modified_files(table, store):
    for step in range(RUNS_PER_MERGE - 1):
        write_headlines_file(store, step, range(100 * step, 100 * step + 5 + 40 * step))
        index = store.index()
    assert sorted(run.n_buckets for run in index.runs) == [1, 2, 4]
    lookup_df = table(
        [(*row, URL) for row in make_title_rows([3, 130, 280])],
        "title string, url string",
    )
    assert_rows_equal(
        index.keys(lookup_df).join(lookup_df, "title").select("title"),
        make_title_rows([3, 130, 280]),
    )

    write_headlines_file(store, "last", [999])
    index = store.index()
    assert len(index.runs) == 1 and index.superseded().count() == RUNS_PER_MERGE
    write_headlines_file(store, 2, [200])
    expected = make_title_rows([*range(5), *range(100, 145), 200, 999])
    assert_rows_equal(store.index().keys().select("title"), expected)
