"""Test incrementally maintained token totals against a full recomputation."""

from __future__ import annotations

import random
from collections import defaultdict
from pathlib import Path
from unittest.mock import Mock

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models

from quarterdeck.llm import queries
from quarterdeck.llm.token_ledger import COUNT_SCHEMA, TokenLedger, count_tokens
from quarterdeck.llm.tokenizing import TokenCounter, tokenizer_path
from tests import by_hand
from tests.llm.texts import to_multiset, make_edge_case_rows


def reference_totals(counts):
    groups = defaultdict(list)
    for _, *group, n_tokens in counts:
        groups[tuple(group)].append(n_tokens or 0)
    return to_multiset(
        (*group, len(values), sum(values)) for group, values in groups.items()
    )


def test_tokenizer_with_cross_word_merges_counts_full_texts():
    vocabulary = {"e": 0, " ": 1, "o": 2, "e ": 3}
    cross_word_bpe = Tokenizer(models.BPE(vocabulary, [("e", " ")])).to_str()
    definitions = [
        cross_word_bpe,
        Path(tokenizer_path("byte_bpe_50k")).read_text(encoding="utf-8"),
    ]
    texts = ["e o e o", "", "oe e"]
    expected = [
        [len(tokenizer.encode(text, add_special_tokens=False)) for text in texts]
        for tokenizer in map(Tokenizer.from_str, definitions)
    ]
    assert [
        list(counts) for counts in TokenCounter(definitions).count(pa.array(texts))
    ] == expected


def test_count_tokens_matches_tokenizer_on_edge_cases(corpus):
    tokenizer_paths = {
        name: tokenizer_path(name) for name in ("word_bpe_49k", "byte_bpe_50k")
    }
    documents = corpus(make_edge_case_rows()).withColumns(
        {"source": F.lit("web"), "lang": F.lit(None)}
    )
    expected = [
        (
            doc_id,
            "web",
            None,
            name,
            len(tokenizer.encode(text or "", add_special_tokens=False)),
        )
        for name, tokenizer in zip(
            tokenizer_paths, map(Tokenizer.from_file, tokenizer_paths.values())
        )
        for doc_id, text in make_edge_case_rows()
    ]
    assert to_multiset(count_tokens(documents, tokenizer_paths)) == to_multiset(
        expected
    )
    assert count_tokens(documents.limit(0), tokenizer_paths).isEmpty()


def test_incremental_totals_match_full_recompute_on_random_batches(
    spark, table, tmp_path
):
    ledger, rng, current_rows, history = (
        TokenLedger(spark, str(tmp_path)),
        random.Random(5),
        [],
        [],
    )
    choices = [
        [None, *range(15)],
        ["a", "b", None],
        ["en", None],
        ["v1", "v2"],
        [None, 0, 5, 70],
    ]
    for batch_id in range(4):
        counts = [tuple(map(rng.choice, choices)) for _ in range(20)]
        deleted_ids = rng.sample(choices[0], 4)
        upsert_keys = {(row[0], row[3]) for row in counts}
        current_rows = [
            row
            for row in current_rows
            if row[0] not in deleted_ids and row[::3] not in upsert_keys
        ]
        current_rows += counts
        history.append(reference_totals(current_rows))
        changes = table(counts, COUNT_SCHEMA), table(zip(deleted_ids), "doc_id int")
        assert ledger.commit(str(batch_id), *changes)
        assert not ledger.commit("0", *changes)
    assert [to_multiset(ledger.totals(version)) for version in range(1, 5)] == history

    rollups = ledger.rollups()
    assert (
        to_multiset(rollups.filter("level = 'source and lang'").drop("level"))
        == history[-1]
    )
    by_source = reference_totals((*row[:2], None, *row[3:]) for row in current_rows)
    assert to_multiset(rollups.filter("level = 'source'").drop("level")) == by_source


def test_batch_interrupted_before_commit_leaves_totals_unchanged(
    spark, table, tmp_path, monkeypatch
):
    ledger = TokenLedger(spark, str(tmp_path))
    counts = table([(1, "web", "en", "v1", 5)], COUNT_SCHEMA)
    assert ledger.totals().isEmpty()
    assert ledger.commit("empty")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(TokenLedger, "_record", Mock(side_effect=InterruptedError))
        ledger.commit("first", counts, deleted=counts)
    assert len(list(tmp_path.glob("batch-*/totals"))) == 2 and ledger.totals().isEmpty()
    assert ledger.commit("first", counts)
    assert to_multiset(ledger.totals()) == to_multiset([("web", "en", "v1", 1, 5)])
    assert ledger.commit("second", deleted=counts)
    assert ledger.totals().isEmpty()


def test_single_row_batch_reads_only_one_bucket(spark, table, tmp_path):
    ledger = TokenLedger(spark, str(tmp_path), n_buckets=8)
    ledger.commit(
        "all", table([(n, "web", "en", "v1", 10) for n in range(50)], COUNT_SCHEMA)
    )
    (batch_dir,) = tmp_path.glob("batch-*")
    target_bucket = (
        spark.read.parquet(f"{batch_dir}/counts").filter("doc_id = 7").first().bucket
    )
    for path in [
        *batch_dir.glob("counts/*/*.parquet"),
        *batch_dir.glob("entries/*.parquet"),
    ]:
        if path.parent.name != f"bucket={target_bucket}":
            path.write_text("deliberately unreadable")
    ledger.commit("one", table([(7, "web", "de", "v1", 3)], COUNT_SCHEMA))
    assert to_multiset(ledger.totals()) == to_multiset(
        [("web", "en", "v1", 49, 490), ("web", "de", "v1", 1, 3)]
    )


def test_token_totals_report_matches_reference(spark, tiny_data):
    documents = sorted(
        by_hand.read_raw_rows(tiny_data, "documents"), key=lambda row: row["doc_id"]
    )
    first_id_by_text = {row["text"]: row["doc_id"] for row in reversed(documents)}
    counts = defaultdict(list)
    for version in queries.COUNTED_TOKENIZERS:
        tokenizer = Tokenizer.from_file(tokenizer_path(version))
        for row in documents:
            n_tokens = len(tokenizer.encode(row["text"], add_special_tokens=False))
            group, is_first = (row["source"], row["lang"]), int(
                first_id_by_text[row["text"]] == row["doc_id"]
            )
            counts[*group, version].append((1, n_tokens, is_first, is_first * n_tokens))
    expected = [(*group, *map(sum, zip(*values))) for group, values in counts.items()]
    assert to_multiset(queries.token_totals(spark, tiny_data)) == to_multiset(expected)
    assert len(first_id_by_text) < len(documents)
