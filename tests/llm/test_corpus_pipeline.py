"""End-to-end tests for the five pipeline stages, each validated against its own input."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline
from quarterdeck.sources.tables import read_table
from tests.llm.test_credentials import reference_strong_spans
from tests.llm.test_decontamination import reference_report
from tests.llm.test_packing import reference_chunks
from tests.llm.test_simhash import reference_groups
from tests.llm.texts import to_multiset, make_edge_case_rows


def run_pipeline(spark, documents, data_dir, tmp_path):
    documents.write.parquet(str(tmp_path / "documents.parquet"))
    read_table(spark, data_dir, "benchmark").write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    return corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out"))


def test_every_stage_takes_effect(spark, table, tiny_data, tmp_path):
    documents = read_table(spark, tiny_data, "documents")
    schema = documents.schema.toDDL()
    # The password is fake. Reversing the words preserves the language without creating a duplicate.
    source_doc = documents.filter("n_chars > 500").orderBy("doc_id").first()
    leak_text = " ".join(reversed(source_doc.text.split())) + " password = madeUp12345"
    documents = documents.union(
        table(
            [(-4, leak_text, source_doc.lang, source_doc.source, len(leak_text))],
            schema,
        )
    )
    rows = [
        (-1, None, None, None, None),
        (-2, "", "en", "web", 0),
        (-3, "1 2 3", "en", "web", 5),
    ]
    chunks = run_pipeline(
        spark, documents.union(table(rows, schema)), tiny_data, tmp_path
    )
    stage_names = [name for name, _ in corpus_pipeline.STAGES[:-1]]
    stage_dfs = [spark.read.parquet(f"{tmp_path}/out/{name}") for name in stage_names]
    assert all(df.dtypes == documents.dtypes for df in stage_dfs)
    lang_filtered, deduplicated, decontaminated, redacted = (
        df.select("doc_id", "text").collect() for df in stage_dfs
    )

    assert (
        to_multiset(stage_dfs[0]) <= to_multiset(documents)
        and len(lang_filtered) >= 0.99 * documents.count()
    )
    assert {row.doc_id for row in deduplicated} == {
        canonical_id for *_, canonical_id in reference_groups(lang_filtered)
    }
    report = reference_report(
        deduplicated, read_table(spark, tiny_data, "benchmark").collect()
    )
    assert {row.doc_id for row in decontaminated} == {
        row[0] for row in report if not row[-1]
    }
    assert len(lang_filtered) > len(deduplicated) > len(decontaminated) == len(redacted)
    changed_ids = {
        doc_id for doc_id, _ in to_multiset(redacted) - to_multiset(decontaminated)
    }
    assert (
        changed_ids
        == {doc_id for doc_id, text in decontaminated if reference_strong_spans(text)}
        != set()
    )
    assert not any(reference_strong_spans(text) for _, text in redacted)
    packed = chunks.select("doc_id", "start", "length", "doc_tokens", "ids")
    assert to_multiset(packed) == to_multiset(reference_chunks(redacted, 2_048))


def test_each_stage_handles_edge_cases_and_column_name_collisions(
    spark, corpus, tiny_data
):
    documents = corpus(make_edge_case_rows()).withColumn(
        "lang", F.when(F.isnotnull("doc_id"), "en")
    )
    *stage_dfs, chunks = (
        stage(spark, documents, tiny_data) for _, stage in corpus_pipeline.STAGES
    )
    assert all(df.dtypes == documents.dtypes for df in stage_dfs)
    lang_filtered, deduplicated, decontaminated, redacted = (
        to_multiset(df.select("doc_id", "text")) for df in stage_dfs
    )
    non_blank_rows = [
        (doc_id, text)
        for doc_id, text in make_edge_case_rows()
        if text and text.strip()
    ]
    assert lang_filtered == to_multiset(non_blank_rows)
    assert deduplicated == to_multiset({*non_blank_rows, (9_000, None)})
    assert decontaminated == redacted == to_multiset(make_edge_case_rows())
    packed = chunks.select("doc_id", "start", "length", "doc_tokens", "ids")
    assert to_multiset(packed) == to_multiset(
        reference_chunks(make_edge_case_rows(), 2_048)
    )


def test_empty_input_produces_empty_output(spark, tiny_data, tmp_path):
    documents = read_table(spark, tiny_data, "documents").limit(0)
    assert run_pipeline(spark, documents, tiny_data, tmp_path).isEmpty()
