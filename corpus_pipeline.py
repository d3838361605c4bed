"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the output of the previous one. Stage output is checkpointed to Parquet and read
back, so losing an executor recomputes at most part of one stage.

Every stage processes texts of any length without truncation, accepts extra columns of any name and
nulls in any column, and returns an empty table for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterdeck.llm import credentials, decontamination, language, queries, simhash
from quarterdeck.llm.corpus import stored
from quarterdeck.runtime import new_scratch_path
from quarterdeck.sources.files import require_empty_folder
from quarterdeck.sources.tables import read_table


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language ID model on the labelled documents and drop the documents it rejects.

    Rows with a null ``lang`` are excluded from training. Null and empty texts are dropped, and
    duplicate rows are either all kept or all dropped.
    """
    return language.drop_unidentified_languages(docs, language.fit_language_model(docs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster, linked by SimHash Hamming distance <= 4.

    The document with the smallest id is kept, with null ids sorted last. Duplicate rows collapse to
    one row, as do all null and empty texts.
    """
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def drop_benchmark_quotes(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents in which benchmark word 13-grams cover at least 5% of the text.

    Null and empty texts are kept, and duplicate rows are either all kept or all dropped.
    """
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def mask_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact all credentials and recompute ``n_chars``.

    All rows are kept, including duplicates. Null texts and texts without credentials are unchanged.
    """
    redacted_df = credentials.redact_credentials(docs)
    if "n_chars" not in docs.columns:
        return redacted_df
    return redacted_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split each document's token ids into chunks and pack them into 2,048-token sequences.

    A null or empty text yields only the end-of-document token. Duplicate rows are each packed.
    """
    return queries.pack_with_checksums(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("decontamination", drop_benchmark_quotes),
    ("secret_scan", mask_credentials),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, out: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final output.

    Stage outputs are written under ``out``, which defaults to a new shared scratch path.
    """
    out = out or new_scratch_path(spark, "corpus")
    require_empty_folder(spark, out)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name, f"{out}/{name}")
    return docs
