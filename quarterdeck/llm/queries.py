"""Built-in reports over the ``documents``, ``labels``, ``benchmark`` and ``embeddings`` tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterdeck.llm import (
    credentials,
    decontamination,
    filter_audit,
    language,
    licenses,
    max_score,
    packing,
    paragraphs,
    quality,
    simhash,
    token_ledger,
    toxicity,
    whitening,
)
from quarterdeck.llm.corpus import text_digest, flag_exact_duplicates
from quarterdeck.llm.positional_index import PositionalIndex
from quarterdeck.llm.tokenizing import tokenizer_path
from quarterdeck.llm.vectors import quantize_embeddings
from quarterdeck.runtime import new_scratch_path, repartition_small_scan
from quarterdeck.sources.tables import read_table

PACKING_TOKENIZER = "word_bpe_49k"
COUNTED_TOKENIZERS = ("word_bpe_49k", "byte_bpe_50k")
END_OF_DOCUMENT_ID = 1
TOXICITY_THRESHOLD = 0.3
BASE_MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _read_repartitioned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(
        read_table(spark, data_dir, "documents"), "doc_id", rows_per_task=1_000
    )


def _in_fold(fold: int, n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % n_folds == fold


def _format_records(records: Column, *fields: str) -> Column:
    """Format an array of structs as comma-separated records with colon-separated fields."""
    formatted = F.transform(
        records, lambda record: F.concat_ws(":", *(record[name] for name in fields))
    )
    return F.array_join(formatted, ",")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 13-grams, and the items they match."""
    index = PositionalIndex.build(_read_repartitioned_documents(spark, data_dir))
    return decontamination.measure_contamination(
        index, read_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate group."""
    groups_df = simhash.find_near_duplicate_groups(
        _read_repartitioned_documents(spark, data_dir)
    )
    return groups_df.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def pack_with_checksums(documents: DataFrame) -> DataFrame:
    """Pack documents into 2,048-token sequences, returning each piece's token ids and checksum."""
    tokenizer = tokenizer_path(PACKING_TOKENIZER)
    pieces_df = packing.pack_documents(documents, tokenizer, end_id=END_OF_DOCUMENT_ID)
    checksum = F.crc32("ids").alias("ids_crc32")
    position_cols = ["sequence_id", "offset"]
    return pieces_df.select(
        "doc_id", "start", "length", checksum, "doc_tokens", *position_cols, "ids"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the packed sequences and its token id checksum."""
    return pack_with_checksums(_read_repartitioned_documents(spark, data_dir)).drop(
        "ids"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, with a quarter of them ``held_out`` from training."""
    held_out = _in_fold(2, n_folds=4)
    train_labels = read_table(spark, data_dir, "labels").filter(~held_out)
    model = toxicity.fit_from_document_labels(
        read_table(spark, data_dir, "documents"), train_labels
    )
    return toxicity.score_toxicity(
        _read_repartitioned_documents(spark, data_dir), model
    ).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, with a third of them ``held_out`` from training."""
    held_out = _in_fold(1, n_folds=3)
    model = language.fit_language_model(
        read_table(spark, data_dir, "documents").filter(~held_out)
    )
    predictions_df = language.identify_languages(
        _read_repartitioned_documents(spark, data_dir), model
    )
    return predictions_df.select(
        "doc_id", held_out.alias("held_out"), *predictions_df.columns[1:]
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's best license match, and all matches as license:start_word:end_word."""
    findings = _format_records(F.col("findings"), "license", "start_word", "end_word")
    scanned_df = licenses.scan_licenses(_read_repartitioned_documents(spark, data_dir))
    return scanned_df.withColumn("findings", findings)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base measures and whether it fails a base rule or passes all rules."""
    results_df = quality.apply_rules(
        read_table(spark, data_dir, "documents"), reported=BASE_MEASURES
    )
    base_failed = quality.RULES["too_short"](F.col) | quality.RULES["repeated_words"](
        F.col
    )
    return results_df.select(
        "doc_id", *BASE_MEASURES, base_failed.alias("base_failed"), "kept"
    )


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate paragraphs and passages, listing each removed span as start:end."""
    deduplicated_df = paragraphs.remove_duplicate_spans(
        _read_repartitioned_documents(spark, data_dir)
    )
    return deduplicated_df.select(
        "doc_id",
        (F.col("n_removed_words") > 0).alias("has_repeats"),
        "n_removed_words",
        "n_paragraph_words",
        _format_records(F.col("removed"), "start", "end").alias("removed"),
        "text",
    )


def credential_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and hash each document's strong findings, and list all findings as kind:start:end.

    A strong finding spans its full match, so the span of an assignment starts at the variable name.
    """
    strong_kinds = credentials.STRONG_KINDS
    fields = ("kind", "start", "end")
    all_kinds = F.lit([pattern.kind for pattern in credentials.CREDENTIAL_PATTERNS])

    def to_sortable_span(span: Column) -> Column:
        start = F.when(span["kind"].isin(*strong_kinds), span["match_start"]).otherwise(
            span["start"]
        )
        rank = F.array_position(all_kinds, span["kind"]).alias("rank")
        return F.struct(
            start.alias("start"),
            rank,
            *(span[name].alias(name) for name in ("end", "kind")),
        )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    findings_df = credentials.find_credentials(read_table(spark, data_dir, "documents"))
    return findings_df.withColumn(
        "spans", F.sort_array(F.transform("spans", to_sortable_span))
    ).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in strong_kinds
        ),
        F.sha2(_format_records(filter_spans(*strong_kinds), *fields), 256).alias(
            "base_sha256"
        ),
        _format_records(F.col("spans"), *fields).alias("spans"),
    )


def token_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count documents and tokens by source, language and tokenizer, before and after deduplication.

    A ledger tracks the corpus through preprocessing: documents are inserted with estimated counts,
    the counts are updated after tokenization, and later exact duplicates of a text are deleted.
    """
    documents = read_table(spark, data_dir, "documents")
    tokenizer_paths = {name: tokenizer_path(name) for name in COUNTED_TOKENIZERS}
    ledger = token_ledger.TokenLedger(spark, new_scratch_path(spark, "token-ledger"))
    ledger.commit("arrival", token_ledger.estimate_tokens(documents, PACKING_TOKENIZER))
    counts_df = token_ledger.count_tokens(
        _read_repartitioned_documents(spark, data_dir), tokenizer_paths
    )
    ledger.commit("tokenizing", counts_df)
    raw_totals_df = ledger.totals()
    duplicates_df = flag_exact_duplicates(
        documents.select("doc_id", text_digest())
    ).filter("is_later_copy")
    ledger.commit("removal of copies", deleted=duplicates_df)

    renames = {"n_documents": "n_distinct_documents", "n_tokens": "n_distinct_tokens"}
    combined_df = raw_totals_df.unionByName(
        ledger.totals().withColumnsRenamed(renames), allowMissingColumns=True
    )
    sums = [F.sum(name).alias(name) for name in (*renames, *renames.values())]
    return combined_df.fillna(0).groupBy(*token_ledger.GROUP_COLUMNS).agg(*sums)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 neighbors of every 50th embedding by fixed-point inner product."""
    embeddings = quantize_embeddings(
        read_table(spark, data_dir, "embeddings"), scale=256
    )
    vectors = max_score.embeddings_to_term_vectors(embeddings)
    return max_score.top_k(vectors, vectors.filter(F.col("vec_id") % 50 == 0), k=5)


def whitened_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 8 whitened components of each fixed-point embedding, one row per component.

    ``deviation`` is the squared distance from the mean, multiplied by ``n`` squared to keep it an
    exact integer. It is null on 64-bit overflow.
    """
    embeddings = quantize_embeddings(
        read_table(spark, data_dir, "embeddings"), scale=1_024, offset=100_000
    )
    result = whitening.whiten(embeddings, n_components=8)
    moments = result.whitener.moments
    n = F.lit(moments.weight).cast("long")
    sums = F.lit(list(moments.sums)).cast("array<long>")
    scaled_diffs = F.zip_with(
        "embedding", sums, lambda x, s: F.try_subtract(F.try_multiply(n, x), s)
    )
    squares = F.transform(scaled_diffs, lambda diff: F.try_multiply(diff, diff))
    deviation = F.aggregate(squares, F.lit(0).cast("long"), F.try_add)
    whitened_df = result.rows.select("vec_id", deviation.alias("deviation"), "whitened")
    explained = F.lit(result.whitener.explained.tolist()).cast("array<double>")
    return whitened_df.select(
        "*", F.posexplode("whitened").alias("place", "value")
    ).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        n.alias("n"),
        "deviation",
        F.col("value").alias("whitened"),
        F.get(explained, "place").alias("explained"),
        F.lit(result.identity_error()).alias("identity_error"),
    )


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, by language, what five text filters remove at each step of all 120 orderings."""
    documents, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return filter_audit.audit_text_filters(documents, labels)
