"""A positional inverted index over a corpus, with phrase and proximity search.

The index is a postings table partitioned by document. Each segment holds a few megabytes of
complete documents, and each row lists the positions of one term in one segment. Building the index
therefore needs no shuffle, and the segment size bounds the posting lists of even the most frequent
terms.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterdeck.llm.batches import (
    PUNCTUATION_SPLIT_TABLE,
    chunk_by_size,
    sizes_to_offsets,
    offsets_to_group_ids,
    lookup_word_ids,
    split_words,
    split_text_batches,
    build_vocabulary,
)
from quarterdeck.llm.corpus import ROW_KEY_TYPE, select_keyed_texts, stored
from quarterdeck.operators.skew import fits_broadcast, lookup_join
from quarterdeck.runtime import materialize, register_pickle_by_value

register_pickle_by_value(__name__)

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Sentinel term for the row that stores a segment's document keys and offsets. Words are never
# empty, so it cannot collide with a real term.
_DIRECTORY_TERM = ""

_POSTINGS_SCHEMA = (
    "segment long, term string, frequency long, positions array<int>, "
    f"row_keys array<{ROW_KEY_TYPE}>"
)
_MATCH_SCHEMA = f"row_key {ROW_KEY_TYPE}, phrase string, start long, end long"
_CANDIDATES_PER_STEP = 1_000_000


def tokenize_words(text: Column) -> Column:
    """Tokenize text as the index does: lowercase A-Z and split on non-alphanumeric ASCII."""
    alphabet = "abcdefghijklmnopqrstuvwxyz"
    lowercased = F.translate(F.coalesce(text, F.lit("")), alphabet.upper(), alphabet)
    return F.regexp_extract_all(lowercased, F.lit(WORD_PATTERN), 0)


def _build_postings(batch: pa.RecordBatch, segment_id: int) -> pa.RecordBatch:
    """Build the postings of one segment, with the directory row first."""
    words, doc_offsets = split_words(batch["text"], PUNCTUATION_SPLIT_TABLE)
    terms, term_ids = build_vocabulary(words)
    positions_by_term = (
        np.sort(term_ids.astype(np.int64) << 32 | np.arange(len(words))) & 0xFFFFFFFF
    )
    sizes = np.concatenate(
        [[len(doc_offsets)], np.bincount(term_ids, minlength=len(terms))]
    )
    positions = np.concatenate([doc_offsets, positions_by_term]).astype(np.int32)
    key_offsets = (
        np.minimum(np.arange(len(sizes) + 1, dtype=np.int32), 1) * batch.num_rows
    )
    return pa.record_batch(
        {
            "segment": np.full(len(sizes), segment_id),
            "term": pa.concat_arrays(
                [pa.array([_DIRECTORY_TERM]), terms.cast(pa.string())]
            ),
            "frequency": sizes,
            "positions": pa.ListArray.from_arrays(
                sizes_to_offsets(sizes).astype(np.int32), positions
            ),
            "row_keys": pa.ListArray.from_arrays(key_offsets, batch["row_key"]),
        }
    )


def _flatten_lists(lists: pa.ChunkedArray) -> tuple[pa.Array, np.ndarray]:
    lists = lists.combine_chunks()
    return lists.flatten(), sizes_to_offsets(lists.value_lengths().to_numpy())


class _Segment:
    """The posting lists needed to verify the candidate matches in one segment."""

    def __init__(self, postings: pa.Table):
        self._terms = postings["term"].combine_chunks()
        positions, offsets = _flatten_lists(postings["positions"])
        occurrences = offsets_to_group_ids(offsets) << 32 | positions.to_numpy()
        self._occurrences = np.append(occurrences, len(self._terms) << 32)
        directory_index = self._terms.index(_DIRECTORY_TERM).as_py()
        self._bounds = postings["positions"][directory_index].values.to_numpy()
        self._row_keys = postings["row_keys"][directory_index].values

    def _next_position(
        self, term_ids: np.ndarray, min_positions: np.ndarray
    ) -> np.ndarray:
        """Return each term's first position at or after ``min_positions``.

        If there is none, the returned position is far past the end of the segment.
        """
        indices = np.searchsorted(self._occurrences, (term_ids << 32) + min_positions)
        return self._occurrences[indices] - (term_ids << 32)

    def matches(self, candidates: pa.Table, slop: int) -> pa.Table:
        """Intersect each candidate's starts with its remaining posting lists, rarest term first."""
        words, word_offsets = _flatten_lists(candidates["words"])
        term_ids = lookup_word_ids(words, self._terms)
        by_rarity = _flatten_lists(candidates["by_rarity"])[0].to_numpy()
        starts, start_offsets = _flatten_lists(candidates["starts"])
        starts = starts.to_numpy().astype(np.int64)
        row_indices = offsets_to_group_ids(start_offsets)
        phrase_offsets = word_offsets[row_indices]
        phrase_lengths = np.diff(word_offsets)[row_indices]

        is_match = np.ones(len(starts), bool)
        for rank in range(2, phrase_lengths.max(initial=0)):
            active = np.flatnonzero(is_match & (rank < phrase_lengths))
            offset = by_rarity[phrase_offsets[active] + rank]
            expected = starts[active] + offset
            is_match[active] = (
                self._next_position(term_ids[phrase_offsets[active] + offset], expected)
                <= expected + slop
            )

        # The remaining candidates have every word near its expected position. Now check word order.
        ends = starts.copy()
        for offset in range(phrase_lengths.max(initial=0)):
            active = np.flatnonzero(is_match & (offset < phrase_lengths))
            positions = self._next_position(
                term_ids[phrase_offsets[active] + offset], ends[active]
            )
            is_match[active] = positions <= starts[active] + (
                offset + slop if offset else 0
            )
            ends[active] = positions + 1

        starts = starts[is_match]
        ends = ends[is_match]
        row_indices = row_indices[is_match]
        doc_indices = np.searchsorted(self._bounds, starts, "right") - 1
        matches = {
            "row_key": self._row_keys.take(doc_indices),
            "phrase": candidates["phrase"].take(row_indices),
            "start": starts - self._bounds[doc_indices],
            "end": ends - self._bounds[doc_indices],
        }
        return pa.table(matches).filter(ends <= self._bounds[doc_indices + 1])


@dataclass(frozen=True)
class PositionalIndex:
    """A persisted positional index of every word in a corpus."""

    postings: DataFrame

    @classmethod
    def build(
        cls,
        documents: DataFrame,
        path: str | None = None,
        segment_bytes: int = 4 * 1024 * 1024,
    ) -> PositionalIndex:
        """Build the index and write it to ``path``, by default a new path in the shared directory."""

        def index_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            first_segment_id = TaskContext.get().partitionId() << 32
            for segment_id, batch in enumerate(
                split_text_batches(batches, segment_bytes), first_segment_id
            ):
                yield _build_postings(batch, segment_id)

        postings = select_keyed_texts(documents).mapInArrow(
            index_partition, _POSTINGS_SCHEMA
        )
        return cls(stored(postings, "postings", path))

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> PositionalIndex:
        """Load an index previously written by ``build``."""
        return cls(spark.read.schema(_POSTINGS_SCHEMA).parquet(path))

    def documents(self) -> DataFrame:
        """Return the ``row_key`` and ``n_words`` of each indexed row."""
        directories = self.postings.filter(F.col("term") == _DIRECTORY_TERM)
        word_counts_expr = "transform(row_keys, (row_key, i) -> (row_key, positions[i + 1] - positions[i]))"
        word_counts = directories.selectExpr(
            f"inline({word_counts_expr}) AS (row_key, n_words)"
        )
        return word_counts.withColumn("n_words", F.col("n_words").cast("long"))

    def search(
        self, phrases: DataFrame, slop: int = 0, phrases_per_block: int = 100_000
    ) -> DataFrame:
        """Find all occurrences of the phrases, given as a ``words`` column from ``tokenize_words``.

        A match contains the phrase's words in order within one document, with at most ``slop``
        other words between them in total; zero requires the exact phrase. Returns the document's
        ``row_key``, the space-joined ``phrase``, and the word positions ``start`` and ``end``
        (exclusive, the earliest end for that start). Null and empty phrases match nothing.

        The posting lists of each phrase's two rarest terms are intersected first. The longer lists
        are fetched only for segments that still have a candidate. Each task processes one segment
        and at most about ``phrases_per_block`` phrases.
        """
        if slop < 0:
            raise ValueError("slop cannot be negative")
        ranked_phrases = materialize(self._rank_terms(phrases))
        n_blocks = max(1, math.ceil(ranked_phrases.count() / phrases_per_block))
        block = F.pmod(F.xxhash64("phrase"), F.lit(n_blocks))
        candidates = materialize(
            self._candidates(ranked_phrases, slop).withColumn("block", block)
        )

        terms = F.explode(F.array_append("words", _DIRECTORY_TERM)).alias("term")
        required_terms = materialize(
            candidates.select("segment", "block", terms).distinct()
        )
        if fits_broadcast(required_terms):
            posting_lists = self.postings.join(
                F.broadcast(required_terms), ["segment", "term"]
            )
        else:
            posting_lists = self._lists_of(required_terms).join(
                required_terms, ["segment", "term"]
            )

        def verify_candidates(
            postings: pa.Table, block_candidates: pa.Table
        ) -> pa.Table:
            segment = _Segment(postings)
            chunks = chunk_by_size(
                np.diff(_flatten_lists(block_candidates["starts"])[1]),
                _CANDIDATES_PER_STEP,
            )
            return pa.concat_tables(
                segment.matches(block_candidates[chunk], slop) for chunk in chunks
            )

        # Both sides derive from candidates, so re-alias the columns to disambiguate the grouping keys.
        posting_lists = posting_lists.toDF(*posting_lists.columns).groupBy(
            "segment", "block"
        )
        cogrouped = posting_lists.cogroup(candidates.groupBy("segment", "block"))
        return cogrouped.applyInArrow(verify_candidates, _MATCH_SCHEMA)

    def _lists_of(self, terms: DataFrame) -> DataFrame:
        distinct_terms = terms.select("term").distinct()
        return lookup_join(
            self.postings, distinct_terms, ["term"], "left_semi", row_id="segment"
        )

    def _rank_terms(self, phrases: DataFrame) -> DataFrame:
        """Return the distinct phrases whose words are all in the index.

        ``by_rarity`` holds each phrase's word offsets in ascending order of term frequency.
        """
        distinct_phrases = phrases.select(
            F.array_join("words", " ").alias("phrase")
        ).distinct()
        words = F.split("phrase", " ")
        exploded_words = F.posexplode(words).alias("offset", "term")
        phrase_terms = distinct_phrases.filter("phrase != ''").select(
            "phrase", exploded_words
        )
        term_counts = (
            self._lists_of(phrase_terms)
            .groupBy("term")
            .agg(F.sum("frequency").alias("frequency"))
        )
        rarest_first = F.sort_array(F.collect_list(F.struct("frequency", "offset")))
        return (
            lookup_join(phrase_terms, term_counts, ["term"], "inner", row_id="phrase")
            .groupBy("phrase")
            .agg(rarest_first["offset"].alias("by_rarity"))
            .withColumn("words", words)
            .filter(F.size("by_rarity") == F.size("words"))
        )

    def _candidates(self, ranked_phrases: DataFrame, slop: int) -> DataFrame:
        """Find candidate ``starts`` per segment and phrase by intersecting its two rarest terms."""
        rarest = F.col("by_rarity")[0]
        second_rarest = F.coalesce(F.get("by_rarity", 1), rarest)
        words = F.col("words")

        def get_candidate_starts(offset: Column) -> Column:
            start_ranges = F.transform(
                "positions", lambda pos: F.sequence(pos - offset - slop, pos - offset)
            )
            return F.filter(F.flatten(start_ranges), lambda start: start >= 0)

        rare_terms = F.explode(F.array(words[rarest], words[second_rarest])).alias(
            "term"
        )
        posting_lists = self._lists_of(ranked_phrases.select(rare_terms)).select(
            "segment", "term", "positions"
        )
        posting_lists = materialize(posting_lists)
        with_rarest_term = ranked_phrases.withColumn("term", words[rarest])
        rarest_postings = lookup_join(
            posting_lists, with_rarest_term, ["term"], "inner", row_id="segment"
        )
        initial_candidates = rarest_postings.withColumns(
            {"starts": get_candidate_starts(rarest), "term": words[second_rarest]}
        )
        return (
            initial_candidates.drop("positions")
            .join(posting_lists.toDF(*posting_lists.columns), ["segment", "term"])
            .withColumn(
                "starts",
                F.array_intersect("starts", get_candidate_starts(second_rarest)),
            )
            .filter(F.size("starts") > 0)
            .drop("term", "positions")
        )
