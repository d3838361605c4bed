"""Detect license texts and notices using the Dice coefficient over word bigrams.

A license is usually a small part of its document and may appear more than once, so each template is
compared with every word span. To reach a coefficient of t, a span needs between t / (2 - t) and
(2 - t) / t times as many bigrams as the template. This size filter prunes most templates for a
document, and most spans for a template, before any coefficient is computed. It introduces no false
negatives.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Iterator, Sequence
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterdeck.llm.batches import (
    PUNCTUATION_SPLIT_TABLE,
    sizes_to_offsets,
    distinct_pairs,
    offsets_to_group_ids,
    lookup_word_ids,
    concat_ranges,
    split_words,
    split_text_batches,
    build_vocabulary,
)
from quarterdeck.llm.corpus import select_id_and_text
from quarterdeck.llm.license_texts import TEMPLATES
from quarterdeck.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

# Spelling variants mapped to the canonical form used for matching.
EQUIVALENT_SPELLINGS = {"licenc": "licens", "https:": "http:"}

# Latin-1 symbols and the General Punctuation block (typographic spaces, quotes and dashes).
_UNICODE_PUNCTUATION_PATTERN = r"[\x{A0}-\x{BF}\x{2000}-\x{206F}]"

_FINDING_FIELDS = "license: string, dice: double, start_word: long, end_word: long"
_FINDING_TYPE = pa.struct(
    {
        "license": pa.string(),
        "dice": pa.float64(),
        "start_word": pa.int64(),
        "end_word": pa.int64(),
    }
)
_EPSILON = 1e-9

_VERSIONED_NAME = re.compile(r"(.+)-(\d)\.(\d)")
_VERSION_IN_WORDS = re.compile(r"\bv?(\d)(?: (\d))?\b")

# A span ends at its last matching bigram, so a different version number may fall just after it.
_MAX_VERSION_DISTANCE = 3


class Finding(NamedTuple):
    """A span of normalised words (end exclusive) and its similarity to a license template."""

    license: str
    dice: float
    start_word: int
    end_word: int


def split_normalised_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Normalise case, punctuation and spelling, and return the words and per-text offsets."""
    texts = pc.replace_substring_regex(
        pc.utf8_lower(texts), _UNICODE_PUNCTUATION_PATTERN, " "
    )
    for variant, canonical in EQUIVALENT_SPELLINGS.items():
        texts = pc.replace_substring(texts, variant, canonical)
    return split_words(texts, PUNCTUATION_SPLIT_TABLE)


def _previous_bigram_positions(words: pa.Array) -> np.ndarray:
    """Return the position of each bigram's previous occurrence in the text, or -1 if none."""
    word_ids = build_vocabulary(words)[1].astype(np.int64)
    bigrams = word_ids[:-1] << 32 | word_ids[1:]
    order = np.argsort(bigrams, kind="stable")
    prev_positions = np.full(len(bigrams), -1)
    prev_positions[order[1:]] = np.where(
        bigrams[order[1:]] == bigrams[order[:-1]], order[:-1], -1
    )
    return prev_positions


def _verify_version(finding: Finding, words: pa.Array) -> Finding:
    """Relabel a fuzzy match as an unknown version unless it states its template's version."""
    if finding.dice == 1 or not (
        name_match := _VERSIONED_NAME.fullmatch(finding.license)
    ):
        return finding
    family, *version = name_match.groups()
    span_text = " ".join(
        words[finding.start_word : finding.end_word + _MAX_VERSION_DISTANCE].to_pylist()
    )
    if any(
        [major, minor or "0"] == version
        for major, minor in _VERSION_IN_WORDS.findall(span_text)
    ):
        return finding
    return finding._replace(license=f"LicenseRef-{family}-Unknown-Version")


def _finding_weight(finding: Finding) -> float:
    return finding.dice * (finding.end_word - finding.start_word)


class TemplateIndex:
    """An inverted index over the bigrams of (license, text) templates."""

    def __init__(self, templates: Sequence[tuple[str, str]], min_dice: float):
        self._licenses = [name for name, _ in templates]
        self._min_dice = min_dice
        words, offsets = split_normalised_words(
            pa.array([text for _, text in templates], pa.string())
        )
        self._vocabulary = words.unique()
        _, template_ids, bigram_codes = self._known_pairs(words, offsets)
        self._bigrams, bigram_ids = np.unique(bigram_codes, return_inverse=True)
        self._contents = np.split(
            bigram_ids, np.searchsorted(template_ids, range(1, len(templates)))
        )
        posting_bigram_ids, self._holders = distinct_pairs(bigram_ids, template_ids)
        self._n_holders = np.bincount(posting_bigram_ids)
        self._sizes = np.bincount(self._holders, minlength=len(templates))
        if not templates or not self._sizes.all() or not 0 < min_dice <= 1:
            raise ValueError(
                "every template needs two words, and min_dice must be in (0, 1]"
            )
        self._least = np.ceil(
            self._sizes * min_dice / (2 - min_dice) - _EPSILON
        ).astype(int)
        self._most = np.floor(
            self._sizes * (2 - min_dice) / min_dice + _EPSILON
        ).astype(int)

    def _known_pairs(
        self, words: pa.Array, offsets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the position, text id and code of each bigram with both words in the vocabulary."""
        word_ids = lookup_word_ids(words, self._vocabulary)
        text_ids = offsets_to_group_ids(offsets)
        positions = np.flatnonzero(
            (word_ids[:-1] >= 0) & (word_ids[1:] >= 0) & (text_ids[:-1] == text_ids[1:])
        )
        return (
            positions,
            text_ids[positions],
            word_ids[positions] << 32 | word_ids[positions + 1],
        )

    def find(self, texts: pa.Array) -> list[list[Finding]]:
        """Return each text's findings, best first. Where findings overlap, keep only the best."""
        words, offsets = split_normalised_words(texts)
        positions, text_ids, bigram_codes = self._known_pairs(words, offsets)
        bigram_ids = np.searchsorted(self._bigrams, bigram_codes) % len(self._bigrams)
        is_hit = self._bigrams[bigram_ids] == bigram_codes
        positions = positions[is_hit]
        text_ids = text_ids[is_hit]
        bigram_ids = bigram_ids[is_hit]
        findings = [[] for _ in range(len(texts))]
        for row, pairs in groupby(
            self._candidates(text_ids, bigram_ids), key=lambda pair: pair[0]
        ):
            row_slice = slice(*np.searchsorted(text_ids, [row, row + 1]))
            row_words = words[offsets[row] : offsets[row + 1]]
            prev_positions = _previous_bigram_positions(row_words)
            hit_masks = {
                template_id: np.zeros(len(prev_positions), bool)
                for _, template_id in pairs
            }
            for template_id, is_hit in hit_masks.items():
                is_hit[positions[row_slice] - offsets[row]] = np.isin(
                    bigram_ids[row_slice], self._contents[template_id]
                )
            selected = self._without_overlaps(hit_masks, prev_positions)
            findings[row] = [
                _verify_version(finding, row_words) for finding in selected
            ]
        return findings

    def _candidates(
        self, text_ids: np.ndarray, bigram_ids: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Return the sorted (text id, template id) pairs that share enough distinct bigrams."""
        text_ids, bigram_ids = distinct_pairs(text_ids, bigram_ids)
        n_postings = self._n_holders[bigram_ids]
        template_ids = self._holders[
            concat_ranges(sizes_to_offsets(self._n_holders)[bigram_ids], n_postings)
        ]
        pairs, n_common = np.unique(
            np.repeat(text_ids, n_postings) << 32 | template_ids, return_counts=True
        )
        pairs = pairs[n_common >= self._least[pairs & 0xFFFFFFFF]]
        return (divmod(pair, 2**32) for pair in pairs.tolist())

    def _runs(
        self, template_id: int, is_hit: np.ndarray, prev_positions: np.ndarray
    ) -> Iterator[Finding]:
        """Yield the best qualifying span starting at each bigram that matches the template."""
        first_positions = np.empty(0, np.int64)
        next_start = len(prev_positions)
        # Iterate backwards so each start can reuse the first occurrences found for the next start.
        for start in np.flatnonzero(is_hit)[::-1].tolist():
            first_positions = np.concatenate(
                [np.arange(start, next_start), first_positions]
            )
            first_positions = first_positions[prev_positions[first_positions] < start][
                : self._most[template_id]
            ]
            next_start = start
            if span := self._best_run(template_id, is_hit, first_positions):
                yield span

    def _best_run(
        self, template_id: int, is_hit: np.ndarray, first_positions: np.ndarray
    ) -> Finding | None:
        """Return the best span from one start position, or None if it is below ``min_dice``.

        ``first_positions`` holds the first occurrence of each distinct bigram from that start on.
        """
        ends = np.flatnonzero(is_hit[first_positions])
        if len(ends) < self._least[template_id]:
            return None
        dice = 2 * np.arange(1, len(ends) + 1) / (ends + 1 + self._sizes[template_id])
        if (best_dice := float(dice.max())) <= self._min_dice - _EPSILON:
            return None
        last_position = first_positions[ends[dice == best_dice][-1]]
        return Finding(
            self._licenses[template_id],
            best_dice,
            int(first_positions[0]),
            int(last_position) + 2,
        )

    def _without_overlaps(
        self, hit_masks: dict[int, np.ndarray], prev_positions: np.ndarray
    ) -> list[Finding]:
        """Greedily select non-overlapping spans across all templates, best first.

        A span that extends into a selected one is replaced by the best span with the same start
        that ends before the overlap.
        """
        heap = []
        selected = []
        covered = bytearray(len(prev_positions) + 1)

        def push_span(span: Finding, template_id: int) -> None:
            heapq.heappush(
                heap, (-span.dice, span.start_word - span.end_word, span, template_id)
            )

        for template_id, is_hit in hit_masks.items():
            for span in self._runs(template_id, is_hit, prev_positions):
                push_span(span, template_id)
        while heap:
            *_, span, template_id = heapq.heappop(heap)
            start, end = span.start_word, span.end_word
            if (overlap_start := covered.find(1, start, end)) < 0:
                selected.append(span)
                covered[start:end] = b"\1" * (end - start)
            elif overlap_start > start + 1:
                first_positions = start + np.flatnonzero(
                    prev_positions[start : overlap_start - 1] < start
                )
                if shorter_span := self._best_run(
                    template_id, hit_masks[template_id], first_positions
                ):
                    push_span(shorter_span, template_id)
        return selected


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_dice: float = 0.8,
) -> DataFrame:
    """Return ``doc_id``, the best ``license`` and its ``dice`` (null if none), and all ``findings``.

    ``templates`` are (license, text) pairs and are serialised in the task closure. Findings are
    ranked by word count times Dice coefficient, so a full license ranks above a short phrase. Ties
    are broken by the higher coefficient and then by name. A fuzzy match whose version is missing or
    differs from its template's is reported as an unknown version of that license.

    A null or empty text has no findings. Every input row produces one output row, including
    duplicates and rows with a null id. Texts are never truncated, other columns are ignored, and
    empty input returns no rows. No shuffle is required.
    """
    index = TemplateIndex(templates, min_dice)

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            ranked = [
                sorted(doc_findings, key=_finding_weight, reverse=True)
                for doc_findings in index.find(batch["text"])
            ]
            findings = pa.array(ranked, pa.list_(_FINDING_TYPE))
            yield pa.record_batch({"doc_id": batch["doc_id"], "findings": findings})

    schema = f"doc_id long, findings array<struct<{_FINDING_FIELDS}>>"
    top_finding_columns = [
        F.get("findings", 0)[name].alias(name) for name in ("license", "dice")
    ]
    findings_df = select_id_and_text(documents).mapInArrow(scan_batches, schema)
    return findings_df.select("doc_id", *top_finding_columns, "findings")
