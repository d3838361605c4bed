"""Quality rules evaluated as a short-circuit cascade, using only Spark SQL expressions.

A document fails if any rule rejects it, so rule order never changes the result. It does affect
cost, which is lowest when rules run in descending order of rejection rate per unit cost. Both are
measured on a sample. The cascade is a single CASE expression that stops at the first rejection.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterdeck.functions.columns import let_bind
from quarterdeck.llm.corpus import select_id_and_text, text_or_empty
from quarterdeck.operators.skew import is_sampled
from quarterdeck.runtime import materialize

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_POSITION_BITS = 31
_PROFILE_REPETITIONS = (1, 8, 64)
_MIN_ELAPSED_SECONDS = 1e-3


def _words() -> Column:
    return F.regexp_extract_all("text", F.lit(_WORD_PATTERN), 0)


def _non_blank_lines() -> Column:
    return F.filter(F.split("text", "\n"), lambda line: line.rlike(_WORD_PATTERN))


def _count(pattern: str) -> Callable[[], Column]:
    return lambda: F.regexp_count("text", F.lit(pattern))


def _filter_duplicates_by_key(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the items with a duplicate ``key``. Sorting the items must also sort their keys."""

    def filter_adjacent_duplicates(sorted_items: Column) -> Column:
        def is_duplicate(item: Column, index: Column) -> Column:
            prev_item = F.get(sorted_items, index - 1)
            next_item = F.get(sorted_items, index + 1)
            return (key(item) == key(prev_item)) | (key(item) == key(next_item))

        return F.filter(sorted_items, is_duplicate)

    return let_bind(F.sort_array(items), filter_adjacent_duplicates)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by word trigrams that occur more than once.

    Trigrams are first sorted as longs, with the hash in the high bits and the position in the low
    bits. Only those with a duplicate hash are then compared word by word.
    """

    def trigram_at(pos: Column) -> list[Column]:
        return [words[pos], words[pos + 1], words[pos + 2]]

    def encode_trigram(pos: Column) -> Column:
        return F.shiftleft(F.hash(*trigram_at(pos)).cast("long"), _POSITION_BITS) + pos

    def decode_trigram(code: Column) -> Column:
        pos = code.bitwiseAND(2**_POSITION_BITS - 1).cast("int")
        return F.struct(
            F.concat_ws(" ", *trigram_at(pos)).alias("words"), pos.alias("at")
        )

    codes = F.transform(F.sequence(F.lit(0), F.size(words) - 3), encode_trigram)
    candidates = _filter_duplicates_by_key(
        codes, lambda code: F.shiftright(code, _POSITION_BITS)
    )
    repeated = _filter_duplicates_by_key(
        F.transform(candidates, decode_trigram), lambda trigram: trigram["words"]
    )
    covered = F.flatten(
        F.transform(repeated["at"], lambda pos: F.array(pos, pos + 1, pos + 2))
    )
    return F.when(F.size(words) > 3, F.size(F.array_distinct(covered))).otherwise(0)


# Text statistics available to rules. Words are split on ASCII whitespace; blank lines are ignored.
MEASURES: Mapping[str, Callable[[], Column]] = {
    "n_words": lambda: F.size(_words()),
    "word_chars": lambda: F.length(F.array_join(_words(), "")),
    "n_symbols": _count("[#*$%&|<>]"),
    "n_lines": lambda: F.size(_non_blank_lines()),
    "n_dup_lines": lambda: let_bind(
        _non_blank_lines(),
        lambda lines: F.size(lines) - F.size(F.array_distinct(lines)),
    ),
    "n_repeat_words": lambda: let_bind(_words(), _count_repeated_words),
    "n_capitals": _count(r"\p{Lu}"),
    "n_digits": _count("[0-9]"),
    "n_trailing_off": lambda: F.size(
        F.filter(
            _non_blank_lines(), lambda line: line.endswith("...") | line.endswith("…")
        )
    ),
}

# A rule takes a function that looks up a measure by name, and returns true if the text fails.
Rule = Callable[[Callable[[str], Column]], Column]

RULES: Mapping[str, Rule] = {
    "too_short": lambda measure: measure("n_words") < 50,
    "repeated_words": lambda measure: 100 * measure("n_repeat_words")
    > 50 * measure("n_words"),
    "repeated_lines": lambda measure: 100 * measure("n_dup_lines")
    > 30 * measure("n_lines"),
    "odd_word_length": lambda measure: ~F.try_divide(
        measure("word_chars"), measure("n_words")
    ).between(3, 12),
    "many_symbols": lambda measure: 100 * measure("n_symbols")
    > 10 * measure("n_words"),
    "mostly_capitals": lambda measure: 100 * measure("n_capitals")
    > 50 * measure("word_chars"),
    "many_digits": lambda measure: 100 * measure("n_digits")
    > 30 * measure("word_chars"),
    "lines_trail_off": lambda measure: 100 * measure("n_trailing_off")
    > 30 * measure("n_lines"),
    "placeholder": lambda measure: F.col("text").rlike("(?i)lorem ipsum"),
}


@dataclass(frozen=True)
class RuleProfile:
    """A rule's rejection rate (``selectivity``) and runtime in seconds (``cost``) on a sample."""

    name: str
    selectivity: float
    cost: float


def _compute_measures(documents: DataFrame, measure_names: Sequence[str]) -> DataFrame:
    columns = {name: MEASURES[name]().cast("long") for name in measure_names}
    return select_id_and_text(documents).withColumns(columns)


def _failure_condition(rule: Rule, reported: Sequence[str]) -> Column:
    """Build the rule's predicate, reusing ``reported`` measures and computing the rest inline."""
    condition = rule(
        lambda name: F.col(name) if name in reported else MEASURES[name]().cast("long")
    )
    return F.coalesce(condition, F.lit(False))


def _first_failed_rule(
    rules: Mapping[str, Rule], order: Sequence[str], reported: Sequence[str]
) -> Column:
    case_expr = F.when(F.lit(False), F.lit(None).cast("string"))
    for name in order:
        case_expr = case_expr.when(_failure_condition(rules[name], reported), name)
    return case_expr


def profile_rules(
    documents: DataFrame,
    rules: Mapping[str, Rule] = RULES,
    reported: Sequence[str] = (),
    sample_rows: int = 1_000,
) -> list[RuleProfile]:
    """Profile each rule on up to ``sample_rows`` documents, highest rejection rate per cost first.

    The ``reported`` measures are computed before the cascade, so they add nothing to a rule's cost.
    """
    in_sample = is_sampled("doc_id", sample_rows / max(1, documents.count()))
    sample_df = materialize(
        _compute_measures(documents.filter(in_sample).limit(sample_rows), reported)
    )

    def time_condition(condition: Column, n_repeats: int) -> tuple[float, float]:
        repeated_df = sample_df.withColumn(
            "repeat", F.explode(F.sequence(F.lit(1), F.lit(n_repeats)))
        )
        start_time = time.perf_counter()
        (rejection_rate,) = repeated_df.select(F.avg(condition.cast("int"))).first()
        return time.perf_counter() - start_time, rejection_rate or 0.0

    overhead = min(time_condition(F.col("text") == "", 1)[0] for _ in range(2))
    profiles = []
    for name, rule in rules.items():
        # Repeat the sample for fast rules until their runtime clearly exceeds the job overhead.
        for n_repeats in _PROFILE_REPETITIONS:
            elapsed, rejection_rate = time_condition(
                _failure_condition(rule, reported), n_repeats
            )
            if elapsed > 3 * overhead or rejection_rate == 0:
                break
        cost = max(elapsed - overhead, _MIN_ELAPSED_SECONDS) / n_repeats
        profiles.append(RuleProfile(name, rejection_rate, cost))
    return sorted(
        profiles,
        key=lambda profile: (-profile.selectivity / profile.cost, profile.cost),
    )


def apply_rules(
    documents: DataFrame,
    rules: Mapping[str, Rule] = RULES,
    reported: Sequence[str] = (),
    order: Sequence[str] | None = None,
) -> DataFrame:
    """Return ``doc_id``, the ``reported`` measures, ``rejected_by`` and ``kept`` for each document.

    ``rejected_by`` is the first rule that fails. Without an explicit ``order``, rules are ordered
    by profiling, so ``rejected_by`` can vary between runs for a text that fails several rules; all
    other columns are deterministic. Null text is treated as empty, and a rule that evaluates to
    null passes. Every input row produces an output row, including duplicates and rows with a null
    id. Texts are never truncated, other columns are ignored, and empty input returns no rows.
    """
    order = order or [
        profile.name for profile in profile_rules(documents, rules, reported)
    ]
    rejected_by = _first_failed_rule(rules, order, reported).alias("rejected_by")
    results_df = _compute_measures(documents, reported).select(
        "doc_id", *reported, rejected_by
    )
    return results_df.withColumn("kept", F.isnull("rejected_by"))


def drop_low_quality(
    documents: DataFrame, rules: Mapping[str, Rule] = RULES
) -> DataFrame:
    """Return the documents that pass every rule, with all their columns.

    Null text is treated as empty. Duplicate rows are kept or dropped together, any column names
    are allowed, and empty input returns no rows.
    """
    order = [profile.name for profile in profile_rules(documents, rules)]
    nested_df = documents.select(
        F.struct("*").alias("row"), text_or_empty().alias("text")
    )
    return nested_df.filter(F.isnull(_first_failed_rule(rules, order, ()))).select(
        "row.*"
    )
