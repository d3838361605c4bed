"""Credential detection and redaction using only Spark SQL expressions and joins.

Strong patterns are reported wherever they match. Weak patterns, such as a short password, a
username or a host, are too common to report on their own. They are reported only when a
complementary part of the credential appears nearby in the same scope. A scope is a block of text
delimited by blank lines and ``[section]`` headers.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarterdeck.functions.columns import let_bind
from quarterdeck.llm.corpus import (
    select_keyed_rows,
    select_keyed_texts,
    split_by_bitmap_filter,
    stored,
)
from quarterdeck.operators.skew import lookup_join
from quarterdeck.runtime import materialize


@dataclass(frozen=True)
class CredentialPattern:
    """A regex rule that detects one kind of credential part.

    The value is captured by ``group``, which must end ``pattern``, and must have at least
    ``min_length`` characters. If ``clues`` are given, every match must contain one of them; this
    substring prefilter lets most texts skip the regex search.
    """

    kind: str
    role: str
    is_strong: bool
    pattern: str
    group: int = 0
    min_length: int = 1
    clues: tuple[str, ...] = ()


def _assignment_pattern(name_pattern: str, value_pattern: str) -> str:
    return rf"""(?i)({name_pattern})["']?\x20*[:=]\x20*["']?({value_pattern}+)"""


_ASSIGNMENT_OPERATORS = (":", "=")
_SCHEME_SEPARATORS = ("://",)
_LOOSE_VALUE = r"""[^\s"',;&]"""
_SECRET_ASSIGNMENT = _assignment_pattern(
    "password|passwd|secret|token|api_?key", "[A-Za-z0-9+/_.=-]"
)
_SECRET_NAMES = r"pass(?:word|wd|phrase)|\bpass|pwd|secret|(?:secret|account)_?key"
_ACCOUNT_NAMES = (
    r"user(?:_?name|_?id)?|login|\buid|(?:client|app|key|account)_?(?:s?id|name)"
)
_PASSPHRASE_ASSIGNMENT = _assignment_pattern(_SECRET_NAMES, _LOOSE_VALUE)
_ACCOUNT_ASSIGNMENT = _assignment_pattern(_ACCOUNT_NAMES, _LOOSE_VALUE)
_HOST_ASSIGNMENT = _assignment_pattern(
    "host(?:name)?|server|endpoint", "[A-Za-z0-9.:/-]"
)
_URL_PASSWORD = r"://[^\s/:@]+:([^\s/@]+)(?=@)"
_URL_ACCOUNT = r"://([^\s/:@]+)(?=:[^\s/@]+@)"
_URL_HOST = r"://(?:[^\s/@]+@)?([\w.-]+(?::\d+)?)"
_BASE64_TOKEN = r"[A-Za-z0-9+/]{32,}={0,2}"
_SCOPE_BREAK = r"\n[\x20\t\r]*(?:\n|\[[^\]\n]{1,80}\])"

# This order breaks ties between spans with the same start offset.
CREDENTIAL_PATTERNS = (
    CredentialPattern(
        "assign",
        "secret",
        True,
        _SECRET_ASSIGNMENT,
        group=2,
        min_length=8,
        clues=_ASSIGNMENT_OPERATORS,
    ),
    CredentialPattern(
        "access", "identifier", True, "AKIA[A-Z0-9]+", min_length=16, clues=("AKIA",)
    ),
    CredentialPattern("hex", "secret", True, "[0-9a-f]{32,}"),
    CredentialPattern(
        "passphrase",
        "secret",
        False,
        _PASSPHRASE_ASSIGNMENT,
        group=2,
        min_length=4,
        clues=_ASSIGNMENT_OPERATORS,
    ),
    CredentialPattern(
        "url_password",
        "secret",
        False,
        _URL_PASSWORD,
        group=1,
        clues=_SCHEME_SEPARATORS,
    ),
    CredentialPattern("opaque", "secret", False, _BASE64_TOKEN),
    CredentialPattern(
        "account",
        "identifier",
        False,
        _ACCOUNT_ASSIGNMENT,
        group=2,
        clues=_ASSIGNMENT_OPERATORS,
    ),
    CredentialPattern(
        "url_account",
        "identifier",
        False,
        _URL_ACCOUNT,
        group=1,
        clues=_SCHEME_SEPARATORS,
    ),
    CredentialPattern(
        "host",
        "endpoint",
        False,
        _HOST_ASSIGNMENT,
        group=2,
        clues=_ASSIGNMENT_OPERATORS,
    ),
    CredentialPattern(
        "url_host", "endpoint", False, _URL_HOST, group=1, clues=_SCHEME_SEPARATORS
    ),
)
STRONG_KINDS = tuple(
    pattern.kind for pattern in CREDENTIAL_PATTERNS if pattern.is_strong
)

_SCOPE_BREAK_PATTERN = CredentialPattern("break", "break", False, _SCOPE_BREAK)


def _lengths(strings: Column) -> Column:
    return F.transform(strings, lambda s: F.length(s))


def _match_lengths(part: CredentialPattern) -> Column:
    """Return each match's preceding gap, full match and value lengths, or null if none match."""
    pattern = F.lit(part.pattern)
    passes_prefilter = F.lit(not part.clues)
    for substring in part.clues:
        passes_prefilter |= F.col("text").contains(substring)
    lengths = F.arrays_zip(
        _lengths(F.split("text", part.pattern)).alias("gap"),
        _lengths(F.regexp_extract_all("text", pattern, 0)).alias("whole"),
        _lengths(F.regexp_extract_all("text", pattern, part.group)).alias("value"),
    )
    return F.when(passes_prefilter & F.col("text").rlike(part.pattern), lengths)


def _pattern_attribute(attribute: str) -> Column:
    return F.lit(
        [
            getattr(pattern, attribute)
            for pattern in (*CREDENTIAL_PATTERNS, _SCOPE_BREAK_PATTERN)
        ]
    )[F.col("rank")]


def _locate_matches(scanned: DataFrame) -> DataFrame:
    """Return one row per match with its span and scope, dropping weak matches nested in another."""
    by_pattern = scanned.select(
        "row_key", F.posexplode("matches").alias("rank", "found")
    )
    by_pattern = by_pattern.filter("found IS NOT NULL").distinct()
    matches = by_pattern.select(
        "row_key", "rank", F.posexplode("found").alias("number", "lengths")
    )
    cumulative_window = Window.partitionBy("row_key", "rank").orderBy("number")
    spans = (
        matches.repartition("row_key")
        .withColumn(
            "end",
            F.sum(F.col("lengths.gap") + F.col("lengths.whole")).over(
                cumulative_window
            ),
        )
        .filter(F.col("lengths.value") >= _pattern_attribute("min_length"))
        .withColumn("start", F.col("end") - F.col("lengths.value"))
        .withColumn("match_start", F.col("end") - F.col("lengths.whole"))
        .select("row_key", "rank", "start", "end", "match_start")
        .withColumns(
            {name: _pattern_attribute(name) for name in ("kind", "role", "is_strong")}
        )
    )
    preceding_window = Window.partitionBy("row_key").orderBy(
        "start", F.desc("end"), "rank"
    )
    preceding_window = preceding_window.rowsBetween(Window.unboundedPreceding, -1)
    is_break = F.col("role") == _SCOPE_BREAK_PATTERN.role
    max_prev_end = F.coalesce(
        F.max(F.when(~is_break, F.col("end"))).over(preceding_window), F.lit(0)
    )
    scope = F.count_if(is_break).over(preceding_window)
    scoped_spans = spans.withColumns({"scope": scope, "covered_to": max_prev_end})
    return (
        scoped_spans.filter(~is_break)
        .filter("is_strong OR end > covered_to")
        .drop("covered_to")
    )


def _find_paired_weak_matches(matches: DataFrame, reach: int) -> DataFrame:
    """Return the weak matches that have a complementary match within ``reach`` characters.

    The interval join is implemented as an equi-join on fixed-width bins of the text. Each bin is
    aggregated to one bounding interval for its secrets and one for its other matches. A weak
    match's search range is wider than a bin, so it overlaps a bounding interval only if it overlaps
    one of the underlying matches. This avoids enumerating pairs.
    """
    start = F.col("start")
    end = F.col("end")
    is_secret = F.col("role") == "secret"

    def explode_bins(lower: Column, upper: Column) -> Column:
        return F.explode(F.sequence(F.floor(lower / reach), F.floor(upper / reach)))

    join_keys = ["row_key", "scope", "cell", "side"]
    binned = matches.withColumn("side", is_secret).withColumn(
        "cell", explode_bins(start, end)
    )
    bin_bounds = binned.groupBy(*join_keys).agg(
        F.min(start).alias("lowest"), F.max(end).alias("highest")
    )
    weak_matches = matches.filter("NOT is_strong").withColumn("side", ~is_secret)
    candidates = weak_matches.withColumn(
        "cell", explode_bins(start - reach, end + reach)
    ).join(bin_bounds, join_keys)
    paired = candidates.filter(
        (F.col("lowest") <= end + reach) & (F.col("highest") >= start - reach)
    )
    return paired.select(*matches.columns).distinct()


def _scan_documents(documents: DataFrame, reach: int) -> tuple[DataFrame, DataFrame]:
    """Scan texts once, returning every ``row_key`` and the ``spans`` of rows with findings."""
    if reach < 1:
        raise ValueError("reach must be positive")
    with_matches = select_keyed_texts(documents).withColumn(
        "matches", F.array(*map(_match_lengths, CREDENTIAL_PATTERNS))
    )
    scope_breaks = F.when(
        F.exists("matches", F.isnotnull), _match_lengths(_SCOPE_BREAK_PATTERN)
    )
    all_matches = F.concat("matches", F.array(scope_breaks)).alias("matches")
    scanned = stored(with_matches.select("row_key", all_matches), "credential-parts")
    matches = materialize(_locate_matches(scanned))
    findings = matches.filter("is_strong").union(
        _find_paired_weak_matches(matches, reach)
    )
    fields = "start", "rank", "end", "kind", "role", "match_start"
    sorted_spans = F.sort_array(F.collect_list(F.struct(*fields)))
    spans = F.transform(sorted_spans, lambda span: span.dropFields("rank")).alias(
        "spans"
    )
    return scanned.select("row_key"), findings.groupBy("row_key").agg(spans)


def find_credentials(documents: DataFrame, reach: int = 200) -> DataFrame:
    """Return each ``doc_id`` with the ``spans`` of the credentials found in its text.

    A span covers the sensitive value and has a start, an exclusive end (both in code points), a
    kind and a role. Its ``match_start`` is the start of the full match, which for an assignment is
    the name before the value.

    Strong matches are always reported. A weak secret requires an identifier or endpoint within
    ``reach`` characters in the same scope, and a weak identifier or endpoint requires a secret.
    Null and empty texts have no spans. Every input row produces an output row, including duplicates
    and rows with a null id. Texts are never truncated, other columns are ignored, and empty input
    returns no rows.
    """
    row_keys, spans = _scan_documents(documents, reach)
    joined = lookup_join(row_keys, spans, ["row_key"], "left", row_id="row_key")
    return joined.select(
        "row_key.doc_id", F.coalesce("spans", F.array()).alias("spans")
    )


def _mask_spans(text: Column, spans: Column, mask: str) -> Column:
    """Replace each group of overlapping or adjacent spans in ``text`` with ``mask``."""
    # With starts and ends sorted independently, text is kept only where an end precedes the next
    # start.
    gaps = F.arrays_zip(
        F.array_prepend(F.sort_array(spans["end"]), F.lit(0).cast("long")).alias(
            "start"
        ),
        F.array_append(F.sort_array(spans["start"]), F.length(text).cast("long")).alias(
            "end"
        ),
    )
    gaps = F.filter(
        gaps, lambda gap, i: (gap["start"] < gap["end"]) | i.isin(0, F.size(spans))
    )

    def extract_segments(utf32_bytes: Column) -> Column:
        """Extract unmasked segments. UTF-32 is fixed-width, so slicing needs no scan of the text."""

        def extract_segment(gap: Column) -> Column:
            segment = F.substr(
                utf32_bytes, 4 * gap["start"] + 1, 4 * (gap["end"] - gap["start"])
            )
            # Prepend a space so that decoding does not strip a leading byte-order mark.
            padded = F.concat(F.encode(F.lit(" "), "UTF-32"), segment)
            return F.substr(F.decode(padded, "UTF-32"), F.lit(2))

        return F.transform(gaps, extract_segment)

    return F.array_join(let_bind(F.encode(text, "UTF-32"), extract_segments), mask)


def redact_credentials(
    documents: DataFrame, mask: str = "[REDACTED]", reach: int = 200
) -> DataFrame:
    """Replace each detected credential with ``mask``, preserving all rows and columns.

    Texts in which ``find_credentials`` finds nothing are unchanged, including nulls. Duplicate rows
    are retained, any column names are allowed, and empty input returns no rows.
    """
    spans = materialize(_scan_documents(documents, reach)[1])
    candidates, unmatched = split_by_bitmap_filter(
        select_keyed_rows(documents), spans, "row_key"
    )
    text = F.col("row.text")
    masked_text = F.when(F.isnull("spans"), text).otherwise(
        _mask_spans(text, F.col("spans"), mask)
    )
    joined = candidates.join(spans, "row_key", "left")
    redacted = joined.select(F.col("row").withField("text", masked_text))
    return unmatched.select("row").union(redacted).select("row.*")
