"""Detect credentials in text by regex and by entropy, using only built-in Spark functions.

Regexes match secrets with known formats. For other secrets, every long run of token characters is
a candidate. Within a candidate, a sliding window scans each run of one character class, updating
character counts and entropy incrementally. A run is reported as a secret if any window reaches the
entropy threshold for its class, unless it matches the allowlist.

Each row is processed independently, so no shuffle is needed.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A credential name, "=" or ":", and the value. Short values still consume their matched text.
ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
MIN_ASSIGNED_CHARS = 8
ACCESS_KEY_PATTERN = r"AKIA[A-Z0-9]{12,}"
LONG_HEX_PATTERN = r"[0-9a-f]{32,}"
PATTERN_KINDS = ("assign", "access", "hex")


@dataclass(frozen=True)
class CharacterClass:
    """An ASCII character set used in keys, and the entropy threshold for flagging a window."""

    kind: str
    characters: str
    min_bits: float


ENTROPY_WINDOW = 20
# 90% of a class's random windows reach its threshold. Classes are ordered narrowest first.
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", "0-9a-fA-F", 3.0),
    CharacterClass("entropy_base32", "A-Z0-9", 3.5),
    CharacterClass("entropy_base36", "a-z0-9", 3.5),
    CharacterClass("entropy_base64", r"A-Za-z0-9+/_\-", 3.8),
)
# Known false positives. These suppress entropy matches only, never pattern matches.
ALLOWLIST_PATTERNS = (
    # Words, identifiers, paths and numbers: plain words, a few digits, and separators.
    r"^(?:(?:[a-z]++|[A-Z]++(?![a-z]))?+(?:[A-Z][a-z]{2,}+|Id|Of|To|By)*+\d*+(?:[_/+-]++|$))++$",
    # UUIDs.
    r"(?i)[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}",
    # Checksums with an algorithm prefix.
    r"^(?:md5|sha\d+)-",
    # Documentation placeholders and sequential characters.
    r"(?i)example|placeholder|changeme|xxxxxx|abcdefgh|01234567|12345678",
)

# Field order determines the sort order of spans.
_SPAN_TYPE = """struct<start: long, rank: int, end: long, kind: string,
    first_byte: long, end_byte: long, value: string>"""


def find_secrets(
    docs: DataFrame,
    text_column: str = "text",
    *,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    window: int = ENTROPY_WINDOW,
    allowed: Sequence[str] = ALLOWLIST_PATTERNS,
) -> DataFrame:
    """Add ``secrets``: spans with ``kind``, ``start`` and ``end``, in code points, end exclusive.

    Spans are sorted by start, with ties broken by :data:`PATTERN_KINDS`, then ``classes``. Spans of
    different kinds may overlap, but an entropy span is reported only for its narrowest class.

    Null or empty texts yield no spans, and long texts are scanned in full. Rows are independent, so
    duplicates are preserved and empty input gives empty output. Other columns are kept, but an
    existing ``secrets`` column is replaced.
    """
    spans = _let(
        _clean_text(text_column),
        lambda text: _find_secret_spans(text, classes, window, allowed),
    )
    fields = ("kind", "start", "end")
    return docs.withColumn(
        "secrets",
        F.transform(spans, lambda span: F.struct(*(span[f].alias(f) for f in fields))),
    )


def redact_secrets(
    docs: DataFrame,
    text_column: str = "text",
    *,
    mask: str = "[REDACTED]",
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    window: int = ENTROPY_WINDOW,
    allowed: Sequence[str] = ALLOWLIST_PATTERNS,
) -> DataFrame:
    """Replace the spans detected by :func:`find_secrets` with ``mask``, merging overlapping spans.

    All rows and other columns are preserved. Null texts and texts without secrets are unchanged.
    """

    def mask_spans(text: Column, spans: Column) -> Column:
        # Slice by byte offset: it is constant time, while character offsets scan from the start.
        ends = F.concat(F.array(F.lit(0)), spans["end_byte"])
        starts = F.concat(spans["first_byte"], F.array(F.octet_length(text)))
        gaps = _let(
            text.cast("binary"),
            lambda text_bytes: F.zip_with(
                _prefix_scan(ends, F.greatest),
                starts,
                lambda end, start: F.when(
                    start >= end, F.substring(text_bytes, end + 1, start - end)
                ),
            ),
        )
        return F.when(F.size(spans) > 0, F.array_join(gaps.cast("array<string>"), mask))

    redacted = _let(
        _clean_text(text_column),
        lambda text: _let(
            _find_secret_spans(text, classes, window, allowed),
            lambda s: mask_spans(text, s),
        ),
    )
    return docs.withColumn(text_column, F.coalesce(redacted, F.col(text_column)))


def peak_entropy(text: Column, window: int) -> Column:
    """Return the maximum Shannon entropy, in bits, of ``window`` consecutive ASCII characters.

    For character counts ``c`` the entropy is ``log2(window) - sum(c * log2(c)) / window``, so each
    step only updates the two terms of the sum that change.
    """
    terms = [count * math.log2(count or 1) for count in range(window + 2)]
    term_deltas = F.lit([after - before for before, after in zip(terms, terms[1:])])

    def slide_window(state: Column, step: Column) -> Column:
        counts = state["counts"]
        incoming = step["enters"]
        outgoing = step["leaves"]
        decrement = F.coalesce(
            F.get(term_deltas, F.get(counts, outgoing) - 1), F.lit(0.0)
        )
        delta = F.when(incoming == outgoing, 0.0).otherwise(
            F.get(term_deltas, F.get(counts, incoming)) - decrement
        )
        term_sum = state["load"] + delta
        return F.struct(
            F.transform(
                counts,
                lambda n, code: n
                + (code == incoming).cast("int")
                - (code == outgoing).cast("int"),
            ).alias("counts"),
            term_sum.alias("load"),
            F.least(state["least"], F.when(step["is_full"], term_sum)).alias("least"),
        )

    def build_steps(codes: Column) -> Column:
        return F.transform(
            codes,
            lambda code, i: F.struct(
                code.alias("enters"),
                F.coalesce(F.get(codes, i - window), F.lit(-1)).alias("leaves"),
                (i >= window - 1).alias("is_full"),
            ),
        )

    initial_state = F.struct(
        F.array_repeat(F.lit(0), 128).alias("counts"),
        F.lit(0.0).alias("load"),
        F.lit(terms[window]).alias("least"),
    )
    codes = F.transform(F.split(text, ""), lambda character: F.ascii(character))
    return (
        math.log2(window)
        - F.aggregate(_let(codes, build_steps), initial_state, slide_window)["least"]
        / window
    )


def _find_secret_spans(
    text: Column, classes: Sequence[CharacterClass], window: int, allowed: Sequence[str]
) -> Column:
    assignment_spans = F.filter(
        _find_pattern_spans(text, ASSIGNMENT_PATTERN, "assign", 0),
        lambda span: F.length(F.regexp_extract(span["value"], ASSIGNMENT_PATTERN, 2))
        >= MIN_ASSIGNED_CHARS,
    )
    span_arrays = [
        assignment_spans,
        _find_pattern_spans(text, ACCESS_KEY_PATTERN, "access", 1),
        _find_pattern_spans(text, LONG_HEX_PATTERN, "hex", 2),
    ]
    if classes:
        span_arrays.append(_find_high_entropy_spans(text, classes, window, allowed))
    return F.sort_array(F.concat(*span_arrays))


def _find_high_entropy_spans(
    text: Column, classes: Sequence[CharacterClass], window: int, allowed: Sequence[str]
) -> Column:
    def is_not_allowlisted(span: Column) -> Column:
        return ~span["value"].rlike(
            "|".join(f"(?:{rule})" for rule in allowed) or "(?!)"
        )

    def scan_candidate(candidate: Column, class_index: int) -> Column:
        char_class = classes[class_index]
        narrower_classes = classes[:class_index]
        rank = len(PATTERN_KINDS) + class_index
        pattern = f"[{char_class.characters}]{{{window},}}"
        runs = _find_pattern_spans(
            candidate["value"], pattern, char_class.kind, rank, candidate
        )
        narrower_pattern = (
            "|".join(f"^[{other.characters}]+$" for other in narrower_classes) or "(?!)"
        )
        return F.filter(
            runs,
            lambda run: ~run["value"].rlike(narrower_pattern)
            & is_not_allowlisted(run)
            & (peak_entropy(run["value"], window) >= char_class.min_bits),
        )

    token_chars = "".join(char_class.characters for char_class in classes)
    tokens = _find_pattern_spans(
        text, f"(?<![{token_chars}])[{token_chars}]{{{window},}}", "candidate", 0
    )
    candidates = F.filter(tokens, is_not_allowlisted)
    return F.flatten(
        F.transform(
            candidates,
            lambda c: F.concat(*(scan_candidate(c, i) for i in range(len(classes)))),
        )
    )


def _find_pattern_spans(
    text: Column, pattern: str, kind: str, rank: int, parent_span: Column | None = None
) -> Column:
    """Return the spans matching an ASCII-only pattern, offset by ``parent_span`` if given."""

    def locate_matches(matches: Column, gaps: Column) -> Column:
        def compute_end_offsets(length_fn: Callable[[Column], Column]) -> Column:
            increments = F.transform(
                matches, lambda value, i: length_fn(gaps[i]) + F.length(value)
            )
            return _prefix_scan(increments, lambda left, right: left + right)

        def build_span(value: Column, end: Column, end_byte: Column) -> Column:
            if parent_span is not None:
                end = end + parent_span["start"]
                end_byte = end_byte + parent_span["first_byte"]
            start = end - F.length(value)
            first_byte = end_byte - F.length(value)
            return F.struct(
                start, F.lit(rank), end, F.lit(kind), first_byte, end_byte, value
            )

        end_offsets = F.zip_with(
            compute_end_offsets(F.length),
            compute_end_offsets(F.octet_length),
            lambda end, end_byte: F.array(end, end_byte),
        )
        return F.transform(
            end_offsets,
            lambda pair, i: build_span(matches[i], pair[0], pair[1]).cast(_SPAN_TYPE),
        )

    return _let(
        F.regexp_extract_all(text, F.lit(pattern), 0),
        lambda matches: F.when(
            F.size(matches) > 0,
            _let(F.split(text, pattern), lambda gaps: locate_matches(matches, gaps)),
        ).otherwise(F.array().cast(f"array<{_SPAN_TYPE}>")),
    )


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute running sums or maxima of a non-negative array with an O(n log n) doubling scan."""

    def scan_step(acc: Column, stride: Column) -> Column:
        combined = F.transform(
            acc, lambda x, i: combine(x, F.coalesce(F.get(acc, i - stride), F.lit(0)))
        )
        return F.when(stride < F.size(acc), combined).otherwise(acc)

    return F.aggregate(F.lit([1 << step for step in range(31)]), values, scan_step)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Bind ``value`` so it is evaluated once, even if ``body`` uses it repeatedly or in a loop."""
    return F.transform(F.array(value), body)[0]


def _clean_text(column: str) -> Column:
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))
