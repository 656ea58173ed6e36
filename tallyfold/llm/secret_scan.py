"""Detect passwords and keys in text using known patterns and randomness tests.

Keys that match no known pattern are still random strings. Every long token that mixes character
classes is tested with :mod:`tallyfold.llm.randomness` and reported unless randomness is rejected.
Among millions of real keys some look non-random by chance, so the rejection threshold is set by
the Benjamini-Hochberg procedure over the whole corpus. It runs per encoding and length band,
since both the power of the tests and the proportion of keys depend on token length.

A scan reads the texts twice and shuffles only token digests, never the tokens themselves.
"""

import hashlib
import math
import re
from collections import defaultdict
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfold.llm.batches import map_texts
from tallyfold.llm.randomness import infer_encoding, randomness_p_value

FALSE_DISCOVERY_RATE = 0.01
RANDOM_KIND = "random"


class SecretPattern(NamedTuple):
    """A regex that matches a secret when capture ``group`` is at least ``min_length`` long."""

    kind: str
    pattern: str
    min_length: int = 0
    group: int = 0


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        min_length=12,
        group=2,
    ),
    SecretPattern("access", r"AKIA[A-Z0-9]{14,}"),
    SecretPattern("hex", r"[0-9a-f]{16,}"),
)

_TOKEN_PATTERN = re.compile(r"[A-Za-z0-9+/_-]{16,}")
_TOKEN_PART_PATTERN = re.compile(r"[A-Za-z0-9]{16,}")
# Match character class transitions that do not occur in plain words or numbers.
_MIXED_CHARS_PATTERN = re.compile(r"[0-9][A-Za-z]|[A-Za-z][0-9]|[a-z][A-Z]")
_MAX_EVIDENCE = 200
_CANDIDATES_SCHEMA = (
    "array<struct<digest: binary, encoding: string, band: int, evidence: int>>"
)

# The minimum evidence needed to reject a token as non-random, per (encoding, length band).
Thresholds = Mapping[tuple[str, int], int]


class Span(NamedTuple):
    """The location of a secret in its text, in code points; ``end`` is exclusive."""

    kind: str
    start: int
    end: int


class Candidate(NamedTuple):
    """A token that may be a key; ``evidence`` against randomness is ``-10 * log10(p_value)``."""

    start: int
    end: int
    encoding: str
    evidence: int

    @property
    def stratum(self) -> tuple[str, int]:
        """The token's encoding and power-of-two length band."""
        return self.encoding, (self.end - self.start).bit_length()


def _iter_matching_texts(texts: pa.Array, pattern: str) -> Iterator[tuple[int, str]]:
    """Return ``(index, text)`` pairs prefiltered with Arrow's much faster regex matcher."""
    indices = pc.indices_nonzero(pc.match_substring_regex(texts, pattern))
    return zip(indices.to_pylist(), texts.take(indices).to_pylist())


def find_candidates(text: str) -> Iterator[Candidate]:
    """Yield each long token that mixes character classes, followed by its long parts.

    Parts are tested separately because a key may have a human-readable prefix.
    """
    for token in _TOKEN_PATTERN.finditer(text):
        part_spans = (
            part.span() for part in _TOKEN_PART_PATTERN.finditer(text, *token.span())
        )
        for start, end in dict.fromkeys([token.span(), *part_spans]):
            if _MIXED_CHARS_PATTERN.search(text, start, end) and (
                encoding := infer_encoding(text[start:end])
            ):
                p_value = max(
                    randomness_p_value(text[start:end], encoding),
                    10 ** (-_MAX_EVIDENCE / 10),
                )
                yield Candidate(
                    start, end, encoding, math.floor(-10 * math.log10(p_value))
                )


def _extract_hashed_candidates(texts: pa.Array) -> pa.Array:
    candidates_by_row = [[] for _ in range(len(texts))]
    for idx, text in _iter_matching_texts(texts, _MIXED_CHARS_PATTERN.pattern):
        for candidate in find_candidates(text):
            digest = hashlib.sha256(
                text[candidate.start : candidate.end].encode()
            ).digest()[:16]
            candidates_by_row[idx].append(
                (digest, *candidate.stratum, candidate.evidence)
            )
    fields = {"digest": pa.binary(), "encoding": pa.string(), "band": pa.int32()}
    return pa.array(
        candidates_by_row, pa.list_(pa.struct(fields | {"evidence": pa.int32()}))
    )


def benjamini_hochberg(histogram: Mapping[int, int], fdr: float) -> int | None:
    """Return the lowest evidence level rejected at false discovery rate ``fdr``, or None.

    ``histogram`` maps each evidence level to its token count.
    """
    total = sum(histogram.values())
    cumulative_count = 0
    threshold = None
    for evidence in sorted(histogram, reverse=True):
        cumulative_count += histogram[evidence]
        if 10 ** (-evidence / 10) <= fdr * cumulative_count / total:
            threshold = evidence
    return threshold


def compute_rejection_thresholds(
    documents: DataFrame, fdr: float = FALSE_DISCOVERY_RATE, text: str = "text"
) -> Thresholds:
    """Compute thresholds such that at most about ``fdr`` of the rejected tokens are truly random.

    All texts are used, and tokens are deduplicated so that copies do not bias the result.
    """
    tokens = documents.select(
        F.inline(map_texts(text, _extract_hashed_candidates, _CANDIDATES_SCHEMA))
    )
    # Safe to collect: all grouping columns have low cardinality, regardless of corpus size.
    histogram = (
        tokens.distinct().groupBy("encoding", "band", "evidence").count().collect()
    )
    strata = defaultdict(dict)
    for encoding, band, evidence, count in histogram:
        strata[encoding, band][evidence] = count
    thresholds = {
        stratum: benjamini_hochberg(counts, fdr) for stratum, counts in strata.items()
    }
    return {
        stratum: cutoff for stratum, cutoff in thresholds.items() if cutoff is not None
    }


def find_secret_spans(texts: pa.Array, thresholds: Thresholds) -> list[list[Span]]:
    """Return each text's secret spans sorted by start, with ties in ``SECRET_PATTERNS`` order."""
    row_spans = [[] for _ in range(len(texts))]
    for kind, pattern, min_length, group in SECRET_PATTERNS:
        for idx, text in _iter_matching_texts(texts, pattern):
            matches = re.finditer(pattern, text, re.ASCII)
            row_spans[idx] += (
                Span(kind, *m.span()) for m in matches if len(m[group]) >= min_length
            )
    for idx, text in _iter_matching_texts(texts, _MIXED_CHARS_PATTERN.pattern):
        for candidate in find_candidates(text):
            if candidate.evidence < thresholds.get(candidate.stratum, _MAX_EVIDENCE):
                row_spans[idx].append(Span(RANDOM_KIND, candidate.start, candidate.end))
    return [_drop_covered_spans(spans) for spans in row_spans]


def _drop_covered_spans(spans: list[Span]) -> list[Span]:
    """Sort spans by start and drop ``random`` spans contained in an earlier span."""
    filtered_spans, max_end = [], 0
    for span in sorted(spans, key=lambda span: span.start):
        if span.kind != RANDOM_KIND or span.end > max_end:
            filtered_spans.append(span)
        max_end = max(max_end, span.end)
    return filtered_spans


def scan_secrets(
    documents: DataFrame, fdr: float = FALSE_DISCOVERY_RATE, text: str = "text"
) -> DataFrame:
    """Add a ``secrets`` array of ``(kind, start, end)`` structs, which is empty for null text.

    Spans from the same pattern never overlap, but spans from different patterns may. The kind
    ``random`` marks secrets found only by the randomness tests. Texts are scanned in full. All
    rows, including duplicates, and all other columns are preserved; empty input gives empty output.
    """
    thresholds = compute_rejection_thresholds(documents, fdr, text)
    span_type = pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})

    def scan_batch(texts: pa.Array) -> pa.Array:
        return pa.array(find_secret_spans(texts, thresholds), pa.list_(span_type))

    spans = map_texts(
        text, scan_batch, "array<struct<kind: string, start: int, end: int>>"
    )
    return documents.withColumn("secrets", spans)


def _redact_spans(text: str, spans: list[Span], placeholder: str) -> str:
    parts, max_end = [], 0
    for _, start, end in spans:
        if start >= max_end:
            parts += [text[max_end:start], placeholder]
        max_end = max(max_end, end)
    return "".join([*parts, text[max_end:]])


def redact_secrets(
    documents: DataFrame,
    fdr: float = FALSE_DISCOVERY_RATE,
    placeholder: str = "[REDACTED]",
    text: str = "text",
) -> DataFrame:
    """Replace each secret, or group of overlapping secrets, with ``placeholder``.

    All rows are preserved. Null texts and texts without secrets are unchanged.
    """
    thresholds = compute_rejection_thresholds(documents, fdr, text)

    def redact_batch(texts: pa.Array) -> pa.Array:
        redacted = [
            _redact_spans(original.as_py(), spans, placeholder) if spans else None
            for original, spans in zip(texts, find_secret_spans(texts, thresholds))
        ]
        return pa.array(redacted, pa.string())

    return documents.withColumn(
        text, F.coalesce(map_texts(text, redact_batch, "string"), text)
    )
