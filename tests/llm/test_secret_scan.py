"""Tests for secret detection and redaction. All keys and passwords are fake."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyfold.llm import randomness, secret_scan
from tallyfold.llm.secret_scan import (
    RANDOM_KIND,
    find_secret_spans,
    redact_secrets,
    scan_secrets,
)
from tests.llm.corpus import LONG_TEXT, assert_passed_through, make_numbered_documents
from tests.support import collect_sorted_tuples

FRAGMENTS = [
    *[
        "password",
        "API_KEY",
        "toKen",
        "ſecret",
        "=",
        " : ",
        '"',
        "'",
        " ",
        "\n",
        "🛫",
        "é",
    ],
    *["AKIA", "Q7ZP2M4", "0a1b2c3d", "deadbeef", "x.y-z/w"],
]
NON_RANDOM_STRINGS = [
    "AbstractSingletonProxyFactoryBean",
    "abcdefghijklmnopqrstuvwxyz0123456789",
    "A1A1A1A1A1A1A1A1A1A1A1A1",
    "reports/2023/quarter3/summary-final",
    "getElementsByClassNameAndAttribute2",
    "Donaudampfschifffahrtsgesellschaft",
]


def key(encoding, length, seed):
    return "".join(
        random.Random(seed).choices("".join(randomness.ENCODINGS[encoding]), k=length)
    )


def find_expected_spans(text):
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    assignments = re.finditer(assignment_pattern, text, re.IGNORECASE | re.ASCII)
    spans = [("assign", *m.span()) for m in assignments if len(m[2]) > 11]
    spans += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) > 17
    ]
    spans += [
        ("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) > 15
    ]
    return sorted(spans, key=lambda span: span[1])


@settings(max_examples=1000, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.sampled_from(FRAGMENTS + FRAGMENTS[-5:] + ["token="]), max_size=30).map(
        "".join
    )
)
def test_known_secret_formats_match_reference_regexes(text):
    [spans] = find_secret_spans(pa.array([text]), {})
    assert [span for span in spans if span.kind != RANDOM_KIND] == find_expected_spans(
        text
    )


@pytest.mark.parametrize(
    "degrees, statistic", [(1, 3.841), (2, 5.991), (15, 24.996), (60, 79.082)]
)
def test_chi_squared_tail_matches_five_percent_critical_values(degrees, statistic):
    assert randomness.chi_squared_tail(statistic, degrees) == pytest.approx(
        0.05, abs=1e-4
    )


@pytest.mark.parametrize("encoding", randomness.ENCODINGS)
def test_random_keys_have_approximately_uniform_p_values(encoding):
    assert randomness.infer_encoding(key(encoding, 400, 0)) == encoding
    p_values = np.array(
        [
            randomness.randomness_p_value(key(encoding, 32, n), encoding)
            for n in range(1500)
        ]
    )
    assert (p_values < 0.01).mean() < 0.025 and 0.4 < (p_values < 0.5).mean() < 0.6


def test_each_randomness_test_detects_its_target_pattern():
    p_between, p_within = randomness.uniformity_test(
        "0a" * 20, randomness.ENCODINGS["hex"]
    )
    assert p_within < 1e-9 < p_between
    assert (
        randomness.uniformity_test("abcdef" * 8, randomness.ENCODINGS["hex"])[0] < 1e-9
    )
    assert randomness.runs_test([1.0, -1.0] * 20) < 1e-9
    assert (
        randomness.serial_correlation_test(
            [n - 31.5 for n in range(64)], (64**2 - 1) / 12
        )
        < 1e-9
    )


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(st.lists(st.integers(0, 40), min_size=1, max_size=40))
def test_thresholds_follow_benjamini_hochberg(levels):
    ranked = list(enumerate(sorted(levels, reverse=True), 1))
    rejected = [
        level
        for rank, level in ranked
        if 10 ** (-level / 10) <= 0.05 * rank / len(levels)
    ]
    counts = {level: levels.count(level) for level in levels}
    assert secret_scan.benjamini_hochberg(counts, 0.05) == min(rejected, default=None)


def test_detects_random_keys_and_ignores_non_random_strings(spark, as_if_large):
    key_specs = [
        (encoding, length)
        for encoding in ("base32", "base62", "base64")
        for length in (24, 40, 90)
    ]
    keys = [key(*key_specs[n % len(key_specs)], n) for n in range(180)]
    scanned_df = scan_secrets(
        make_numbered_documents(
            spark, [f"é {token}." for token in keys + NON_RANDOM_STRINGS]
        )
    )
    detected_spans = [
        spans
        for _, spans in collect_sorted_tuples(scanned_df.select("doc_id", "secrets"))
    ]
    hits = [
        spans == [(RANDOM_KIND, 2, 2 + len(token))]
        for token, spans in zip(keys, detected_spans)
    ]
    assert np.mean(hits) >= 0.98 and not any(detected_spans[len(keys) :])


def test_duplicates_do_not_affect_thresholds(spark):
    texts = [*NON_RANDOM_STRINGS, *(key("base62", 34, n) for n in range(20))]
    unique_df, duplicated_df = (
        make_numbered_documents(spark, texts + NON_RANDOM_STRINGS * repeats)
        for repeats in (0, 50)
    )
    assert (
        secret_scan.compute_rejection_thresholds(unique_df)
        == secret_scan.compute_rejection_thresholds(duplicated_df)
        != {}
    )


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark):
    prefix = "service_account_" * 2
    cases = {
        f"🛫 token = '{key('hex', 40, 1)}' end": "🛫 [REDACTED]' end",
        prefix + key("base32", 40, 2): f"{prefix}[REDACTED]",
        f"{LONG_TEXT} AKIA{key('base32', 16, 3)}": f"{LONG_TEXT} [REDACTED]",
        "password: short": "password: short",
        "": "",
        None: None,
    }
    assert collect_sorted_tuples(
        redact_secrets(make_numbered_documents(spark, list(cases)))
    ) == list(enumerate(cases.values()))


def test_handles_edge_case_rows_and_empty_input(odd, empty):
    scanned_df = scan_secrets(odd)
    assert [row.secrets for row in scanned_df.collect()] == [[]] * odd.count()
    assert_passed_through(scanned_df, "secrets")
    assert collect_sorted_tuples(redact_secrets(odd)) == collect_sorted_tuples(odd)
    assert scan_secrets(empty).collect() == redact_secrets(empty).collect() == []
