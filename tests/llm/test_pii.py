"""All names, addresses, numbers and keys here are synthetic test data."""

import random
import re

import numpy as np
import pytest

from raceline.llm.pii import find_personal_data
from raceline.llm.weak_supervision import estimate_accuracies, fit_classifier, posterior
from tests.llm.corpus import documents, prose
from tests.support import assert_same_rows


def digits(match):
    return [int(digit) for digit in re.findall("[0-9]", match)]


def is_card(match):
    luhn_sum = sum(
        sum(divmod(digit * (1 + position % 2), 10))
        for position, digit in enumerate(reversed(digits(match)))
    )
    return 13 <= len(digits(match)) <= 19 and luhn_sum % 10 == 0


REFERENCE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: 9 <= len(digits(match)) <= 15,
    ),
}


def find_reference_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def test_base_spans_match_reference_patterns_on_random_text(spark):
    rng = random.Random(6)
    fragments = [
        *".-+@ ()_\n😀é",
        "a",
        "b.co",
        "x@y.z",
        "0",
        "25",
        "256",
        "007",
        "1.2.3",
        "+49 30 ",
        "4111 1111 1111 1111",
    ]
    rows = [
        (i, "".join(rng.choices(fragments, k=rng.randint(0, 60)))) for i in range(600)
    ]
    rows += [
        rows[1],
        (1, "other@text.org"),
        (None, "10.0.0.1"),
        (None, None),
        (700, None),
    ]
    expected = [(doc_id, find_reference_spans(text)) for doc_id, text in rows]
    assert {span[0] for _, spans in expected for span in spans} == set(
        REFERENCE_PATTERNS
    )
    result = find_personal_data(documents(spark, rows)).collect()
    assert_same_rows(
        [(row.doc_id, [span[:3] for span in row.spans if span.base]) for row in result],
        expected,
    )


def test_classifier_detects_pii_and_rejects_false_positives(spark):
    hex_string = "0a1b2c3d4e5f60718293a4b5c6d7e8f9"
    cases = {
        "Please ask Dr. Zorvan Quillet about it.": [("name", "Zorvan Quillet")],
        "Contact Maria Olmedo today.": [("name", "Maria Olmedo")],
        f'token = "{hex_string}"': [("secret", hex_string)],
        "Call (555) 555-0142 or +1 (555) 555-0143.": [
            ("phone", "(555) 555-0142"),
            ("phone", "+1 (555) 555-0143"),
        ],
        "SSN: 123-45-6789, born 4 July 1980": [
            ("ssn", "123-45-6789"),
            ("birth_date", "4 July 1980"),
        ],
        "Pay into DE89 3704 0044 0532 0130 00 soon": [
            ("iban", "DE89 3704 0044 0532 0130 00")
        ],
        "They live at 12 Willow Creek Road now.": [("address", "12 Willow Creek Road")],
        f"Fixed in commit {hex_string} on 2021-03-04.": [],
        "New York and the Blue Mountains. Order no. 100-555-0142": [],
        "999.1.1.1, 4111 1111 1111 1112, 000-12-3456, DE00 3704 0044 0532 0130 00": [],
    }
    texts = [*cases, *(f"Some Capitalised words {prose(i, 5)}" for i in range(300))]
    result = find_personal_data(documents(spark, enumerate(texts))).collect()
    matches_by_text = {
        texts[i]: [(span.kind, texts[i][span.start : span.end]) for span in spans]
        for i, spans in result
    }
    assert matches_by_text == dict.fromkeys(texts, []) | cases


def test_scans_long_runs_and_many_matches_without_truncation(spark):
    long_runs = f"{'a' * 300_000} {'7' * 300_000} {'1-' * 100_000}x a@{'b.' * 50_000}c "
    spans_by_id = dict(
        find_personal_data(
            documents(spark, [(1, long_runs + "8.8.8.8"), (2, "a@b.cc, " * 20_000)])
        ).collect()
    )
    assert [span[:3] for span in spans_by_id[1]] == [
        ("email", 800_004, len(long_runs) - 1),
        ("ip", len(long_runs), len(long_runs) + 7),
    ]
    assert [span.start for span in spans_by_id[2]] == list(range(0, 160_000, 8))


def test_handles_empty_input_and_no_candidates(spark):
    assert find_personal_data(documents(spark, [])).collect() == []
    assert find_personal_data(documents(spark, [(1, "")])).collect() == [(1, [])]


def test_weak_supervision_recovers_accuracies_and_outperforms_majority_vote():
    rng = np.random.default_rng(7)
    accuracies = np.array([0.95, 0.85, 0.6, 0.6, 0.65])
    true_labels = rng.choice([-1, 1], 40_000)
    votes = true_labels[:, None] * np.where(rng.random((40_000, 5)) < accuracies, 1, -1)
    votes *= rng.random((40_000, 5)) < 0.8
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    estimated = estimate_accuracies(patterns, counts)
    assert estimated == pytest.approx(accuracies, abs=0.02)
    weights = fit_classifier(
        patterns.astype(float), posterior(patterns, estimated), counts
    )
    assert (
        np.mean(np.sign(votes @ weights) == true_labels)
        > np.mean(np.sign(votes.sum(axis=1) + 0.5) == true_labels) + 0.04
    )
