"""Tests for PII detection and redaction. All addresses, numbers and credentials are synthetic."""

from __future__ import annotations

import re
import time
from hashlib import sha256
from random import Random

import numpy as np
import pytest

from plateflow.llm import jobs
from plateflow.llm.pii.boosting import BoostedTrees, platt_scaling, sigmoid
from plateflow.llm.pii.candidates import BASE_KINDS, find_base_spans
from plateflow.llm.pii.redaction import (
    find_personal_data,
    fit_detector,
    redact_personal_data,
    starter_detector,
)
from plateflow.llm.pii.starter_set import generate_labelled_sentences
from tests.llm.support import EDGE_CASE_TEXTS, documents, read_parquet_rows
from tests.support import collect_sorted_rows


def reference_base_spans(text: str) -> list[tuple]:
    def extract_digits(value: str) -> list[int]:
        return [int(char) for char in value if char in "0123456789"]

    def is_card_number(value: str) -> bool:
        doubled_sum = sum(
            digit * 2 - 9 * (digit > 4) for digit in extract_digits(value)[-2::-2]
        )
        return (
            13 <= len(extract_digits(value)) <= 19
            and (doubled_sum + sum(extract_digits(value)[::-2])) % 10 == 0
        )

    rules = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (r"[0-9]+(\.[0-9]+){3}", lambda value: max(map(int, value.split("."))) <= 255),
        (r"[0-9]([\x20-]?[0-9])+", is_card_number),
        (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    ]
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in zip(BASE_KINDS, rules)
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def test_base_spans_match_reference_regexes():
    rng, seen_kinds = Random(0), set()
    fragments = [*"@@..-+ (\n0149é٣😀", "a.b", "x@y.z", "1.2", "255", "256.", "0000"]
    fragments += ["4111 1111", "+1 555"]
    for _ in range(20_000):
        text = "".join(rng.choices(fragments, k=rng.randrange(25)))
        assert sorted(find_base_spans(text)) == sorted(
            reference_base_spans(text)
        ), repr(text)
        seen_kinds |= {span.kind for span in find_base_spans(text)}
    assert seen_kinds == set(BASE_KINDS)


@pytest.mark.parametrize(
    "text, expected",
    [
        ("Write to jane [at] example [dot] com today", ["jane [at] example [dot] com"]),
        ("You can call (212) 555-0147 after six.", ["(212) 555-0147"]),
        ("Phone: 2125550147", ["2125550147"]),
        ("Order number 2125550147 has shipped", []),
        (
            "pay into GB82 WEST 1234 5698 7654 32 please",
            ["GB82 WEST 1234 5698 7654 32"],
        ),
        ("their SSN is 219-09-9999.", ["219-09-9999"]),
        ("was born 1984-03-12 in town", ["1984-03-12"]),
        ("was published 1984-03-12 in town", []),
        (f'and token = "{"0123abcd9f" * 4}" there', ["0123abcd9f" * 4]),
        (f"fixed in commit {'0123abcd9f' * 4} there", []),
        ("seen from 2001:db8::8a2e:370:7334 at 12:30:45", ["2001:db8::8a2e:370:7334"]),
        ("card 4111 1111 1111 1111 12 27", ["4111 1111 1111 1111"]),
        ("so +1 (212) 555-0147 10.20.30.40 then", ["10.20.30.40", "+1 (212) 555-0147"]),
        (
            "so 4111111111111111 5555555555554444",
            ["4111111111111111", "5555555555554444"],
        ),
        ("so 4111111111111112 then", []),
        ("Licensed under the Apache License, Version 2.0.", []),
        ("SPDX-License-Identifier: Apache-2.0", []),
        ("Note: nothing happened between 1914-1918, and pi is 3.14159265.", []),
    ],
)
def test_ambiguous_spans_are_classified_by_format_and_context(text, expected):
    assert [
        text[span.start : span.end] for span in starter_detector().find(text)
    ] == expected


def test_fitted_detector_is_accurate_on_held_out_sentences(spark):
    schema = "text string, spans array<struct<kind: string, start: int, end: int>>"
    training_df = spark.createDataFrame(
        [*generate_labelled_sentences(9_000, seed=1), (None, None)], schema
    )
    detector = fit_detector(training_df, max_rows=8_000)
    expected, predicted = set(), set()
    for row_index, (text, true_spans) in enumerate(
        generate_labelled_sentences(2_000, seed=2)
    ):
        for positions, spans in (expected, true_spans), (
            predicted,
            detector.find(text),
        ):
            positions |= {
                (row_index, offset)
                for span in spans
                for offset in range(span.start, span.end)
            }
    assert len(expected & predicted) > 0.95 * max(len(expected), len(predicted))


def test_boosted_trees_learn_xor_and_platt_scaling_recovers_coefficients():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(4_000, 3))
    labels = (features[:, 0] > 0.3) ^ (features[:, 1] > -0.2)
    margins = BoostedTrees.fit(features[:3_000], labels[:3_000], trees=20).margins(
        features[3_000:]
    )
    assert np.mean((margins > 0) == labels[3_000:]) > 0.95
    outcomes = rng.random(4_000) < sigmoid(2 * features[:, 2] - 1)
    assert np.abs(platt_scaling(features[:, 2], outcomes) - [2, -1]).max() < 0.2


@pytest.mark.parametrize(
    "piece", ["a", "1", "1.", "a@", "a.", "+1 ", "=", "a at ", "ab:", "1 "]
)
def test_detection_takes_linear_time_on_pathological_input(piece):
    detector = starter_detector()
    start_time = time.process_time()
    detector.find(piece * (200_000 // len(piece)) + " @1")
    assert time.process_time() - start_time < 20


def test_redaction_changes_only_detected_spans(spark):
    rows = [(20, "😀 ann@mail.example, 10.0.0.1 or +1 (212) 555-0147")] * 2
    rows += [(None, "4111111111111111@bank.example\n4111-1111-1111-1111!", None, None)]
    docs = documents(
        spark, [*EDGE_CASE_TEXTS, (9, f"{EDGE_CASE_TEXTS[-1]} 10.0.0.1"), *rows]
    )
    redacted = redact_personal_data(docs)
    assert collect_sorted_rows(redacted.drop("text")) == collect_sorted_rows(
        docs.drop("text")
    )
    assert [text for _, text in collect_sorted_rows(redacted, "doc_id", "text")] == [
        "[EMAIL]\n[CARD]!",
        *EDGE_CASE_TEXTS,
        f"{EDGE_CASE_TEXTS[-1]} [IP]",
        *["😀 [EMAIL], [IP] or [PHONE]"] * 2,
    ]
    spans_by_doc = dict(find_personal_data(docs).collect())
    assert spans_by_doc[0] == [] and tuple(spans_by_doc[20][0]) == ("email", 2, 18, 1.0)


def test_empty_table(spark):
    assert find_personal_data(documents(spark, [])).collect() == []
    assert redact_personal_data(documents(spark, [])).collect() == []


def test_job_matches_reference_on_sample_data(spark, sample_dir):
    def format_spans(spans: list[tuple]) -> str:
        return ",".join(":".join(map(str, span)) for span in spans)

    expected = []
    for row in read_parquet_rows(sample_dir, "documents"):
        base_spans = reference_base_spans(row["text"])
        secret_spans = [
            ("secret", *m.span(1))
            for m in re.finditer(r'(?i)token = "(\w+)"', row["text"])
        ]
        # The base rule misses adjacent card numbers because they match as one overlong digit run.
        card_matches = (
            m
            for m in re.finditer(r"\b[0-9]{16}\b", row["text"])
            if reference_base_spans(m[0])
        )
        account_spans = [
            ("account", *m.span())
            for m in card_matches
            if ("card", *m.span()) not in base_spans
        ]
        counts = [sum(span[0] == kind for span in base_spans) for kind in BASE_KINDS]
        digest = sha256(format_spans(base_spans).encode()).hexdigest()
        expected.append(
            (
                row["doc_id"],
                *counts,
                digest,
                format_spans(base_spans + account_spans + secret_spans),
            )
        )
    assert collect_sorted_rows(jobs.personal_data_report(spark, sample_dir)) == sorted(
        expected
    )
