"""Detect PII with fixed rules and gradient-boosted trees, and redact it.

Emails, IPv4 addresses, card numbers and international phone numbers that pass validation are always
accepted. High-recall patterns then generate overlapping candidate spans for additional kinds.
Boosted trees score each candidate on its format and context, and a calibrated threshold per kind
filters them. Detection runs in a single pass over the texts, with no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plateflow.llm.corpus import coalesce_empty, select_texts
from plateflow.llm.pii import candidates
from plateflow.llm.pii.boosting import BoostedTrees, platt_scaling, sigmoid
from plateflow.llm.pii.candidates import BASE_KINDS, MODEL_KINDS, Span
from plateflow.llm.pii.starter_set import generate_labelled_sentences
from plateflow.llm.workers import map_batches, prepare_workers

SYNTHETIC_SENTENCE_COUNT = 12_000

_KINDS = BASE_KINDS + MODEL_KINDS
_SCORING_BATCH_SIZE = 4096

LabelledTexts = Sequence[tuple[str, Sequence[Span]]]


@dataclass(frozen=True)
class Detector:
    """A PII detector: boosted trees, Platt `calibration` coefficients and per-kind thresholds."""

    trees: BoostedTrees
    calibration: np.ndarray
    thresholds: dict[str, float]

    @classmethod
    def fit(cls, labelled: LabelledTexts, precision: float = 0.99) -> Detector:
        """Train on three quarters of the texts, and calibrate on the rest.

        Each kind's threshold is the lowest probability, at least 0.5, above which its held-out
        candidates meet the target `precision`.
        """
        _, features, labels = _build_training_examples(
            [row for i, row in enumerate(labelled) if i % 4]
        )
        kinds, holdout_features, holdout_labels = _build_training_examples(
            labelled[::4]
        )
        if len(set(labels)) < 2 or not len(kinds):
            raise ValueError(
                "the labelled texts need both personal and harmless candidates"
            )
        trees = BoostedTrees.fit(features, labels)
        margins = trees.margins(holdout_features)
        calibration = platt_scaling(margins, holdout_labels)
        probs = sigmoid(np.polyval(calibration, margins))
        thresholds = {
            kind: _select_threshold(
                probs[kinds == kind], holdout_labels[kinds == kind], precision
            )
            for kind in MODEL_KINDS
        }
        return cls(trees, calibration, thresholds)

    def find(self, text: str) -> dict[Span, float]:
        """Return the detected spans and their probabilities, ordered by kind and start.

        Overlapping candidates are resolved by highest probability, then longest span, then earliest
        start. A candidate that overlaps a base span is kept only if it strictly contains that span.
        """
        detected = dict.fromkeys(candidates.find_base_spans(text), 1.0)
        base_ranges = {span[1:] for span in detected}
        inside_base = bytearray(len(text) + 1)
        covered = bytearray(len(text))
        for start, end in base_ranges:
            inside_base[start + 1 : end] = b"\1" * (end - start - 1)
        accepted = self._accepted(text)
        for span in sorted(
            accepted, key=lambda s: (-accepted[s], s.start - s.end, s.start)
        ):
            _, start, end = span
            has_base_conflict = (
                (start, end) in base_ranges or inside_base[start] or inside_base[end]
            )
            if not has_base_conflict and 1 not in covered[start:end]:
                detected[span], covered[start:end] = accepted[span], b"\1" * (
                    end - start
                )
        sorted_spans = sorted(
            detected, key=lambda span: (_KINDS.index(span.kind), span.start)
        )
        return {span: detected[span] for span in sorted_spans}

    def _accepted(self, text: str) -> dict[Span, float]:
        candidate_spans = candidates.find_candidate_spans(text)
        probs = []
        for batch_start in range(0, len(candidate_spans), _SCORING_BATCH_SIZE):
            batch = candidate_spans[batch_start : batch_start + _SCORING_BATCH_SIZE]
            features = np.array(
                [candidates.features(text, span) for span in batch], float
            )
            probs += sigmoid(
                np.polyval(self.calibration, self.trees.margins(features))
            ).tolist()
        scored = zip(candidate_spans, probs)
        return {
            span: prob for span, prob in scored if prob > self.thresholds[span.kind]
        }


@cache
def starter_detector() -> Detector:
    """Return the default detector, trained deterministically on synthetic sentences."""
    return Detector.fit(generate_labelled_sentences(SYNTHETIC_SENTENCE_COUNT))


def fit_detector(
    labelled: DataFrame, max_rows: int = 20_000, precision: float = 0.99
) -> Detector:
    """Train on up to `max_rows` rows of `text` and `spans` (kind, start, end), sampled by hash."""
    sample = (
        labelled.select(coalesce_empty("text"), "spans")
        .orderBy(F.xxhash64("text"))
        .limit(max_rows)
    )
    rows = [
        (text, [Span(span.kind, span.start, span.end) for span in spans or []])
        for text, spans in sample.collect()
    ]
    return Detector.fit(rows, precision)


def find_personal_data(docs: DataFrame, detector: Detector | None = None) -> DataFrame:
    """Return each row's doc_id and detected PII `spans` (kind, start, end, probability).

    Offsets are in code points and `end` is exclusive. Texts are never truncated; null or empty
    texts have no spans. Every row is returned, including those with null or duplicate ids. Other
    columns are ignored, and empty input produces empty output.
    """
    detector = detector or starter_detector()

    def detect_batch(doc_ids: pa.Array, batch: pa.Array) -> list:
        spans = [[] for _ in range(len(batch))]
        for row_index, text in _prefilter_texts(batch):
            spans[row_index] = [
                (*span, prob) for span, prob in detector.find(text).items()
            ]
        return [doc_ids, spans]

    span_schema = "struct<kind: string, start: int, end: int, probability: double>"
    return map_batches(
        select_texts(docs), detect_batch, f"doc_id long, spans array<{span_schema}>"
    )


def redact_personal_data(
    docs: DataFrame, detector: Detector | None = None
) -> DataFrame:
    """Replace each PII span in `text` with a placeholder for its kind, such as [EMAIL].

    Overlapping spans are merged. All rows and other columns are preserved, and null text stays null.
    """
    detector = detector or starter_detector()
    prepare_workers(docs.sparkSession)

    def redact_batch(batch: pa.Array) -> pa.Array:
        redacted = batch.to_pylist()
        for row_index, text in _prefilter_texts(batch):
            redacted[row_index] = _redact_spans(text, list(detector.find(text)))
        return pa.array(redacted, pa.string())

    return docs.withColumn("text", F.arrow_udf(redact_batch, "string")("text"))


def _prefilter_texts(batch: pa.Array) -> list[tuple[int, str]]:
    """Return (index, text) for texts that may match a pattern, using one vectorised regex pass."""
    indices = pc.indices_nonzero(
        pc.match_substring_regex(batch, candidates.PREFILTER_PATTERN)
    )
    return list(zip(indices.to_pylist(), batch.take(indices).to_pylist()))


def _redact_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: (span.start, -span.end)):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def _build_training_examples(
    labelled: LabelledTexts,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each candidate's kind, features and label (positive if it equals a labelled span)."""
    kinds, features, labels = [], [], []
    for text, spans in labelled:
        for span in candidates.find_candidate_spans(text):
            kinds.append(span.kind)
            features.append(candidates.features(text, span))
            labels.append(span in spans)
    return np.array(kinds), np.array(features, float), np.array(labels, bool)


def _select_threshold(probs: np.ndarray, labels: np.ndarray, precision: float) -> float:
    for threshold in [0.5, *np.sort(probs[~labels & (probs > 0.5)])]:
        accepted_labels = labels[probs > threshold]
        if accepted_labels.sum() >= precision * len(accepted_labels):
            return float(threshold)
    return 1.0
