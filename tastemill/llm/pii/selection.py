"""Classify PII candidates with boosted trees calibrated on held-out texts."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.llm.columns import arrow_schema
from tastemill.llm.kernels.boosting import BoostedTrees, platt_scaling, sigmoid
from tastemill.llm.pii.candidates import (
    CANDIDATE_KINDS,
    features,
    find_candidate_spans,
    find_candidate_lines,
)
from tastemill.operators.ordering import hash_sample

_EXAMPLES_SCHEMA = (
    "text_hash bigint, start bigint, kind string, features array<double>, label boolean"
)


@dataclass(frozen=True)
class SpanClassifier:
    """Calibrated classifier for candidate spans, with a decision threshold per PII kind.

    Candidates at or above the threshold are accepted. Kinds without a threshold are always rejected.
    """

    trees: BoostedTrees
    calibration: np.ndarray
    thresholds: dict[str, float]

    def probabilities(self, rows: Sequence[Sequence[float]]) -> np.ndarray:
        margins = (
            self.trees.margins(np.array(rows, float, ndmin=2))
            if len(rows)
            else np.zeros(0)
        )
        return sigmoid(np.polyval(self.calibration, margins))


def train_span_classifier(
    labelled: DataFrame, min_precision: float = 0.97, max_examples: int = 50_000
) -> SpanClassifier:
    """Train on ``text`` and its ``spans`` (kind, start, end), treating null ``spans`` as empty.

    A candidate is positive if it exactly matches a labelled span. A hash-based sample of at most
    ``max_examples`` candidates is collected to the driver. Candidates from a third of the texts are
    held out to calibrate probabilities and to tune each kind's threshold: the lowest value of at
    least 0.5 that achieves ``min_precision``.
    """
    text = F.make_valid_utf8("text").alias("text")
    candidates = labelled.select(
        text, "spans", F.xxhash64("text").alias("text_hash")
    ).mapInArrow(
        partial(_label_candidates, arrow_schema(_EXAMPLES_SCHEMA)), _EXAMPLES_SCHEMA
    )
    sample = hash_sample(
        candidates.select(F.struct("*").alias("row")), "row", max_examples
    )
    examples = sample.select("row.*").toArrow()
    is_holdout = examples["text_hash"].to_numpy() % 3 == 0
    if is_holdout.all() or not is_holdout.any():
        raise ValueError("too few labelled texts with proposals to learn and calibrate")
    vectors = (
        examples["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(examples), -1)
    )
    labels = examples["label"].to_numpy()
    kinds = examples["kind"].to_numpy()

    trees = BoostedTrees.fit(vectors[~is_holdout], labels[~is_holdout])
    vectors = vectors[is_holdout]
    labels = labels[is_holdout]
    kinds = kinds[is_holdout]
    classifier = SpanClassifier(
        trees, platt_scaling(trees.margins(vectors), labels), {}
    )
    probabilities = classifier.probabilities(vectors)
    for kind in CANDIDATE_KINDS:
        for threshold in np.arange(50, 100) / 100:
            accepted_labels = labels[(kinds == kind) & (probabilities >= threshold)]
            if len(accepted_labels) and accepted_labels.mean() >= min_precision:
                classifier.thresholds[kind] = float(threshold)
                break
    return classifier


def _label_candidates(
    schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        true_spans = [
            {tuple(span.values()) for span in spans or ()}
            for spans in batch["spans"].to_pylist()
        ]
        hashes = batch["text_hash"].to_pylist()
        examples = [
            {
                "text_hash": hashes[row],
                "start": offset + start,
                "kind": kind,
                "features": list(map(float, features(line, kind, start, end))),
                "label": (kind, offset + start, offset + end) in true_spans[row],
            }
            for row, offset, line in find_candidate_lines(batch["text"])
            for kind, start, end in find_candidate_spans(line)
        ]
        yield pa.RecordBatch.from_pylist(examples, schema)
