"""Apply the PII rules and classifier to a corpus. Rows are independent, so no shuffle is needed."""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemill.llm.columns import arrow_schema
from tastemill.llm.pii.candidates import (
    CANDIDATE_KINDS,
    features,
    find_candidate_spans,
    find_candidate_lines,
)
from tastemill.llm.pii.rules import RULE_KINDS, Span, find_rule_spans
from tastemill.llm.pii.selection import SpanClassifier

KINDS = (*RULE_KINDS, *CANDIDATE_KINDS)

_FINDINGS_SCHEMA = (
    "spans array<struct<kind: string, start: bigint, end: bigint>>, redacted string"
)
_BATCH_LINES = 4096
_BATCH_CANDIDATES = 4096


def detect_pii(docs: DataFrame, classifier: SpanClassifier) -> DataFrame:
    """Add or replace the ``spans`` column with the PII detected in each row's full ``text``.

    Each span has a ``kind`` and code point offsets, with ``end`` exclusive. Spans are sorted in
    ``KINDS`` order, then by start. All rule matches are kept and may overlap. Among overlapping
    candidates the most probable is kept, and candidates fully covered by rule matches are dropped.

    Null texts have no spans. Invalid UTF-8 is decoded as U+FFFD. Other columns and duplicate rows
    are preserved.
    """
    return docs.withColumn("spans", _findings(classifier).spans)


def redact(docs: DataFrame, classifier: SpanClassifier) -> DataFrame:
    """Replace each PII span in ``text`` with a tag such as ``<EMAIL>``.

    Overlapping spans share one tag. Null texts and texts without PII are left unchanged.
    """
    return docs.withColumn("text", F.coalesce(_findings(classifier).redacted, "text"))


def _findings(classifier: SpanClassifier) -> Column:
    arrow_type = pa.struct(arrow_schema(_FINDINGS_SCHEMA))

    def detect_and_redact(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            spans_by_row = defaultdict(list)
            for candidate_lines in batched(find_candidate_lines(texts), _BATCH_LINES):
                rows, offsets, lines = zip(*candidate_lines)
                for row, offset, spans in zip(
                    rows, offsets, _detect_line_spans(lines, classifier)
                ):
                    spans_by_row[row] += [
                        (kind, offset + start, offset + end)
                        for kind, start, end in spans
                    ]
            findings = [([], None)] * len(texts)
            for row, spans in spans_by_row.items():
                if spans:
                    spans.sort(key=lambda span: (KINDS.index(span[0]), span[1]))
                    findings[row] = (
                        spans,
                        _replace_spans_with_tags(texts[row].as_py(), spans),
                    )
            yield pa.array(findings, arrow_type)

    return F.arrow_udf(detect_and_redact, _FINDINGS_SCHEMA)(F.make_valid_utf8("text"))


def _detect_line_spans(
    lines: Sequence[str], classifier: SpanClassifier
) -> list[list[Span]]:
    spans, candidates = [list(find_rule_spans(line)) for line in lines], []
    for line_idx, line in enumerate(lines):
        rule_mask = bytearray(len(line))
        for _, start, end in spans[line_idx]:
            rule_mask[start:end] = b"\1" * (end - start)
        candidates += [
            (line_idx, span)
            for span in find_candidate_spans(line)
            if 0 in rule_mask[span[1] : span[2]]
        ]

    feature_batches = batched(
        (features(lines[i], *span) for i, span in candidates), _BATCH_CANDIDATES
    )
    probabilities = np.concatenate(
        [np.zeros(0), *map(classifier.probabilities, feature_batches)]
    )
    accepted_masks = [bytearray(len(line)) for line in lines]
    for candidate_idx in np.argsort(-probabilities, kind="stable"):
        line_idx, (kind, start, end) = candidates[candidate_idx]
        is_disjoint = 1 not in accepted_masks[line_idx][start:end]
        if is_disjoint and probabilities[candidate_idx] >= classifier.thresholds.get(
            kind, np.inf
        ):
            accepted_masks[line_idx][start:end] = b"\1" * (end - start)
            spans[line_idx].append((kind, start, end))
    return spans


def _replace_spans_with_tags(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: (span[1], -span[2])):
        if start >= cursor:
            parts += [text[cursor:start], f"<{kind.upper()}>"]
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]
