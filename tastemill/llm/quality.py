"""Quality filters that reject texts that are too short or too repetitive.

Each text is evaluated independently, so no shuffle is needed.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.llm.columns import apply_text_kernel
from tastemill.llm.kernels.repeats import maximal_repeats
from tastemill.llm.kernels.texts import Spans, PackedTexts, merge_spans, reduce_segments

# Characters typical of templates, tables and spam rather than prose.
SYMBOLS = b"#*$%&|<>"

_METRICS_SCHEMA = """
    n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint,
    n_covered_words bigint, longest_repeat bigint, repeats array<struct<start: bigint, end: bigint>>
"""


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. Lengths are in words; percentages are relative to a text's word count."""

    # Base rules: minimum word count and maximum coverage by short repeats.
    min_words: int = 50
    short_repeat: int = 3
    max_short_percent: int = 50
    # Repetition rules: maximum coverage by long repeats and maximum length of any one repeat.
    long_repeat: int = 5
    max_covered_percent: int = 30
    max_repeat: int = 200


def assess_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Add or replace the ``quality`` struct column with metrics and filter flags for ``text``.

    Words are separated by ASCII whitespace. A repeat is a word sequence that occurs at least twice
    in a text. All occurrences count, including overlapping ones.

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols``.
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    - ``n_repeat_words`` and ``n_covered_words``: words in repeats of at least ``short_repeat`` and
      ``long_repeat`` words respectively. ``repeats`` has the latter's word ranges, end exclusive.
    - ``longest_repeat``, and the flags ``base_failed`` and ``kept``.

    Null texts are treated as empty, so all their metrics are 0. Other columns and duplicate rows
    are preserved.
    """
    with_metrics = docs.withColumn(
        "quality",
        apply_text_kernel(partial(_compute_metrics, rules), _METRICS_SCHEMA, "text"),
    )
    quality = F.col("quality")
    base_failed = (quality.n_words < rules.min_words) | (
        100 * quality.n_repeat_words > rules.max_short_percent * quality.n_words
    )
    repetitive = (quality.longest_repeat > rules.max_repeat) | (
        100 * quality.n_covered_words > rules.max_covered_percent * quality.n_words
    )
    flagged = quality.withField("base_failed", base_failed)
    return with_metrics.withColumn(
        "quality", flagged.withField("kept", ~base_failed & ~repetitive)
    )


def _compute_metrics(rules: QualityRules, texts: PackedTexts) -> dict:
    words = texts.runs(texts.in_word())
    starts, lengths = maximal_repeats(texts.codes(words), words.offsets)
    short_spans = _merge_repeat_spans(starts, lengths, words, rules.short_repeat)
    long_spans = _merge_repeat_spans(starts, lengths, words, rules.long_repeat)
    ranges = pa.StructArray.from_arrays(
        [long_spans.starts, long_spans.ends], ["start", "end"]
    )
    word_bytes = reduce_segments(words.ends - words.starts, words.offsets)
    repeat_offsets = np.searchsorted(starts, words.offsets)
    return {
        "n_words": np.diff(words.offsets),
        "word_chars": word_bytes - _count_per_text(texts, texts.data & 0xC0 == 0x80),
        "n_symbols": _count_per_text(
            texts, np.logical_or.reduce([texts.data == s for s in SYMBOLS])
        ),
        "n_dup_lines": _count_duplicate_lines(texts, words),
        "n_repeat_words": reduce_segments(
            short_spans.ends - short_spans.starts, short_spans.offsets
        ),
        "n_covered_words": reduce_segments(
            long_spans.ends - long_spans.starts, long_spans.offsets
        ),
        "longest_repeat": reduce_segments(lengths, repeat_offsets, np.maximum),
        "repeats": pa.ListArray.from_arrays(long_spans.offsets, ranges),
    }


def _merge_repeat_spans(
    starts: np.ndarray, lengths: np.ndarray, words: Spans, least: int
) -> Spans:
    """Merge repeats of ``least`` or more words into word ranges relative to each text."""
    starts = starts[lengths >= least]
    lengths = lengths[lengths >= least]
    # Pad each text by one word so that ranges are not merged across text boundaries.
    padded_offsets = words.offsets + np.arange(len(words.offsets))
    starts = starts + np.searchsorted(words.offsets, starts, "right") - 1
    starts, ends = merge_spans(starts, starts + lengths)
    offsets = np.searchsorted(starts, padded_offsets)
    text_starts = np.repeat(padded_offsets[:-1], np.diff(offsets))
    return Spans(starts - text_starts, ends - text_starts, offsets)


def _count_per_text(texts: PackedTexts, mask: np.ndarray) -> np.ndarray:
    return np.diff(np.searchsorted(np.flatnonzero(mask), texts.offsets))


def _count_duplicate_lines(texts: PackedTexts, words: Spans) -> np.ndarray:
    lines = texts.runs(texts.data != ord("\n"))
    has_word = np.searchsorted(words.starts, lines.starts) < np.searchsorted(
        words.starts, lines.ends
    )
    keys = np.sort((lines.owners << 32 | texts.codes(lines))[has_word])
    return np.bincount(keys[1:][keys[1:] == keys[:-1]] >> 32, minlength=len(texts))
