"""Language identification: assign each text the language whose model compresses it best."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemill.cluster import materialize
from tastemill.llm.columns import apply_text_kernel, deterministic_uniform
from tastemill.llm.kernels.context_trees import MAX_ORDER, ContextTree, byte_grams
from tastemill.llm.kernels.texts import PackedTexts, reduce_segments
from tastemill.operators.skew import lookup_join

UNDETERMINED = "und"

_CHUNK_BYTES = 2 << 20


def has_letter() -> Column:
    return F.col("text").rlike(r"\p{L}")


@dataclass(frozen=True)
class LanguageIdentifier:
    """Classifier with one context tree per language, using contexts of up to ``order`` bytes."""

    order: int
    trees: dict[str, ContextTree]

    def identify(
        self, docs: DataFrame, min_score: float = 0.9, max_bits: float = 8.0
    ) -> DataFrame:
        """Add or replace the ``language`` struct column, predicted from each row's full ``text``.

        - ``lang``: the language with the shortest code length, with ties broken by code point order.
        - ``score``: its posterior probability under a uniform prior.
        - ``bits_per_byte``: its code length per byte of text.
        - ``accepted``: false if ``score`` is below ``min_score``, or if ``bits_per_byte`` exceeds
          ``max_bits``, meaning the text resembles none of the training languages.

        Rows are scored independently. If a text is null or has no letters, or the model is empty,
        the prediction is ``und`` with score 0 and is not accepted.
        """
        schema = "lang string, score double, bits_per_byte double"
        scored = docs.withColumn(
            "language", apply_text_kernel(self._predict, schema, "text", _CHUNK_BYTES)
        )
        unknown = F.struct(F.lit(UNDETERMINED), F.lit(0.0), F.lit(None)).cast(
            f"struct<{schema}>"
        )
        prediction = F.when(has_letter(), F.col("language")).otherwise(unknown)
        accepted = (prediction.score >= min_score) & (
            prediction.bits_per_byte <= max_bits
        )
        return scored.withColumn(
            "language", prediction.withField("accepted", accepted.eqNullSafe(True))
        )

    def code_lengths(self, texts: PackedTexts) -> np.ndarray:
        """Return code lengths in bits by language and text, looking up each distinct n-gram once."""
        encoded = pa.array(byte_grams(texts, self.order)).dictionary_encode()
        grams = encoded.dictionary.to_numpy()
        gram_ids = encoded.indices.to_numpy().astype(np.intp)
        sort_order = np.argsort(grams)
        bits = np.empty(len(grams))
        lengths = []
        for tree in self.trees.values():
            bits[sort_order] = tree.code_lengths(grams[sort_order])
            lengths.append(
                reduce_segments(bits[gram_ids], texts.offsets, dtype=np.float64)
            )
        return np.array(lengths)

    def _predict(self, texts: PackedTexts) -> dict:
        if not self.trees:
            lang = pa.repeat(UNDETERMINED, len(texts))
            bits = pa.nulls(len(texts), pa.float64())
            return {"lang": lang, "score": np.zeros(len(texts)), "bits_per_byte": bits}
        bits = self.code_lengths(texts)
        min_bits = bits.min(axis=0)
        return {
            "lang": pa.array(list(self.trees)).take(bits.argmin(axis=0)),
            "score": 1 / np.exp2(min_bits - bits).sum(axis=0),
            "bits_per_byte": min_bits / np.maximum(np.diff(texts.offsets), 1),
        }


def train_language_identifier(
    labelled: DataFrame,
    order: int = 4,
    sample_bytes: int = 16 << 20,
    max_grams: int = 20_000_000,
) -> LanguageIdentifier:
    """Train on ``text`` and ``lang``, ignoring rows with a null or empty text or a null label.

    Each language is trained on a hash-based sample of whole texts totalling about ``sample_bytes``,
    or on all its texts if they total less. This limits the size of the model, which every task
    holds in memory. If the model still exceeds ``max_grams`` entries, raise ``ValueError`` rather
    than prune it.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"order must be from 0 to {MAX_ORDER}")
    docs = labelled.select("lang", "text", deterministic_uniform("text").alias("draw"))
    docs = docs.where("lang IS NOT NULL AND text != ''")
    sample_fraction = F.greatest(
        sample_bytes / F.sum(F.octet_length("text")), F.min("draw")
    )
    fractions_by_lang = materialize(
        docs.groupBy("lang").agg(sample_fraction.alias("share"))
    )
    gram_counts = materialize(
        lookup_join(docs, fractions_by_lang, "lang")
        .where("draw <= share")
        .select("lang", "text")
        .mapInArrow(
            partial(_count_grams, order=order), "lang string, gram bigint, n bigint"
        )
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
    )
    if (n_entries := gram_counts.count()) > max_grams:
        raise ValueError(
            f"the model has {n_entries} entries; lower sample_bytes or order"
        )
    entries = gram_counts.toArrow().to_pandas(strings_to_categorical=True)
    trees = {
        lang: ContextTree.of(group["gram"].to_numpy(), group["n"].to_numpy(), order)
        for lang, group in entries.groupby("lang", observed=True)
    }
    return LanguageIdentifier(order, dict(sorted(trees.items())))


def _count_grams(
    batches: Iterator[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        labels = batch["lang"].dictionary_encode()
        for lang_id, lang in enumerate(labels.dictionary):
            lang_texts = batch["text"].filter(labels.indices.to_numpy() == lang_id)
            for _, chunk in PackedTexts.of(lang_texts).pieces(_CHUNK_BYTES):
                grams, counts = np.unique(byte_grams(chunk, order), return_counts=True)
                langs = pa.repeat(lang, len(grams))
                yield pa.record_batch({"lang": langs, "gram": grams, "n": counts})
