"""Language identification using prediction by partial matching (PPM; Cleary and Witten, 1984).

Each language has a tree of byte contexts up to a maximum order. A byte is encoded in the longest
context in which it was observed, after an escape from each longer one (method C, with exclusion).
The statistics are frozen after training, so a text's code length is a sum over its bytes and is
independent of other texts. The language with the shortest code length is predicted.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    octet_length,
    when,
    xxhash64,
)

from coppice.llm import arrays
from coppice.llm.runtime import (
    map_batches,
    configure_session,
    unused_column_name,
    with_struct_fields,
)
from coppice.operators.bounded import broadcast_if_small
from coppice.operators.ordered import with_row_number
from coppice.session import checkpoint

UNDETERMINED = "und"
_COUNTS_SCHEMA = "lang string, gram long, n long"
_SLICE_BYTES = 2 << 20
# This byte never occurs in UTF-8, so it can pad the contexts at the start of a text.
_START_MARKER = b"\xff"
_BITS_PER_BYTE = np.uint64(8)
_LETTER_PATTERN = r"\p{L}"
# Allowance for the cost of one unusual word, which should not be enough to reject a short text.
_SPARE_BITS = 64


@dataclass(frozen=True)
class _ContextLevel:
    """The contexts and n-grams of one order, as sorted integers, with their costs in bits."""

    grams: np.ndarray
    gram_bits: np.ndarray
    contexts: np.ndarray
    escape_bits: np.ndarray


class ContextTree:
    """The frozen PPM statistics of one language.

    An n-gram is packed into an integer: the lowest byte is the symbol, higher bytes its context.
    """

    def __init__(self, grams: np.ndarray, counts: np.ndarray, order: int) -> None:
        self.depths: list[_ContextLevel] = []
        lower_order = None
        for length in range(1, order + 2):
            keys, key_idx = np.unique(
                grams & arrays.LOW_BYTE_MASKS[length], return_inverse=True
            )
            key_counts = np.bincount(key_idx, counts)
            contexts, context_idx = np.unique(
                keys >> _BITS_PER_BYTE, return_inverse=True
            )
            escapes = np.bincount(context_idx)
            totals = np.bincount(context_idx, key_counts) + escapes
            # An escape excludes the symbols seen in this context, so the rest are renormalized.
            if lower_order is None:
                exclusion_factor = 1 / (256 - escapes)
            else:
                lower_keys, lower_counts, lower_totals = lower_order
                lower_idx = np.searchsorted(
                    lower_keys, keys & arrays.LOW_BYTE_MASKS[length - 1]
                )
                suffix_totals = lower_totals[
                    lower_idx[arrays.run_start_mask(context_idx)]
                ]
                exclusion_factor = suffix_totals / (
                    suffix_totals - np.bincount(context_idx, lower_counts[lower_idx])
                )
            gram_bits = np.log2(totals[context_idx] / key_counts)
            self.depths.append(
                _ContextLevel(
                    keys,
                    gram_bits,
                    contexts,
                    np.log2(totals / escapes / exclusion_factor),
                )
            )
            lower_order = keys, key_counts, totals[context_idx]

    def bits(self, grams: np.ndarray) -> np.ndarray:
        """Return the code length in bits of each n-gram's last byte, given its context."""
        total_bits = np.zeros(len(grams))
        unmatched = np.arange(len(grams))
        for length, level in reversed(list(enumerate(self.depths, 1))):
            keys = grams[unmatched] & arrays.LOW_BYTE_MASKS[length]
            idx, found = _lookup_sorted(level.grams, keys)
            total_bits[unmatched[found]] += level.gram_bits[idx[found]]
            unmatched = unmatched[~found]
            idx, found = _lookup_sorted(level.contexts, keys[~found] >> _BITS_PER_BYTE)
            total_bits[unmatched[found]] += level.escape_bits[idx[found]]
        return total_bits


@dataclass(frozen=True)
class LanguageModel:
    """One context tree per language, sorted by language name."""

    order: int
    trees: dict[str, ContextTree]

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the code length in bits of each text (rows) under each language (columns)."""
        lengths = np.zeros((len(texts), len(self.trees)))
        for grams, text_idx, starts in _iter_gram_slices(texts, self.order):
            encoded = pa.array(grams).dictionary_encode()
            unique_grams = encoded.dictionary.to_numpy()
            codes = encoded.indices.to_numpy()
            sort_idx = np.argsort(unique_grams)
            bits = np.empty(len(unique_grams))
            for lang_idx, tree in enumerate(self.trees.values()):
                bits[sort_idx] = tree.bits(unique_grams[sort_idx])
                lengths[text_idx, lang_idx] += np.add.reduceat(bits.take(codes), starts)
        return lengths


def train_language_model(
    labelled: DataFrame,
    order: int = 4,
    max_documents: int = 2_000,
    max_grams: int = 4_000_000,
    seed: int = 42,
) -> LanguageModel:
    """Train a model from the byte n-gram counts of ``labelled(doc_id, text, lang)``.

    Rows with a null id or language are ignored, as are null and empty texts. Duplicate rows are
    counted once per occurrence.

    Args:
        order: The maximum context length, at most 6 bytes.
        max_documents: The maximum number of document ids sampled per language, using ``seed``.
            Sampled texts are used in full.
        max_grams: The maximum number of n-grams. Exceeding it raises an error, because the model
            is broadcast to every executor.
    """
    if not 0 <= order <= 6:
        raise ValueError("order lies between 0 and 6")
    docs = labelled.select("doc_id", col("lang").cast("string"), "text")
    ids = docs.select("doc_id", "lang").dropna().distinct()
    ids = ids.withColumn("draw", xxhash64("doc_id", lit(seed)))
    sampled_ids = with_row_number(ids, ["lang"], ["draw", "doc_id"], "place")
    sampled_ids = sampled_ids.filter(col("place") <= max_documents).select(
        "doc_id", "lang"
    )
    sample = docs.join(
        broadcast_if_small(sampled_ids), ["doc_id", "lang"], "left_semi"
    ).select("lang", "text")
    partial_counts = map_batches(sample, _count_grams, _COUNTS_SCHEMA, order)
    counts = partial_counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    table = counts.limit(max_grams + 1).toArrow()
    if len(table) > max_grams:
        raise ValueError(f"more than {max_grams:,} grams: lower order or max_documents")
    languages = table["lang"].combine_chunks().dictionary_encode()
    grams = table["gram"].to_numpy().view(np.uint64)
    gram_counts = table["n"].to_numpy()
    trees = {}
    for code, language in enumerate(languages.dictionary.to_pylist()):
        lang_mask = languages.indices.to_numpy() == code
        trees[language] = ContextTree(grams[lang_mask], gram_counts[lang_mask], order)
    return LanguageModel(order, dict(sorted(trees.items())))


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``bits_per_byte`` to every row, based only on its ``text``.

    The score is the posterior probability of the predicted language under a uniform prior; ties are
    broken by language name. If the text is null or has no letters, or the model has no languages,
    the result is ``und`` with score 0 and null ``bits_per_byte``. Existing columns with these three
    names are overwritten. Long texts are encoded in full, two megabytes at a time.
    """
    return with_struct_fields(docs, predict_language(col("text"), model))


def filter_known_languages(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.9,
    max_cost_ratio: float = 2.0,
) -> DataFrame:
    """Keep rows confidently identified as one of the model's languages, and fill null ``lang``.

    The score only compares the known languages, so noise or an unknown language can score 1. Such
    texts are detected by code length: their bits per byte exceed ``max_cost_ratio`` times the
    median for the same predicted language. Medians are computed across the whole dataset; if any
    rows predicted as a language are also labelled with it, only those are used. Other columns and
    duplicate rows are preserved.

    A model with no languages would reject every text, so it raises an error if any has a letter.
    """
    if (
        not model.trees
        and not docs.filter(col("text").rlike(_LETTER_PATTERN)).isEmpty()
    ):
        raise ValueError(
            "the model knows no language: label some documents, or pass a trained one"
        )
    temp_col = unused_column_name(docs)
    prediction = col(temp_col)
    scored = docs.withColumn(temp_col, predict_language(col("text"), model))
    confident = checkpoint(
        scored.filter(
            prediction.bits_per_byte.isNotNull() & (prediction.score >= min_score)
        )
    )

    # Rounding limits each language's histogram to a few thousand distinct values.
    bits = F.round(prediction.bits_per_byte, 2)
    labelled_bits = when(col("lang").cast("string") == prediction.lang_pred, bits)
    medians = confident.groupBy(prediction.lang_pred).agg(
        coalesce(F.median(labelled_bits), F.median(bits))
    )
    median_cases = (
        when(prediction.lang_pred == language, median)
        for language, median in medians.collect()
    )
    excess_per_byte = prediction.bits_per_byte - max_cost_ratio * coalesce(
        *median_cases, lit(0.0)
    )
    accepted = confident.filter(excess_per_byte * octet_length("text") <= _SPARE_BITS)
    return accepted.withColumn("lang", coalesce("lang", prediction.lang_pred)).drop(
        temp_col
    )


def predict_language(text: Column, model: LanguageModel) -> Column:
    """Return the three outputs of :func:`identify_language` as a struct column."""
    spark = SparkSession.active()
    configure_session(spark)
    broadcast_model = spark.sparkContext.broadcast(model)

    @arrow_udf("lang_pred string, score double, bits_per_byte double")
    def identify(texts: pa.Array, has_letter: pa.Array) -> pa.Array:
        return _predict_batch(broadcast_model.value, texts, has_letter)

    # Mark the UDF nondeterministic so that filter pushdown does not evaluate it a second time.
    return identify.asNondeterministic()(
        text, coalesce(text.rlike(_LETTER_PATTERN), lit(False))
    )


def _predict_batch(
    model: LanguageModel, texts: pa.Array, has_letter: pa.Array
) -> pa.StructArray:
    is_scorable = has_letter.to_numpy(zero_copy_only=False) & bool(model.trees)
    lengths = model.code_lengths(texts) if model.trees else np.zeros((len(texts), 1))
    min_lengths = lengths.min(axis=1)
    languages = pa.array([*model.trees, UNDETERMINED])
    n_bytes = np.maximum(np.diff(arrays.concat_texts(texts)[1]), 1)
    fields = {
        "lang_pred": languages.take(
            np.where(is_scorable, lengths.argmin(axis=1), len(model.trees))
        ),
        "score": pa.array(
            is_scorable / np.exp2(min_lengths[:, None] - lengths).sum(axis=1)
        ),
        "bits_per_byte": pa.array(min_lengths / n_bytes, mask=~is_scorable),
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _lookup_sorted(
    keys: np.ndarray, wanted: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    idx = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return idx, keys[idx] == wanted


def _iter_gram_slices(texts: pa.Array, order: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield each slice's n-grams (one per byte), text indices and per-text start offsets."""
    data, offsets = arrays.concat_texts(texts, before=_START_MARKER * order)
    windows = arrays.sliding_byte_view(data, ">u8")
    for start in range(0, offsets[-1], _SLICE_BYTES):
        end = min(start + _SLICE_BYTES, offsets[-1])
        # Skip the last positions of each text, whose n-grams would cross into the next text.
        n_grams = np.diff(
            np.clip([offsets[:-1], offsets[1:] - order], start, end), axis=0
        )[0]
        n_skipped = np.diff(np.clip(offsets, start, end)) - n_grams
        run_lengths = np.stack([n_grams, n_skipped], axis=1).ravel()
        is_valid = np.repeat(np.tile([True, False], len(n_grams)), run_lengths)
        grams = windows[start:end].astype(np.uint64)[is_valid] >> np.uint64(
            56 - 8 * order
        )
        if len(grams):
            yield grams, np.flatnonzero(n_grams), arrays.counts_to_offsets(n_grams)[
                :-1
            ][n_grams > 0]


def _count_grams(batches: arrays.Batches, order: int) -> Iterator[list]:
    for batch in batches:
        languages = batch["lang"].dictionary_encode()
        for code, language in enumerate(languages.dictionary):
            texts = batch["text"].filter(languages.indices.to_numpy() == code)
            for grams, _, _ in _iter_gram_slices(texts, order):
                unique_grams, counts = np.unique(grams, return_counts=True)
                yield [
                    pa.repeat(language, len(counts)),
                    unique_grams.view(np.int64),
                    counts,
                ]
