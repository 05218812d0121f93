"""Compression-based toxicity classification using Zstandard dictionaries of toxic and non-toxic text.

Abuse is often a few words in a long document, so each text is split into windows that are compressed with both
dictionaries. A window's gain is the number of bytes saved by the toxic dictionary. Windows whose gain reaches a
calibrated threshold are flagged, and a calibration curve maps the flagged gain of the highest-scoring passage to a
probability.

Two design choices reduce noise in the gain. Each word is encoded as an eight-byte hash, so only whole words match
rather than substrings shared with harmless words. Each dictionary also holds only the discriminative words of its
class: if trained for compression alone, both would fill up with words common to all texts.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelwright.llm.frames import make_text_udf, with_struct_fields
from panelwright.llm.linear import Calibration
from panelwright.llm.texts import (
    SPACE,
    TokenizedTexts,
    run_start_mask,
    iter_chunks,
    ngram_hashes,
)
from panelwright.llm.training import SampleLimit, sample_by_labels

SAMPLE_LIMIT = SampleLimit(rows=3_000, text_bytes=8 << 20)
NUM_FOLDS = 5
DICTIONARY_WORDS = 8_000
# Minimum relative frequency ratio (lift) and log-likelihood ratio for a word to count as discriminative for a class.
MIN_LIFT = 8
MIN_EVIDENCE = 8
MIN_NEW_SHARE = 1 / 3
PASSAGE_WINDOWS = 16
CANDIDATE_THRESHOLDS = (1, 2, 3, 4, 6, 9, 14)
PREDICTION_SCHEMA = "score double, flagged_windows array<int>"

_LETTERS_AND_DIGITS = bytes(
    code if code >= 0x80 or chr(code).isalnum() else SPACE for code in range(256)
)
_UNICODE_PUNCTUATION = re.compile(
    "[\u00a0\u00a1\u00ab\u00bb\u00bf\u2000-\u206f\u3000-\u3003]"
)
# Zstandard stores a block raw unless it shrinks enough, which would hide small savings. This padding always compresses.
_PADDING = bytes(32)
# Zstandard does not search the very ends of a dictionary for matches, so pad them with bytes that match nothing.
_FILLER = bytes(range(1, 17))


def _encode_words(texts: list[bytes]) -> list[np.ndarray]:
    """Encode each text as an array of 64-bit word hashes, ignoring case and punctuation."""
    normalised = (
        _UNICODE_PUNCTUATION.sub(" ", text.decode(errors="replace").casefold()).encode()
        for text in texts
    )
    tokens = TokenizedTexts.of(
        [text.translate(_LETTERS_AND_DIGITS) for text in normalised]
    )
    return np.split(tokens.hashes(), tokens.bounds[1:-1])


def _make_compressor(content: bytes) -> Callable[[bytes], bytes]:
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_GREEDY,
        window_log=17,
        hash_log=16,
        chain_log=16,
        search_log=4,
        min_match=6,
    )
    dictionary = zstandard.ZstdCompressionDict(
        _FILLER + content + _FILLER, zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(
        dict_data=dictionary, compression_params=params
    ).compress


@dataclass(frozen=True)
class CompressionDictionaries:
    toxic: bytes
    ordinary: bytes
    window_words: int

    @classmethod
    def train(
        cls, vocabulary: np.ndarray, word_counts: np.ndarray, window_words: int
    ) -> CompressionDictionaries:
        non_toxic, toxic = word_counts
        contents = (
            vocabulary[_select_discriminative_words(target, other)].tobytes()
            for target, other in [(toxic, non_toxic), (non_toxic, toxic)]
        )
        return cls(*contents, window_words)

    def gains(self, encoded_texts: list[np.ndarray]) -> Iterator[list[int]]:
        """For each text, yield the bytes saved per window by the toxic dictionary relative to the non-toxic one."""
        compress_toxic = _make_compressor(self.toxic)
        compress_non_toxic = _make_compressor(self.ordinary)
        for word_hashes in encoded_texts:
            data, window_bytes = (
                word_hashes.tobytes(),
                word_hashes.itemsize * self.window_words,
            )
            windows = (
                data[start : start + window_bytes] + _PADDING
                for start in range(0, len(data), window_bytes)
            )
            yield [
                len(compress_non_toxic(window)) - len(compress_toxic(window))
                for window in windows
            ]


@dataclass(frozen=True)
class ToxicityClassifier:
    dictionaries: CompressionDictionaries
    threshold: int
    calibration: Calibration

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        window_words: int = 24,
        limit: SampleLimit = SAMPLE_LIMIT,
    ) -> ToxicityClassifier:
        """Fit on a sample of the documents whose ``toxic`` in ``labels`` is 0 or 1, capped at ``limit`` per class.

        The threshold and calibration curve are fitted on out-of-fold gains, reweighted to the true class
        proportions. Null labels are ignored. An empty text is always added as a non-toxic example, so a model
        fitted without labels predicts nothing as toxic.
        """
        sample = sample_by_labels(documents, labels, "toxic", limit)
        encoded_texts = [
            word_hashes
            for _, texts in iter_chunks(sample.texts)
            for word_hashes in _encode_words(texts)
        ] + _encode_words([b""])
        is_toxic = np.append(sample.labels == 1, False)
        weights = np.append(sample.weights, 1)
        fold_ids = np.arange(len(is_toxic)) % NUM_FOLDS
        vocabulary, word_counts = _count_word_occurrences(
            encoded_texts, fold_ids, is_toxic
        )

        gains: list[list[int]] = [[] for _ in encoded_texts]
        for fold in range(NUM_FOLDS):
            fold_dictionaries = CompressionDictionaries.train(
                vocabulary, word_counts.sum(axis=0) - word_counts[fold], window_words
            )
            gains[fold::NUM_FOLDS] = fold_dictionaries.gains(
                encoded_texts[fold::NUM_FOLDS]
            )
        calibrations = {
            candidate: Calibration.fit(
                _score_worst_passage(gains, candidate), is_toxic, weights
            )
            for candidate in CANDIDATE_THRESHOLDS
        }
        threshold = min(
            calibrations, key=lambda candidate: calibrations[candidate].loss
        )
        return cls(
            CompressionDictionaries.train(
                vocabulary, word_counts.sum(axis=0), window_words
            ),
            threshold,
            calibrations[threshold],
        )

    def score(self, documents: DataFrame) -> DataFrame:
        """Add ``score`` (the toxicity probability), ``predicted`` (1 if ``score >= 0.5``) and ``flagged_windows``.

        Windows are zero-indexed and cover the whole text. A text that is null or has no words scores the same as
        a short text with no gain. Each row is scored independently, using only its text.
        """
        scored = with_struct_fields(
            documents, make_text_udf(self.predict, PREDICTION_SCHEMA)("text")
        )
        return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))

    def predict(self, texts: list[bytes]) -> tuple[np.ndarray, list[list[int]]]:
        gains = list(self.dictionaries.gains(_encode_words(texts)))
        flagged_windows = [
            [
                window_idx
                for window_idx, gain in enumerate(text_gains)
                if gain >= self.threshold
            ]
            for text_gains in gains
        ]
        return (
            self.calibration.probabilities(_score_worst_passage(gains, self.threshold)),
            flagged_windows,
        )


def _score_worst_passage(gains: list[list[int]], threshold: int) -> np.ndarray:
    """Return log1p of each text's maximum rolling sum of flagged gains, so harmless context cannot dilute the score."""
    flagged_gains = (
        [0, *(gain if gain >= threshold else 0 for gain in text_gains)]
        for text_gains in gains
    )
    return np.log1p(
        [
            np.convolve(text_gains, np.ones(PASSAGE_WINDOWS)).max()
            for text_gains in flagged_gains
        ]
    )


def _count_word_occurrences(
    encoded_texts: list[np.ndarray], fold_ids: np.ndarray, is_toxic: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the vocabulary and its occurrence counts, indexed by fold, class and word.

    A word is counted at most once per text and once per trigram context within a class, and texts with too few new
    trigrams are skipped. This stops repetition within a text and duplicate texts from making a word look
    discriminative.
    """
    word_hashes = np.concatenate(encoded_texts)
    text_idx = np.repeat(
        np.arange(len(encoded_texts)), [len(encoded) for encoded in encoded_texts]
    )
    _, first_seen_idx = np.unique(
        ngram_hashes(np.pad(word_hashes, 1), 3) + is_toxic[text_idx], return_index=True
    )
    new_trigram_counts, text_lengths = (
        np.bincount(indices, minlength=len(encoded_texts))
        for indices in (text_idx[first_seen_idx], text_idx)
    )
    first_seen_idx = first_seen_idx[
        (new_trigram_counts >= MIN_NEW_SHARE * text_lengths)[text_idx[first_seen_idx]]
    ]
    vocabulary, vocab_idx = np.unique(word_hashes[first_seen_idx], return_inverse=True)
    pair_keys = np.sort(text_idx[first_seen_idx] * len(vocabulary) + vocab_idx)
    text_idx, vocab_idx = np.divmod(
        pair_keys[run_start_mask(pair_keys)], len(vocabulary)
    )
    word_counts = np.bincount(
        (2 * fold_ids + is_toxic)[text_idx] * len(vocabulary) + vocab_idx,
        minlength=2 * NUM_FOLDS * len(vocabulary),
    )
    return vocabulary, word_counts.reshape(NUM_FOLDS, 2, len(vocabulary))


def _select_discriminative_words(
    target_counts: np.ndarray, other_counts: np.ndarray
) -> np.ndarray:
    """Return indices of the target class's discriminative words, strongest last, where matches cost the fewest bits."""
    if not target_counts.any() or not other_counts.any():
        return np.zeros(0, np.int64)
    prior = target_counts.sum() / (target_counts.sum() + other_counts.sum())
    candidates = np.flatnonzero(
        target_counts * (1 - prior) > MIN_LIFT * other_counts * prior
    )
    target_counts, other_counts, totals = (
        target_counts[candidates],
        other_counts[candidates],
        target_counts[candidates] + other_counts[candidates],
    )
    log_likelihood_ratio = target_counts * np.log(
        target_counts / totals / prior
    ) + other_counts * np.log(np.maximum(other_counts, 1) / totals / (1 - prior))
    order = np.argsort(log_likelihood_ratio, kind="stable")[-DICTIONARY_WORDS:]
    return candidates[order[log_likelihood_ratio[order] >= MIN_EVIDENCE]]
