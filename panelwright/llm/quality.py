"""Classify text quality with two heuristic rules and a calibrated logistic regression over hashed n-grams.

The features are word unigrams, word bigrams and character trigrams. Text is not normalized, since capitalization
and symbols are strong signals of low quality. The rules and the model share one pass over each Arrow batch.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelwright.llm.frames import make_text_udf, with_struct_fields
from panelwright.llm.linear import (
    Calibration,
    FeatureMatrix,
    LinearModel,
    character_ngrams,
    logistic_loss,
    word_ngrams,
)
from panelwright.llm.texts import TokenizedTexts, ngram_hashes, duplicate_mask
from panelwright.llm.training import SampleLimit, sample_by_labels

SAMPLE_LIMIT = SampleLimit(rows=1_500, text_bytes=3 << 20)
CALIBRATION_STRIDE = 4
L2_PENALTY = 0.01

SYMBOLS = b"#*$%&|<>"
REPEAT_NGRAM_SIZE = 3
METRICS_SCHEMA = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, quality_score double"

_WHITESPACE_AND_CONTINUATION_BYTES = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))


@dataclass(frozen=True)
class Thresholds:
    min_words: int = 50
    max_repeated_percent: int = 50
    min_score: float = 0.5


@dataclass(frozen=True)
class QualityClassifier:
    model: LinearModel
    calibration: Calibration

    @classmethod
    def fit(
        cls, documents: DataFrame, labels: DataFrame, limit: SampleLimit = SAMPLE_LIMIT
    ) -> QualityClassifier:
        """Train on a sample stratified by the ``quality`` label (1 or 0), with each class capped at ``limit``.

        Every fourth text is held out for calibration and reweighted to the true class proportions. Null labels are
        ignored. With no labels every score is 0.5; with a single class, all scores are biased towards that class.
        """
        sample = sample_by_labels(documents, labels, "quality", limit)
        is_positive = sample.labels == 1
        features = FeatureMatrix.of_all(
            sample.texts, lambda texts: _ParsedTexts(texts).features()
        )
        is_calibration = (
            np.arange(len(is_positive)) % CALIBRATION_STRIDE == CALIBRATION_STRIDE - 1
        )
        model = LinearModel.fit(
            features.take(~is_calibration),
            is_positive[~is_calibration],
            logistic_loss,
            L2_PENALTY,
        )
        margins = model.margins(features.take(is_calibration))
        return cls(
            model,
            Calibration.fit(
                margins, is_positive[is_calibration], sample.weights[is_calibration]
            ),
        )

    def judge(
        self, documents: DataFrame, thresholds: Thresholds = Thresholds()
    ) -> DataFrame:
        """Add full-text metrics, ``quality_score``, and the ``base_failed`` and ``kept`` flags to each document.

        Words are split on ASCII whitespace. ``word_chars`` counts their code points, ``n_symbols`` the characters
        ``#*$%&|<>``, ``n_dup_lines`` the non-blank lines that duplicate an earlier line, and ``n_repeat_words`` the
        words covered by word trigrams that repeat within the text. A text fails the base rules if it has too few
        words or too many repeated ones, and is kept if it passes them and scores at least ``min_score``.

        Null text is treated as empty, so all its counts are 0. Each row's result depends only on its own text.
        """
        scored = with_struct_fields(
            documents, make_text_udf(self._measure, METRICS_SCHEMA)("text")
        )
        too_short = F.col("n_words") < thresholds.min_words
        repetitive = 100 * F.col(
            "n_repeat_words"
        ) > thresholds.max_repeated_percent * F.col("n_words")
        meets_min_score = F.col("quality_score") >= thresholds.min_score
        return scored.withColumns(
            {
                "base_failed": too_short | repetitive,
                "kept": ~too_short & ~repetitive & meets_min_score,
            }
        )

    def _measure(self, texts: list[bytes]) -> tuple:
        parsed = _ParsedTexts(texts)
        return (
            parsed.words.counts,
            [
                len(text.translate(None, _WHITESPACE_AND_CONTINUATION_BYTES))
                for text in texts
            ],
            [len(text) - len(text.translate(None, SYMBOLS)) for text in texts],
            [_count_duplicate_lines(text) for text in texts],
            parsed.repeated_words(),
            self.calibration.probabilities(self.model.margins(parsed.features())),
        )


class _ParsedTexts:
    def __init__(self, texts: list[bytes]):
        self.texts = texts
        self.words = TokenizedTexts.of(texts)
        self.hashes = self.words.hashes()

    def features(self) -> FeatureMatrix:
        occurrences = [
            *word_ngrams(self.words, self.hashes, (1, 2)),
            *character_ngrams(self.texts, (3,)),
        ]
        return FeatureMatrix.count(occurrences, len(self.texts))

    def repeated_words(self) -> np.ndarray:
        text_ids, starts = self.words.windows(REPEAT_NGRAM_SIZE)
        repeat_starts = starts[
            duplicate_mask(
                ngram_hashes(self.hashes, REPEAT_NGRAM_SIZE)[starts]
                + text_ids.view(np.uint64)
            )
        ]
        covered = np.zeros(len(self.hashes), bool)
        for offset in range(REPEAT_NGRAM_SIZE):
            covered[repeat_starts + offset] = True
        return np.diff(np.searchsorted(np.flatnonzero(covered), self.words.bounds))


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))
