"""Two-stage language identification: classify the language family, then the language within that family.

Both stages use linear support vector machines (SVMs) over hashed character n-grams. Each family has a one-vs-rest
SVM. Within a family, each language pair has a one-vs-one SVM, which only needs to separate those two languages.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelwright.llm.frames import make_text_udf, with_struct_fields
from panelwright.llm.linear import (
    FeatureMatrix,
    LinearModel,
    character_ngrams,
    sigmoid,
    squared_hinge_loss,
)
from panelwright.llm.texts import SPACE, TokenizedTexts
from panelwright.llm.training import SampleLimit, sample_labelled

UNDETERMINED_LANGUAGE = "und"
SAMPLE_LIMIT = SampleLimit(rows=500, text_bytes=1 << 20)

# ISO 639-1 codes of closely related languages. An unlisted language forms its own family.
LANGUAGE_FAMILIES = {
    "germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "indo-aryan": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "turkic": ("az", "kk", "ky", "tr", "uz"),
    "finnic": ("et", "fi"),
    "malayic": ("id", "ms"),
}

# Augment each training text with a few short excerpts, since short texts are the hardest to classify.
EXCERPT_WORDS = (2, 3, 4, 6, 9, 14)
L2_PENALTY = 0.3
# A text exactly on an SVM's margin gets a confidence of 0.98.
CONFIDENCE_SLOPE = 4.0

_LETTERS_ONLY = bytes(
    code if code >= 0x80 or chr(code).isalpha() else SPACE for code in range(256)
)


def _has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


def _extract_features(texts: list[bytes]) -> FeatureMatrix:
    words = TokenizedTexts.of(
        [
            text.decode(errors="replace").lower().encode().translate(_LETTERS_ONLY)
            for text in texts
        ]
    )
    padded_texts = [
        b" " + text for text in words.runs(words.bounds[:-1], words.bounds[1:])
    ]
    return FeatureMatrix.count(character_ngrams(padded_texts, (2, 3, 4)), len(texts))


def _fit_svm(features: FeatureMatrix, is_positive: np.ndarray) -> LinearModel:
    return LinearModel.fit(features, is_positive, squared_hinge_loss, L2_PENALTY)


@dataclass(frozen=True)
class LanguageFamily:
    """Related languages, with a one-vs-rest SVM for the family and a one-vs-one SVM for each language pair."""

    languages: tuple[str, ...]
    against_rest: LinearModel
    pairs: dict[tuple[int, int], LinearModel]

    @classmethod
    def fit(
        cls, languages: tuple[str, ...], features: FeatureMatrix, labels: np.ndarray
    ) -> LanguageFamily:
        pair_models = {}
        for first, second in combinations(range(len(languages)), 2):
            pair_mask = (labels == languages[first]) | (labels == languages[second])
            pair_models[first, second] = _fit_svm(
                features.take(pair_mask), labels[pair_mask] == languages[first]
            )
        return cls(
            languages, _fit_svm(features, np.isin(labels, languages)), pair_models
        )

    def vote(self, features: FeatureMatrix) -> tuple[np.ndarray, np.ndarray]:
        """Return the language with the most votes and its minimum pairwise confidence, which also breaks ties."""
        shape = len(features.sizes), len(self.languages)
        votes = np.zeros(shape)
        min_confidence = np.ones(shape)
        for (first, second), model in self.pairs.items():
            first_confidence = sigmoid(CONFIDENCE_SLOPE * model.margins(features))
            for language, confidence in (first, first_confidence), (
                second,
                1 - first_confidence,
            ):
                votes[:, language] += confidence > 0.5
                min_confidence[:, language] = np.minimum(
                    min_confidence[:, language], confidence
                )
        winner = (votes + min_confidence / 2).argmax(axis=1)
        return (
            np.array(self.languages, object)[winner],
            min_confidence[np.arange(len(winner)), winner],
        )


@dataclass(frozen=True)
class LanguageIdentifier:
    families: tuple[LanguageFamily, ...]

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        families: Mapping[str, Sequence[str]] = LANGUAGE_FAMILIES,
        limit: SampleLimit = SAMPLE_LIMIT,
    ) -> LanguageIdentifier:
        """Train on the ``text`` and ``lang`` columns, sampling up to ``limit`` per language.

        Rows with no language label or no letters are excluded, and duplicate rows count once.
        """
        sample = sample_labelled(documents, "lang", limit)
        examples, labels = [], []
        for text, language in zip(
            sample.texts.cast(pa.large_binary()).to_pylist(), sample.labels
        ):
            for example in _augment_with_excerpts(text or b""):
                if _has_letter(example.decode(errors="replace")):
                    examples.append(example)
                    labels.append(language)
        features = FeatureMatrix.of_all(
            pa.array(examples, pa.large_binary()), _extract_features
        )

        seen_languages = set(labels)
        groups = [
            tuple(sorted(seen_languages.intersection(members)))
            for members in families.values()
        ]
        groups += [
            (language,) for language in sorted(seen_languages.difference(*groups))
        ]
        return cls(
            tuple(
                LanguageFamily.fit(group, features, np.array(labels))
                for group in groups
                if group
            )
        )

    def identify(self, documents: DataFrame) -> DataFrame:
        """Add ``lang_pred`` and ``score`` (the product of both stages' confidences), using only each row's full text.

        A text that is null or has no letters gets ``und`` with score 0, as does every text if the training set was
        empty. Exact ties resolve to the first family and to the language that sorts first.
        """
        return with_struct_fields(documents, self._findings())

    def keep_identified(
        self,
        documents: DataFrame,
        min_score: float = 0.5,
        languages: Sequence[str] | None = None,
    ) -> DataFrame:
        """Filter to rows whose predicted language scores at least ``min_score`` and is in ``languages``, if given.

        A null ``lang`` is filled with the predicted language; all other values are unchanged.
        """
        # Mark the UDF nondeterministic so that Spark filters on its result instead of evaluating it twice.
        predictions = documents.select(
            F.struct("*").alias("row"), self._findings(once=True).alias("found")
        )
        language = F.col("found.lang_pred")
        is_allowed = (
            language != UNDETERMINED_LANGUAGE
            if languages is None
            else language.isin(list(languages))
        )
        filtered = predictions.filter(is_allowed & (F.col("found.score") >= min_score))
        filled_lang = (
            F.coalesce("row.lang", language)
            if "lang" in documents.columns
            else language
        )
        return filtered.select(
            F.col("row").withField("lang", filled_lang).alias("row")
        ).select("row.*")

    def _findings(self, once: bool = False) -> Column:
        predict = make_text_udf(self.predict, "lang_pred string, score double")
        return (predict.asNondeterministic() if once else predict)("text")

    def predict(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        languages = np.full(len(texts), UNDETERMINED_LANGUAGE, object)
        scores = np.zeros(len(texts))
        if not self.families:
            return languages, scores
        features = _extract_features(texts)
        margins = np.column_stack(
            [family.against_rest.margins(features) for family in self.families]
        )
        family_confidence = 1 / np.exp(
            CONFIDENCE_SLOPE / 2 * (margins - margins.max(axis=1, keepdims=True))
        ).sum(axis=1)
        has_letters = np.array(
            [_has_letter(text.decode(errors="replace")) for text in texts]
        )
        for family_index, family in enumerate(self.families):
            family_mask = has_letters & (margins.argmax(axis=1) == family_index)
            languages[family_mask], scores[family_mask] = family.vote(
                features.take(family_mask)
            )
        return languages, scores * family_confidence


def _augment_with_excerpts(text: bytes) -> list[bytes]:
    words = text.split()
    starts = np.linspace(0, len(words), len(EXCERPT_WORDS), endpoint=False, dtype=int)
    return [
        text,
        *(
            b" ".join(words[start : start + size])
            for start, size in zip(starts, EXCERPT_WORDS)
            if size < len(words)
        ),
    ]
