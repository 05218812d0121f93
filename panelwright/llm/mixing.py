"""Sample a corpus to match target token shares by source, language and topic simultaneously.

Iterative proportional fitting (Deming and Stephan, 1940) scales the contingency table of token counts to each margin
in turn until all margins match. A cell's sampling probability is its fitted token count divided by its available
token count. The corpus is processed with DataFrame operations only: one aggregation counts tokens per observed cell,
and a lookup assigns each document its probability. The corpus is shuffled only if there are too many cells to
broadcast.
"""

from __future__ import annotations

import logging
import math
import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelwright.functions.values import array_literal
from panelwright.llm.frames import (
    broadcast_if_small,
    deterministic_uniform,
    unused_column_name,
    aggregate_by_key,
    stage,
)
from panelwright.llm.raking import rake
from panelwright.storage.workspace import new_scratch_path, scratch_scope

logger = logging.getLogger(__name__)

IDENTITY_COLUMNS = ("doc_id", "text")
# Up to this many cells are inlined as a literal lookup to avoid a join.
MAX_INLINE_CELLS = 100
MAX_VALUES_IN_WARNING = 20

# Substrings that indicate a topic. A text is assigned the first topic with a matching keyword.
TOPIC_KEYWORDS = {
    "legal": ("License", "licensed", "Copyright"),
    "technical": ("://", "```", "={", '="'),
    "contact": ("@",),
}
DEFAULT_TOPIC = "general"


@dataclass(frozen=True)
class Margin:
    """The target distribution of tokens over the values of a column.

    Pass ``shares`` to set explicit targets by value, with the key ``None`` covering null and all unlisted values; they
    are normalised to sum to 1 over the observed values. Otherwise each value in the corpus, including null, gets a
    share proportional to its token count raised to ``exponent``: 1 preserves the distribution and 0 makes it uniform.
    """

    column: Column | str
    shares: Mapping[str | None, float] | None = None
    exponent: float = 1.0

    def __post_init__(self) -> None:
        if not all(0 <= share < math.inf for share in (self.shares or {}).values()):
            raise ValueError("Shares must be finite and not negative.")

    @property
    def value(self) -> Column:
        """The row's category in this margin. If ``shares`` is given, unlisted values map to null."""
        value = (
            F.col(self.column) if isinstance(self.column, str) else self.column
        ).cast("string")
        if self.shares is None:
            return value
        return F.when(
            value.isin(
                [F.lit(name).cast("string") for name in self.shares if name is not None]
            ),
            value,
        )


@dataclass(frozen=True)
class MarginFit:
    """Token counts for each value of a margin: available in the corpus, targeted, and expected in the sample.

    ``totals`` has one row per ``value``. The properties collect its other columns to the driver.
    """

    totals: DataFrame

    @property
    def available(self) -> dict[str | None, int]:
        return dict(self.totals.select("value", "available").collect())

    @property
    def target(self) -> dict[str | None, float]:
        return dict(self.totals.select("value", "target").collect())

    @property
    def expected(self) -> dict[str | None, float]:
        return dict(self.totals.select("value", "expected").collect())


def word_count() -> Column:
    """Count the words in the text as a proxy for its token count."""
    return F.regexp_count("text", F.lit(r"\S+"))


def infer_topic(topic_keywords: Mapping[str, Sequence[str]] = TOPIC_KEYWORDS) -> Column:
    """Infer a topic by keyword matching, for corpora without topic labels."""
    matches = (
        F.when(
            reduce(
                operator.or_,
                (F.col("text").contains(keyword) for keyword in keywords),
                F.lit(False),
            ),
            topic,
        )
        for topic, keywords in topic_keywords.items()
    )
    return F.coalesce(*matches, F.lit(DEFAULT_TOPIC))


@dataclass(frozen=True)
class Mixture:
    """The sampling ``probability`` per observed ``cell``, in a table deleted when the enclosing scratch scope exits."""

    cell: Column
    probabilities: DataFrame
    fits: list[MarginFit]

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        margins: Sequence[Margin],
        token_share: float,
        token_count: Column | None = None,
    ) -> Mixture:
        """Fit probabilities that sample ``token_share`` of the corpus's tokens, distributed according to ``margins``.

        Sampling is without replacement, so a value with too few tokens is kept in full and stays below its target;
        this is reported in ``fits`` and logged as a warning. Null and negative token counts are treated as 0.
        """
        if not margins or not 0 <= token_share <= 1:
            raise ValueError(
                "A mixture needs a margin, and a share of the tokens from 0 to 1."
            )
        token_count = F.greatest(
            (word_count() if token_count is None else token_count).cast("long"),
            F.lit(0),
        )
        columns = [f"margin_{i}" for i in range(len(margins))]
        values = documents.select(
            *(margin.value for margin in margins), token_count
        ).toDF(*columns, "tokens")

        path = new_scratch_path(documents.sparkSession, "mixture")
        with scratch_scope(documents.sparkSession):
            cells = counts = stage(
                values.groupBy(*columns).agg(F.sum("tokens").alias("tokens"))
            )
            for column, margin in zip(columns, margins):
                targets = _compute_token_targets(counts, column, margin, token_share)
                cells = cells.join(
                    targets, F.col(column).eqNullSafe(F.col("value"))
                ).drop("value")
            fitted = stage(rake(cells, columns, token_share), path)

        probabilities = broadcast_if_small(
            fitted.select(F.array(*columns).alias("cell"), "probability")
        )
        fits = [_summarise_margin_fit(fitted, column) for column in columns]
        return cls(F.array(*(margin.value for margin in margins)), probabilities, fits)

    def mark(
        self,
        documents: DataFrame,
        seed: int = 0,
        identity: Sequence[str] = IDENTITY_COLUMNS,
    ) -> DataFrame:
        """Add each row's sampling ``probability`` and a ``selected`` flag.

        Selection uses a hash of the seed and the ``identity`` columns, so it is independent of partitioning and task
        retries, and duplicate rows get the same result. A row with no tokens still gets its cell's probability.
        A row whose cell was not seen during fitting gets probability 0.
        """
        temp_col = unused_column_name(documents)
        with_probability = (
            self._with_probability(documents, temp_col)
            .withColumn("probability", F.col(temp_col))
            .drop(temp_col)
        )
        return with_probability.withColumn(
            "selected",
            deterministic_uniform(F.lit(seed), *identity) < F.col("probability"),
        )

    def sample(
        self,
        documents: DataFrame,
        seed: int = 0,
        identity: Sequence[str] = IDENTITY_COLUMNS,
    ) -> DataFrame:
        """Return the rows that ``mark`` selects, without adding columns."""
        temp_col = unused_column_name(documents)
        return (
            self._with_probability(documents, temp_col)
            .filter(deterministic_uniform(F.lit(seed), *identity) < F.col(temp_col))
            .drop(temp_col)
        )

    def _with_probability(self, documents: DataFrame, output_col: str) -> DataFrame:
        cell_rows = self.probabilities.take(MAX_INLINE_CELLS + 1)
        if len(cell_rows) <= MAX_INLINE_CELLS:
            position = F.array_position(
                array_literal([row.cell for row in cell_rows], "array<array<string>>"),
                self.cell,
            )
            probability = F.get(
                array_literal([row.probability for row in cell_rows], "array<double>"),
                position.cast("int") - 1,
            )
        else:
            lookup = self.probabilities.select(
                F.struct("cell", "probability").alias(output_col)
            )
            documents = documents.join(
                lookup, self.cell == F.col(output_col)["cell"], "left"
            )
            probability = F.col(output_col)["probability"]
        return documents.withColumn(output_col, F.coalesce(probability, F.lit(0.0)))


def _compute_token_targets(
    counts: DataFrame, column: str, margin: Margin, token_share: float
) -> DataFrame:
    """Return the target token count, as ``<column>_target``, for each ``value`` of a margin."""
    totals = aggregate_by_key(counts, column, F.sum("tokens")).toDF(
        "value", "available"
    )
    if margin.shares is None:
        weight = F.pow("available", F.lit(margin.exponent))
    else:
        share_rows = [
            {"name": name, "share": float(share)}
            for name, share in margin.shares.items()
        ]
        share_array = array_literal(
            share_rows, "array<struct<name string, share double>>"
        )
        shares = counts.sparkSession.range(1).select(F.inline(share_array))
        totals = totals.join(
            F.broadcast(shares), F.col("value").eqNullSafe(F.col("name")), "left"
        )
        weight = F.col("share")
    weighted = totals.withColumn("weight", F.when(F.col("available") > 0, weight))
    grand_totals = weighted.agg(
        (F.sum("available") * token_share).alias("budget"),
        F.sum("weight").alias("total"),
    )
    target = F.coalesce(
        F.try_divide(F.col("budget") * F.col("weight"), F.col("total")), F.lit(0.0)
    )
    return weighted.crossJoin(F.broadcast(grand_totals)).select(
        "value", target.alias(f"{column}_target")
    )


def _summarise_margin_fit(fitted: DataFrame, column: str) -> MarginFit:
    totals = fitted.groupBy(F.col(column).alias("value")).agg(
        F.sum("tokens").alias("available"),
        F.max(f"{column}_target").alias("target"),
        F.sum(F.col("probability") * F.col("tokens")).alias("expected"),
    )
    off_target = totals.filter(
        "abs(expected - target) > 0.01 * greatest(expected, target)"
    )
    if examples := [
        row.value
        for row in off_target.orderBy(F.desc("target"), "value").take(
            MAX_VALUES_IN_WARNING
        )
    ]:
        logger.warning(
            "The corpus cannot meet %d of a margin's targets, such as those for %s",
            off_target.count(),
            examples,
        )
    return MarginFit(totals)
