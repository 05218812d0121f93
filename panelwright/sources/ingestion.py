"""Ingestion results: valid records, quarantined records and failed requests or files."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from panelwright.errors import DataError
from panelwright.schema import RECORD_COLUMNS
from panelwright.storage.workspace import save_table

KEPT = "kept"
QUARANTINED = "quarantined"
FAILED = "failed"


def _disposition() -> Column:
    """Classify a row as kept, quarantined or failed from its nullable ``record_no`` and rejection ``reason``."""
    return (
        F.when(F.col("reason").isNull(), KEPT)
        .when(F.col("record_no").isNull(), FAILED)
        .otherwise(QUARANTINED)
    )


@dataclass(frozen=True)
class Ingestion:
    """Ingestion results exposed as views of one table, so they can share a single parse of the source.

    ``rows`` has one row per record and one per failed request or file. ``delivery`` names the column that
    identifies the response or file, and ``context`` lists additional columns that help locate it.
    """

    rows: DataFrame
    delivery: str
    context: Sequence[str]

    @classmethod
    def of(
        cls,
        validated_df: DataFrame,
        source_id_column: str,
        context_columns: Sequence[str],
    ) -> Ingestion:
        """Build an ``Ingestion`` from rows with a rejection ``reason``, which is null for valid records."""
        columns = [
            source_id_column,
            *context_columns,
            "record_no",
            *RECORD_COLUMNS,
            "reason",
        ]
        return cls(
            validated_df.select(*columns, _disposition().alias("disposition")),
            source_id_column,
            context_columns,
        )

    @property
    def arrival(self) -> list[str]:
        """The columns that sort records in arrival order."""
        return [self.delivery, "record_no"]

    @property
    def kept(self) -> DataFrame:
        """Valid records with their context columns."""
        return self._having(KEPT).drop("reason")

    @property
    def records(self) -> DataFrame:
        """Valid records with the ``arrival`` columns followed by the nine record columns."""
        return self.kept.select(*self.arrival, *RECORD_COLUMNS)

    @property
    def quarantined(self) -> DataFrame:
        """Invalid records, each with its rejection ``reason``."""
        return self._having(QUARANTINED)

    @property
    def failures(self) -> DataFrame:
        """Requests without a usable response, or unreadable files, each with its ``reason``."""
        return self._having(FAILED).drop(*RECORD_COLUMNS)

    @property
    def rejected(self) -> DataFrame:
        """All quarantined records and failures."""
        return self.rows.filter(F.col("disposition") != KEPT)

    def save(self, path: str) -> Ingestion:
        """Write all rows to a new table partitioned by disposition and return an ``Ingestion`` backed by it."""
        return replace(self, rows=save_table(self.rows, path, "disposition"))

    def require_clean(self) -> Ingestion:
        """Raise ``DataError`` if any request or file failed, or any record was quarantined."""
        rejected_row = self.rejected.select(
            *self.arrival, *self.context, "reason"
        ).first()
        if rejected_row:
            raise DataError(
                f"Strict ingestion stopped at {self.describe(rejected_row)}."
            )
        return self

    def describe(self, rejected_row: Row) -> str:
        """Format a rejected row's source and rejection reason for an error message."""
        source = ", ".join(
            f"{name} {rejected_row[name]}" for name in (self.delivery, *self.context)
        )
        position = (
            ""
            if rejected_row.record_no is None
            else f", record {rejected_row.record_no}"
        )
        return f"{source}{position}: {rejected_row.reason}"

    def _having(self, disposition: str) -> DataFrame:
        return self.rows.filter(F.col("disposition") == disposition).drop("disposition")
