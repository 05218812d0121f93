"""Range-partition large groups into ordered slices of roughly equal size, as in a sample sort.

Every nth row of a sorted sample becomes a boundary, and a binary search over its group's boundaries assigns
each row to a slice. The sample only affects load balancing: any boundaries give the same results.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelwright.functions.values import as_column
from panelwright.storage.workspace import materialise

SLICES_PER_PARTITION = 4
SAMPLES_PER_SLICE = 64
SAMPLE_SEED = 7
MAX_BOUNDARIES = 2**18 - 1


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def with_salt(df: DataFrame) -> DataFrame:
    """Add ``_salt`` from the input partition ID, which spreads exact duplicates and is stable across task retries."""
    n_salts = SLICES_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    return df.withColumn("_salt", F.spark_partition_id() % n_salts)


def with_bucket_index(
    df: DataFrame,
    boundaries_col: str,
    value_col: str,
    output_col: str,
    max_boundaries: int,
) -> DataFrame:
    """Count the entries of the sorted array ``boundaries_col`` that are less than ``value_col``, by binary search."""
    bucket_index = F.col(output_col)
    df = df.withColumn(output_col, F.lit(0))
    for bit in reversed(range(max_boundaries.bit_length())):
        step = 1 << bit
        is_below = F.get(boundaries_col, bucket_index + (step - 1)) < F.col(value_col)
        df = df.withColumn(
            output_col, bucket_index + F.when(is_below, step).otherwise(0)
        )
    return df


@dataclass(frozen=True)
class Slicer:
    """Split roughly ``total_rows`` rows, grouped by ``keys``, into ranges of ``order`` of about ``slice_rows`` each."""

    keys: Sequence[str]
    order: Sequence[Column | str]
    slice_rows: int
    total_rows: int

    def numbered(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add a zero-based slice index within each group. Tied rows share a slice, so use this for distinct rows."""
        return self._placed(df).select(
            *df.columns, F.col("_cuts_below").alias(output_col)
        )

    def pieces(self, salted_df: DataFrame) -> DataFrame:
        """Add ``_slice`` to the output of ``with_salt``, so that each (group, slice, salt) partition stays small.

        Even slices lie between boundaries and have their salt reset to 0. Odd slices hold rows equal to a
        boundary, which need no relative order and keep their salt, so even identical values are distributed.
        ``_order`` is the sort key, and ``_is_cut`` is false for groups too small to be split.
        """
        is_on_boundary = F.get("_cuts", "_cuts_below").eqNullSafe(F.col("_order"))
        slice_cols = {
            "_is_cut": F.col("_cuts").isNotNull(),
            "_slice": 2 * F.col("_cuts_below") + is_on_boundary.cast("int"),
            "_salt": F.when(is_on_boundary, F.col("_salt")).otherwise(0),
        }
        return (
            self._placed(salted_df).withColumns(slice_cols).drop("_cuts", "_cuts_below")
        )

    def _placed(self, df: DataFrame) -> DataFrame:
        """Add each row's sort key, its group's boundaries (null for a small group) and its bucket index."""
        sort_key = F.struct(
            *(
                as_column(column).alias(f"part_{index}")
                for index, column in enumerate(self.order)
            )
        )
        df = df.withColumn("_order", sort_key)
        stride = min(SAMPLES_PER_SLICE, self.slice_rows)
        position = F.row_number().over(Window.partitionBy(*self.keys).orderBy("_order"))
        # The limit is well above the expected number of boundaries. It caps the broadcast size for any input
        # and can only affect load balance. Materialise the boundaries so that a retry cannot resample them.
        max_boundaries = min(MAX_BOUNDARIES, 4 * self.total_rows // self.slice_rows + 1)
        boundaries = materialise(
            df.select(*self.keys, "_order")
            .sample(stride / self.slice_rows, SAMPLE_SEED)
            .withColumn("_position", position)
            .filter(F.col("_position") % stride == 0)
            .limit(max_boundaries)
            .groupBy(*self.keys)
            .agg(F.sort_array(F.collect_list("_order")).alias("_cuts"))
        )
        with_boundaries = df.join(F.broadcast(boundaries), list(self.keys), "left")
        return with_bucket_index(
            with_boundaries, "_cuts", "_order", "_cuts_below", max_boundaries
        )
