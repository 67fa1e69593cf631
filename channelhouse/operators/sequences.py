"""Skew-resistant window functions for groups of any size.

A standard window sends an entire group to one task. Here each group is range-partitioned into
slices of consecutive rows. Slices are processed independently, and only their boundary rows are
brought together in a second window that propagates values between slices.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from channelhouse.operators.skew import MAX_HOT_KEYS, hot_key_hashes

WindowColumns = Mapping[str, Callable[[WindowSpec], Column]]


@dataclass(frozen=True)
class OrderedGroups:
    """Window operations partitioned by ``keys`` and sorted by ``order``.

    ``order`` must have no ties within a group. With ``sliced=False``, standard windows are used,
    which saves shuffles when no group is large.
    """

    keys: Sequence[str]
    order: Sequence[Column | str]
    sliced: bool = True

    def with_neighbors(
        self,
        df: DataFrame,
        behind: WindowColumns,
        ahead: WindowColumns | None = None,
        reach: int = 1,
        where: Column | None = None,
    ) -> DataFrame:
        """Add window columns that read at most ``reach`` preceding or following rows.

        Each column is given as a function of the window spec, such as ``F.lag("price").over``.
        ``where`` filters the result, and drops non-boundary rows before the final shuffle.
        """
        ahead = ahead or {}
        columns = {**behind, **ahead}
        predicate = F.lit(True) if where is None else where
        if not self.sliced:
            window_cols = {name: over(self._window()) for name, over in columns.items()}
            return df.withColumns(window_cols).filter(predicate)

        slice_window = self._window("_slice")
        per_slice = self._slices(df).withColumns(
            {
                **{name: over(slice_window) for name, over in columns.items()},
                "_at_head": F.lag("_slice", reach).over(slice_window).isNull(),
                "_at_tail": F.lead("_slice", reach).over(slice_window).isNull(),
            }
        )
        is_boundary = F.col("_at_head") | F.col("_at_tail")
        corrected = {
            name: F.when(
                F.col(flag_col), over(self._rim_window(is_boundary))
            ).otherwise(F.col(name))
            for flag_col, window_fns in (("_at_head", behind), ("_at_tail", ahead))
            for name, over in window_fns.items()
        }
        result = (
            per_slice.filter(is_boundary | predicate)
            .withColumns(corrected)
            .filter(predicate)
        )
        return result.drop("_slice", "_at_head", "_at_tail")

    def with_running_total(self, df: DataFrame, amount: Column) -> DataFrame:
        """Add the ``running_total`` and ``group_total`` of ``amount``, which must be non-null."""
        df = df.withColumn("_amount", amount.cast("long"))
        if not self.sliced:
            return df.withColumns(_totals(F.col("_amount"), self._window())).drop(
                "_amount"
            )

        slice_window = self._window("_slice")
        per_slice = self._slices(df).withColumns(
            {
                **_totals(F.col("_amount"), slice_window),
                "_leads": F.row_number().over(slice_window) == 1,
            }
        )
        # Compute each slice's offset on its first row, then propagate it to the remaining rows.
        slice_total = F.col("group_total")
        overall = _totals(slice_total, self._rim_window(F.col("_leads")))
        with_offsets = per_slice.withColumns(
            {
                "_offset": overall["running_total"] - slice_total,
                "_total": overall["group_total"],
            }
        )
        return with_offsets.withColumns(
            {
                "running_total": F.col("running_total")
                + F.first("_offset").over(slice_window),
                "group_total": F.first("_total").over(slice_window),
            }
        ).drop("_amount", "_slice", "_leads", "_offset", "_total")

    def _slices(self, df: DataFrame) -> DataFrame:
        """Assign slices by range partitioning, which keeps them balanced regardless of skew."""
        partitioned = df.repartitionByRange(*self.keys, *self.order)
        return partitioned.withColumn("_slice", F.spark_partition_id())

    def _window(self, *extra_keys: Column | str) -> WindowSpec:
        return Window.partitionBy(*self.keys, *extra_keys).orderBy(*self.order)

    def _rim_window(self, is_boundary: Column) -> WindowSpec:
        """Put a group's boundary rows in one window partition; partition other rows by slice."""
        return self._window(F.when(is_boundary, -1).otherwise(F.col("_slice")))


def apply_by_group_size(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    transform: Callable[[DataFrame, OrderedGroups], DataFrame],
) -> DataFrame:
    """Apply ``transform`` with sliced windows to hot groups and standard windows to the rest.

    ``df`` is scanned up to three times, so it should be materialized.
    """
    sliced = OrderedGroups(keys, order_by)
    unsliced = OrderedGroups(keys, order_by, sliced=False)
    hot_hashes = hot_key_hashes(df, keys)
    if not hot_hashes:
        return transform(df, unsliced)
    if len(hot_hashes) == MAX_HOT_KEYS:
        return transform(df, sliced)
    is_hot = F.xxhash64(*keys).isin(hot_hashes)
    return transform(df.filter(is_hot), sliced).unionByName(
        transform(df.filter(~is_hot), unsliced)
    )


def _totals(amount: Column, window: WindowSpec) -> dict[str, Column]:
    cumulative = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    unbounded = window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return {
        "running_total": F.sum(amount).over(cumulative),
        "group_total": F.sum(amount).over(unbounded),
    }


def is_median_row(weight: Column) -> Column:
    """Flag the one or two median rows in the output of ``with_running_total(df, weight)``.

    A row of weight n represents n equal values, so averaging the flagged rows' values gives the
    exact median without collecting a group's values in one place.
    """
    cumulative = F.col("running_total")
    total = F.col("group_total")
    return (
        (weight > 0) & (2 * cumulative >= total) & (2 * (cumulative - weight) <= total)
    )


def exact_medians(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return the exact ``median`` and the count ``n_values`` of a non-null column per group."""
    count = F.col("count")
    value_counts = df.groupBy(*keys, value_col).count()
    ranked = OrderedGroups(keys, [value_col]).with_running_total(value_counts, count)
    median_rows = ranked.filter(is_median_row(count))
    return median_rows.groupBy(*keys).agg(
        F.avg(value_col).alias("median"), F.max("group_total").alias("n_values")
    )
