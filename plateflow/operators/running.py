"""Skew-resistant row numbers, running aggregates and lag/lead values over ordered groups.

A standard window sorts a whole group in one task, which fails for a hot key, such as a customer or
item with a third of a table's rows, and for global row numbering. This module uses a small sample
to detect large groups and range-partition them into slices. The window runs within each slice, and
the contribution of the group's other slices is joined from a summary with one row per slice.

The sample only determines the slice boundaries, and results are exact for any boundaries. A row's
slice depends only on its values, so task retries are deterministic.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from itertools import groupby

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from plateflow.functions.barriers import optimizer_barrier
from plateflow.functions.money import coalesce_zero
from plateflow.operators.joins import get_shuffle_partitions

# Split a group once it fills about half a shuffle partition, into slices of about a quarter of one.
_SAMPLES_PER_PARTITION = 16
_LARGE_GROUP_MIN_SAMPLES = 8
_SAMPLES_PER_SLICE = 4
_MAX_SAMPLES = 100_000

# Cap the sampling rate so that groups of up to about 40,000 rows are not split.
MIN_ROWS_PER_SAMPLE = 5_000

_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
_SLICE_COLUMN = "_slice"


@dataclass(frozen=True)
class RunningAggregate:
    """Specification of one running aggregate column over an ordered group.

    `fold` aggregates values in order, `summarize` reduces a slice given its sort key, and
    `combine` merges the result within a slice with the aggregate of the preceding slices.
    """

    value: Column
    fold: Callable[[Column], Column]
    summarize: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    includes_row: bool = False
    backwards: bool = False


def total(value: Column) -> RunningAggregate:
    """Sum the non-null values up to and including the current row, or 0 if there are none."""
    return RunningAggregate(
        coalesce_zero(value),
        fold=F.sum,
        summarize=lambda _: F.sum(value),
        combine=lambda slice_sum, offset: slice_sum + coalesce_zero(offset),
        includes_row=True,
    )


def position() -> RunningAggregate:
    """Compute the 1-based row number within each group."""
    return total(F.lit(1))


def running_max(value: Column) -> RunningAggregate:
    """Compute the maximum value up to and including the current row."""
    return RunningAggregate(
        value,
        fold=F.max,
        summarize=lambda _: F.max(value),
        combine=F.greatest,
        includes_row=True,
    )


def previous(value: Column) -> RunningAggregate:
    """Find the nearest non-null value before the current row."""
    return _nearest_non_null(value, F.max_by, backwards=False)


def following(value: Column) -> RunningAggregate:
    """Find the nearest non-null value after the current row."""
    return _nearest_non_null(value, F.min_by, backwards=True)


def _nearest_non_null(
    value: Column, slice_agg: Callable[..., Column], backwards: bool
) -> RunningAggregate:
    return RunningAggregate(
        value,
        fold=lambda values: F.last(values, ignorenulls=True),
        summarize=lambda sort_key: slice_agg(
            value, F.when(value.isNotNull(), sort_key)
        ),
        combine=F.coalesce,
        backwards=backwards,
    )


@dataclass(frozen=True)
class OrderedGroups:
    """A DataFrame whose large groups are split into slices. Successive scans share one shuffle."""

    sliced: DataFrame
    by: list[str]
    order: list[str]
    is_cut: Column | None

    @classmethod
    def of(
        cls, df: DataFrame, by: Sequence[str], order: Sequence[str]
    ) -> OrderedGroups:
        """Group `df` by `by` and sort each group by `order`, ascending with nulls first.

        `order` should have no ties. `df` is read several times, so stage it if it is expensive
        to compute.
        """
        group_hash = F.xxhash64(F.lit(0), *by)
        range_key = F.struct(group_hash.alias("_group"), *order)
        range_keys = df.select(range_key.alias("place"))
        boundaries = _sample_slice_boundaries(range_keys)
        if not boundaries:
            return cls(
                df.withColumn(_SLICE_COLUMN, _single_partition_key()),
                list(by),
                list(order),
                None,
            )
        # The type string makes every field nullable, matching the boundaries parsed from JSON.
        key_type = range_keys.schema["place"].dataType.simpleString()
        boundary_array = F.from_json(
            F.lit(json.dumps(boundaries)), f"array<{key_type}>", _JSON_OPTIONS
        )
        is_split = group_hash.isin(
            sorted({boundary["_group"] for boundary in boundaries})
        )
        sliced = _with_slice_index(
            df,
            F.when(is_split, range_key.cast(key_type)),
            boundary_array,
            len(boundaries),
        )
        return cls(sliced, list(by), list(order), is_split)

    @property
    def rows(self) -> DataFrame:
        return self.sliced.drop(_SLICE_COLUMN)

    def scan(self, **aggregates: RunningAggregate) -> OrderedGroups:
        """Add a column for each named running aggregate."""
        window_columns = {
            name: spec.fold(spec.value).over(
                _build_window_spec(
                    [*self.by, _SLICE_COLUMN],
                    self.order,
                    spec.backwards,
                    spec.includes_row,
                )
            )
            for name, spec in aggregates.items()
        }
        scanned = self.sliced.withColumns(window_columns)
        if self.is_cut is not None:
            combined = {
                name: spec.combine(F.col(name), F.col("_carried")[name])
                for name, spec in aggregates.items()
            }
            # At most two rows per slice boundary, so the sample size bounds this broadcast.
            prefix_aggs = F.broadcast(self._carried(aggregates))
            scanned = (
                scanned.join(
                    prefix_aggs,
                    F.struct(*self.by, _SLICE_COLUMN) == F.col("_into"),
                    "left",
                )
                .withColumns(combined)
                .drop("_into", "_carried")
            )
        return replace(self, sliced=scanned)

    def _carried(self, aggregates: dict[str, RunningAggregate]) -> DataFrame:
        """For each slice of a large group, aggregate the slices that precede it in scan order."""
        sort_key = F.struct(*self.order)
        summaries = (
            self.sliced.filter(self.is_cut)
            .groupBy(*self.by, _SLICE_COLUMN)
            .agg(
                *[
                    spec.summarize(sort_key).alias(name)
                    for name, spec in aggregates.items()
                ]
            )
        )
        summaries = summaries.withColumn("_all", _single_partition_key())
        partition_by = [*self.by, "_all"]
        prefix_aggs = {
            name: spec.fold(F.col(name)).over(
                _build_window_spec(partition_by, [_SLICE_COLUMN], spec.backwards, False)
            )
            for name, spec in aggregates.items()
        }
        return summaries.withColumns(prefix_aggs).select(
            F.struct(*self.by, _SLICE_COLUMN).alias("_into"),
            F.struct(*aggregates).alias("_carried"),
        )


def with_running_aggregates(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add the named running aggregates to `df`; shorthand for a single `OrderedGroups.scan`."""
    return OrderedGroups.of(df, by, order).scan(**aggregates).rows


def _single_partition_key() -> Column:
    """Return a constant key for small inputs, avoiding Spark's unpartitioned window warning."""
    return optimizer_barrier(F.lit(0))


def _build_window_spec(
    partition_by: list[str], order_by: list[str], backwards: bool, includes_row: bool
) -> WindowSpec:
    direction = F.desc if backwards else F.asc
    window = Window.partitionBy(*partition_by).orderBy(*map(direction, order_by))
    return window.rowsBetween(Window.unboundedPreceding, 0 if includes_row else -1)


def _sample_slice_boundaries(range_keys: DataFrame) -> list[dict]:
    """Return ascending slice boundaries for the large groups detected in a bounded sample."""
    row_count = range_keys.count()
    sample_size = get_shuffle_partitions(range_keys) * _SAMPLES_PER_PARTITION
    sample_size = min(sample_size, row_count // MIN_ROWS_PER_SAMPLE, _MAX_SAMPLES)
    if sample_size < _LARGE_GROUP_MIN_SAMPLES:
        return []
    sample = range_keys.sample(sample_size / row_count, seed=0)
    sorted_json = F.to_json(F.sort_array(F.collect_list("place")), _JSON_OPTIONS)
    sampled_keys = json.loads(sample.agg(sorted_json).first()[0], parse_float=str)
    boundaries = []
    for _, group_samples in groupby(sampled_keys, key=lambda place: place["_group"]):
        group_samples = list(group_samples)
        if len(group_samples) >= _LARGE_GROUP_MIN_SAMPLES:
            boundaries += group_samples[_SAMPLES_PER_SLICE::_SAMPLES_PER_SLICE]
    return boundaries


def _with_slice_index(
    df: DataFrame, place: Column, boundaries: Column, count: int
) -> DataFrame:
    """Add the slice index: how many of the `count` ascending `boundaries` are <= the key `place`.

    A null key gets index 0. The binary search uses one projection per step to stay in generated
    code. An optimizer barrier on the result prevents the steps from being collapsed into an
    exponentially large expression.
    """
    indexed = df.withColumns({"_place": place, _SLICE_COLUMN: F.lit(0)})
    slice_index = F.col(_SLICE_COLUMN)
    for stride in reversed([1 << bit for bit in range(count.bit_length())]):
        should_advance = F.get(boundaries, slice_index + (stride - 1)) <= F.col(
            "_place"
        )
        indexed = indexed.withColumn(
            _SLICE_COLUMN, slice_index + F.when(should_advance, stride).otherwise(0)
        )
    return indexed.select(
        *df.columns, optimizer_barrier(slice_index).alias(_SLICE_COLUMN)
    )
