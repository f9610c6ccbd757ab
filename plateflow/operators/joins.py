"""Join helpers that handle skewed join keys."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

# Average number of group members per tile (salt bucket) in `tiled_join`.
TILE_SIZE = 256

# Maximum number of rows that `broadcast_if_small` will broadcast.
MAX_BROADCAST_ROWS = 1_000_000

# Bounds for `hint_hash_join_if_large`: minimum total rows and maximum rows per shuffle partition.
MIN_HASHED_ROWS = 100_000
MAX_HASHED_ROWS = 1_000_000

# Maximum batch size for key filter pushdown, and maximum number of key ranges in that filter.
_NARROWING_ROWS, _NARROWING_RANGES = 2_000, 48

_expects_small_batches = ContextVar("expects_small_batches", default=False)


def lookup_join(
    df: DataFrame, table: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df`, whose join keys may be skewed, to `table`.

    Spark broadcasts `table` if it is small enough. Otherwise adaptive query execution (AQE) splits
    skewed partitions across tasks. AQE skips that optimization when an adjacent aggregate or join
    shares this join's partitioning, as when per-key totals are joined back. Joining on temporary
    copies of the keys prevents that. It also blocks pushdown of key filters to `table` and hides
    bucketing, so use a plain join when there is no such adjacent operator.
    """
    keys = [on] if isinstance(on, str) else list(on)
    key_copies = {f"_on_{key}": F.coalesce(key, key) for key in keys}
    right = table.withColumns(key_copies).drop(*keys)
    return (
        df.withColumns(key_copies).join(right, list(key_copies), how).drop(*key_copies)
    )


def broadcast_if_small(keys: DataFrame) -> DataFrame:
    """Count a narrow, materialized DataFrame and add a broadcast hint if it is small enough.

    This avoids shuffling the much wider other side. Larger inputs fall back to a shuffle join.
    """
    return F.broadcast(keys) if keys.count() <= MAX_BROADCAST_ROWS else keys


def hint_hash_join_if_large(
    table: DataFrame, like: DataFrame | None = None
) -> DataFrame:
    """Hint a shuffle hash join for a materialized table with unique keys, based on its row count.

    Each task then holds only its partition of `table` and streams the larger side without sorting
    it. Small tables are left for Spark to broadcast. Tables whose partitions might not fit in
    memory are left to a sort-merge join, which can spill. For a derived table, pass a materialized
    one with a similar row count as `like`, to be counted instead.
    """
    row_count = (table if like is None else like).count()
    use_hash_join = (
        MIN_HASHED_ROWS < row_count <= MAX_HASHED_ROWS * get_shuffle_partitions(table)
    )
    return table.hint("shuffle_hash") if use_hash_join else table


def semi_join(df: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Return the rows whose `key` exists in `table`. `table` must not be skewed on `key`."""
    return lookup_join(df, table.select(key), key, "left_semi")


def anti_join(df: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Return the rows whose `key` is null or absent from `table`."""
    return lookup_join(df, table.select(key), key, "left_anti")


def filter_by_request_keys(
    table: DataFrame, requests: DataFrame, key: str
) -> DataFrame:
    """Return the rows of a large `table` whose `key` appears in `requests`.

    An outer join from the requests would shuffle the whole table, even for a small batch. Here
    Spark broadcasts the request keys if they are small enough, and the table is at most scanned.
    `requests` is read twice, so stage it if it is expensive to compute.
    """
    return semi_join(
        prefilter_by_request_keys(table, requests, key),
        requests.select(key).distinct(),
        key,
    )


@contextmanager
def small_batches() -> Iterator[None]:
    """Enable `prefilter_by_request_keys`, whose key collection would only slow down a bulk job."""
    token = _expects_small_batches.set(True)
    try:
        yield
    finally:
        _expects_small_batches.reset(token)


def prefilter_by_request_keys(
    table: DataFrame, requests: DataFrame, key: str
) -> DataFrame:
    """Filter `table` to a superset of the requested rows using predicate pushdown.

    When files are sorted by key, Parquet can then skip nearly all of their pages.
    """
    if not _expects_small_batches.get():
        return table
    if not isinstance(requests.schema[key].dataType, IntegralType):
        return table
    key_rows = requests.select(key).dropna().take(_NARROWING_ROWS + 1)
    if len(key_rows) > _NARROWING_ROWS:
        return table
    keys = sorted({value for (value,) in key_rows})
    if not keys:
        return table.limit(0)
    widest_gaps = sorted(range(1, len(keys)), key=lambda i: keys[i - 1] - keys[i])
    boundaries = [0, *sorted(widest_gaps[: _NARROWING_RANGES - 1]), len(keys)]
    ranges = (
        f"{key} BETWEEN {keys[start]} AND {keys[end - 1]}"
        for start, end in pairwise(boundaries)
    )
    return table.filter(" OR ".join(ranges))


def key_range_predicate(requests: DataFrame, key: str) -> Column:
    """Build a predicate that `key` is between the minimum and maximum requested keys, if any.

    Keys assigned together are clustered regardless of batch size, so Parquet can skip the rest of
    the table using min/max statistics.
    """
    min_key, max_key = requests.agg(F.min(key), F.max(key)).first()
    return F.col(key).between(min_key, max_key)


def flag_missing_keys(
    df: DataFrame, table: DataFrame, key: str, flag_column: str
) -> DataFrame:
    """Add `flag_column`, true where `key` is null or absent from `table`, whose keys must be unique."""
    existing_keys = table.select(key, F.lit(True).alias(flag_column))
    return lookup_join(df, existing_keys, key, "left").withColumn(
        flag_column, F.col(flag_column).isNull()
    )


def tiled_join(
    df: DataFrame,
    members: DataFrame,
    group: Sequence[str],
    size: str,
    member_column: str,
) -> DataFrame:
    """Join each row to the members of its group, salting large groups into tiles.

    Both sides must have the group's member count in `size`. AQE only considers input size, which
    the output of a many-to-many join can far exceed, so the salt is explicit: each member is hashed
    to one tile, and each row of `df` is replicated to every tile of its group.
    """
    num_tiles = F.ceil(F.col(size) / TILE_SIZE)
    replicated = df.withColumn("_tile", F.explode(F.sequence(F.lit(0), num_tiles - 1)))
    salted_members = members.withColumn(
        "_tile", F.pmod(F.xxhash64(member_column), num_tiles)
    ).drop(size)
    repartitioned = replicated.repartition(get_shuffle_partitions(df), *group, "_tile")
    return repartitioned.join(salted_members, [*group, "_tile"]).drop("_tile")


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
