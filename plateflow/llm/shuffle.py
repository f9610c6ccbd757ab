"""Uniform random shuffle into exact-size shards, using one exchange and only built-in functions.

In a uniform shuffle, the row counts sent from each input block to each shard form a matrix with a
multivariate hypergeometric distribution. This communication matrix is sampled first, using only the
block sizes. Each block then permutes its rows and distributes them according to its matrix row, and
each shard permutes the rows it receives (Gustedt 2008).

A block is one Parquet file, and both permutations are derived from the row index within it. Output
positions are therefore independent of tasks, splits and read order, and deterministic on retry.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plateflow.functions.barriers import optimizer_barrier
from plateflow.llm.storage import resolve_output_folder
from plateflow.operators.joins import broadcast_if_small, get_shuffle_partitions
from plateflow.sources.scratch import scratch_scope, stage

_SWAP_PASSES = 64
# The matrix is sampled by recursively halving the block list; repartition after this many levels.
_SPLITS_PER_STAGE = 6


def write_shuffled_shards(
    df: DataFrame,
    out_dir: str | None = None,
    shards: int = 16,
    seed: int = 0,
    whole_files: bool = False,
) -> DataFrame:
    """Shuffle `df` into Parquet partitioned by `shard` and sorted by `slot`, and read it back.

    Shard sizes differ by at most one, and slots are contiguous from 0. Assignment ignores row
    values, so nulls, long texts and duplicate rows get no special handling, and identical texts are
    not co-located. Existing shard or slot columns are replaced. Empty input produces no shards.

    Set `whole_files` if `df` is an unfiltered Parquet scan. This avoids staging a copy and makes
    the shards deterministic for the same files and seed.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    spark = df.sparkSession
    folder = resolve_output_folder(spark, out_dir, "shards")
    with scratch_scope():
        source = df if whole_files else stage(df)
        metadata = source.metadataColumn("_metadata")
        indexed_rows = source.select(
            F.struct("*").alias("row"),
            metadata["file_path"].alias("file"),
            metadata["row_index"].alias("number"),
        )
        sharded = _repartition_by_shard_slot(indexed_rows, shards, seed)
        data_columns = [
            name for name in df.columns if name.lower() not in ("shard", "slot")
        ]
        result = sharded.select(
            *(F.col("row")[name].alias(name) for name in data_columns), "slot", "shard"
        )
        result.write.partitionBy("shard").parquet(folder, mode="append")
    return spark.read.schema(result.schema).parquet(folder)


def permute_index(index: Column, size: Column, key: Column) -> Column:
    """Map `index` through a pseudorandom permutation of [0, `size`) seeded by `key`.

    Uses the swap-or-not shuffle (Hoang, Morris and Rogaway 2012), which requires no sort.
    """

    def swap_or_not(position: Column, step: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(key, step), size) - position, size)
        should_swap = F.xxhash64(key, step, F.greatest(position, partner)) < 0
        return F.when(should_swap, partner).otherwise(position)

    return F.aggregate(
        F.sequence(F.lit(1), F.lit(_SWAP_PASSES)), index.cast("long"), swap_or_not
    )


def sample_hypergeometric(
    successes: Column, failures: Column, draws: Column, key: Column
) -> Column:
    """Sample the number of successes among `draws` items drawn without replacement, seeded by `key`.

    Uses weighted reservoir sampling: each outcome in turn replaces the selection according to its
    fraction of the cumulative probability. Only ratios of consecutive probabilities are needed, so
    counts of any size are safe. Outcomes beyond twelve standard deviations can be ignored, as they
    are rarer than a 64-bit key can represent.
    """
    mean = draws.cast("double") * successes / F.greatest(successes + failures, F.lit(1))
    margin = 12 * F.sqrt(mean) + 24
    low = F.greatest(F.lit(0), draws - failures, F.floor(mean - margin))
    high = F.least(draws, successes, F.ceil(mean + margin))

    def update_sample(acc: Column, count: Column) -> Column:
        ratio = (
            (successes - count + 1)
            / count
            * (draws - count + 1)
            / (failures - draws + count)
        )
        replace_probability = 1 - 1 / (1 + ratio * acc["share"])
        uniform = F.xxhash64(key, count) / 2.0**64 + 0.5
        sample = F.when(uniform < replace_probability, count).otherwise(acc["pick"])
        next_state = F.struct(replace_probability.alias("share"), sample.alias("pick"))
        return F.when(count > low, next_state).otherwise(acc)

    initial_state = F.struct(F.lit(1.0).alias("share"), low.alias("pick"))
    return F.aggregate(F.sequence(low, high), initial_state, update_sample)["pick"]


def build_communication_matrix(
    blocks: DataFrame, shard_sizes: list[int], seed: int
) -> DataFrame:
    """Return the `block` index and two per-shard count arrays for each of `blocks` (file, size).

    `sends` is the block's matrix row, and `earlier` is the sum of all preceding rows. The list that
    is recursively halved has one entry per file, like the file listing Spark uses to plan the scan.
    """
    nodes = blocks.agg(
        F.sort_array(F.collect_list(F.struct("file", "size"))).alias("blocks")
    )
    nodes = nodes.select(
        "blocks",
        F.lit(0).alias("block"),
        F.lit(shard_sizes).cast("array<long>").alias("sends"),
        F.array_repeat(F.lit(0).cast("long"), len(shard_sizes)).alias("earlier"),
    )
    for level in range(max(blocks.count() - 1, 0).bit_length()):
        if level and level % _SPLITS_PER_STAGE == 0:
            nodes = nodes.repartition(get_shuffle_partitions(nodes), "block")
        nodes = _split_block_ranges(
            nodes, F.xxhash64(F.lit(seed), F.lit("matrix"), F.lit(level), "block")
        )
    return nodes.select(F.inline("blocks"), "block", "sends", "earlier")


def _split_block_ranges(nodes: DataFrame, key: Column) -> DataFrame:
    """Halve each block range and sample how its per-shard row counts divide between the halves."""
    block_count = F.size("blocks")
    midpoint = F.shiftright(block_count, 1)
    left = F.slice("blocks", 1, midpoint)
    right = F.slice("blocks", midpoint + 1, block_count)

    def count_rows(blocks: Column | str) -> Column:
        return F.aggregate(
            blocks, F.lit(0).cast("long"), lambda acc, block: acc + block["size"]
        )

    def sample_shard_count(acc: Column, shard_rows: Column) -> Column:
        remaining_rows = acc["rows"] - shard_rows
        sample = sample_hypergeometric(
            shard_rows,
            remaining_rows,
            acc["wanted"],
            F.xxhash64(key, F.size(acc["drawn"])),
        )
        return F.transform(
            F.array(sample),
            lambda count: _sampling_state(
                remaining_rows,
                acc["wanted"] - count,
                F.array_append(acc["drawn"], count),
            ),
        )[0]

    def build_node(*fields: Column) -> Column:
        return F.struct(
            *(value.alias(name) for value, name in zip(fields, nodes.columns))
        )

    initial_state = _sampling_state(
        count_rows("blocks"), count_rows(left), F.array().cast("array<long>")
    )
    sampled = nodes.withColumn(
        "drawn",
        optimizer_barrier(
            F.aggregate("sends", initial_state, sample_shard_count)["drawn"]
        ),
    )
    right_counts = F.zip_with(
        "sends", "drawn", lambda total, left_count: total - left_count
    )
    right_offsets = F.zip_with(
        "earlier", "drawn", lambda offset, left_count: offset + left_count
    )
    children = F.array(
        build_node(left, F.col("block"), F.col("drawn"), F.col("earlier")),
        build_node(right, F.col("block") + midpoint, right_counts, right_offsets),
    )
    return sampled.select(F.inline(children)).filter(block_count > 0)


def _sampling_state(
    remaining_rows: Column, remaining_draws: Column, samples: Column
) -> Column:
    return F.struct(
        remaining_rows.alias("rows"),
        remaining_draws.alias("wanted"),
        samples.alias("drawn"),
    )


def _repartition_by_shard_slot(
    indexed_rows: DataFrame, shards: int, seed: int
) -> DataFrame:
    """Assign each `row` a shard and slot, then evenly range-partition and sort by those columns."""
    blocks = stage(
        indexed_rows.groupBy("file").agg(
            F.count("*").alias("size"), F.max("number").alias("last")
        )
    )
    total_rows, files_with_gaps = blocks.agg(
        F.coalesce(F.sum("size"), F.lit(0)),
        F.count_if(F.col("size") != F.col("last") + 1),
    ).first()
    if files_with_gaps:
        raise ValueError("whole_files is set, but the rows are not whole Parquet files")
    base_size, remainder = divmod(total_rows, shards)
    shard_sizes = [base_size + (shard < remainder) for shard in range(shards)]
    matrix = stage(build_communication_matrix(blocks, shard_sizes, seed))

    block_rows = indexed_rows.join(
        broadcast_if_small(matrix.select("file", "size", "block")), "file"
    )
    block_key = F.xxhash64(F.lit(seed), F.lit("block"), "block")
    local_index = optimizer_barrier(
        permute_index(F.col("number"), F.col("size"), block_key)
    ).alias("local")
    shard_ranges = broadcast_if_small(stage(_compute_shard_ranges(matrix)))
    with_shard = block_rows.select("row", "block", local_index).join(
        shard_ranges, "block"
    )
    with_shard = with_shard.filter(
        (F.col("local") >= F.col("low")) & (F.col("local") < F.col("high"))
    )

    shard = F.col("shard")
    index_in_shard = F.col("earlier") + F.col("local") - F.col("low")
    shard_key = F.xxhash64(F.lit(seed), F.lit("shard"), shard)
    slot = permute_index(
        index_in_shard, base_size + (shard < remainder).cast("long"), shard_key
    )
    with_slot = with_shard.select("row", "shard", optimizer_barrier(slot).alias("slot"))

    num_partitions = get_shuffle_partitions(with_slot)
    global_index = (
        shard.cast("long") * base_size
        + F.least(shard, F.lit(remainder))
        + F.col("slot")
    )
    partition_id = F.floor(global_index * num_partitions / max(total_rows, 1)).cast(
        "int"
    )
    return with_slot.repartitionById(num_partitions, partition_id).sortWithinPartitions(
        "shard", "slot"
    )


def _compute_shard_ranges(matrix: DataFrame) -> DataFrame:
    """Return the index range [`low`, `high`) that each permuted `block` sends to each `shard`."""
    by_shard = F.posexplode(F.arrays_zip("sends", "earlier")).alias("shard", "cell")
    entries = matrix.select("block", by_shard)
    row_count = F.col("cell.sends")
    high = F.sum(row_count).over(Window.partitionBy("block").orderBy("shard"))
    return entries.filter(row_count > 0).select(
        "block",
        "shard",
        "cell.earlier",
        (high - row_count).alias("low"),
        high.alias("high"),
    )
