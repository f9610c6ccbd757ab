"""Atomic commits across multiple Parquet tables.

A commit writes new data directories, then a small manifest listing every table's directories:

    <root>/_commits/00000002.json
    <root>/customers/v1-<id>/      base snapshot
    <root>/customers/v2-<id>/      increment: rows appended or merged since the snapshot

Nothing is overwritten. A job that fails mid-commit leaves orphaned directories, and the previous
version stays current. A warehouse supports only one writer at a time.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Callable
from dataclasses import asdict, dataclass, field, replace
from functools import partial
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from plateflow.schema import DECLARED_TABLES, STORED_TABLES
from plateflow.sources import files
from plateflow.sources.scratch import scratch_scope, get_shared_dir, run_concurrently
from plateflow.tables import REMOVED, Change, Merge, Tables

# A table's append or merge increments are compacted into one once there are MAX_INCREMENTS of them.
# If all increments by then total FOLDING_SHARE of the base snapshot's size, the table is rewritten.
MAX_INCREMENTS = 32
FOLDING_SHARE = 0.25

_MERGE_NUMBER = "_merge_number"
_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": "2000"}

View = Callable[[Tables], DataFrame]

# Registry of published views: session -> view name -> (warehouse root, view query).
_published: WeakKeyDictionary[SparkSession, dict[str, tuple[str, View]]] = (
    WeakKeyDictionary()
)


@dataclass(frozen=True)
class _TableLayout:
    """A table's base snapshot and increment directories, relative to the table directory."""

    schema: dict
    whole: str
    appended: list[str] = field(default_factory=list)
    merged: list[str] = field(default_factory=list)
    keys: list[str] = field(default_factory=list)
    merge_count: int = 0

    def struct(self) -> StructType:
        return StructType.fromJson(self.schema)


class Warehouse:
    """Versioned tables stored under `root`. Tables not yet written there are read from `source`.

    With `start_over`, the next version builds on `source` alone and ignores earlier commits in
    `root`. When `sorts_files` is set, new files are sorted by key and use small Parquet pages, so
    that selective key lookups can skip most of the data.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        source: str | None = None,
        start_over: bool = False,
    ):
        self.spark = spark
        self.sorts_files = False
        self.root = files.qualify_path(spark, root)
        self.version = self._latest_version()
        source = self.root if source is None else files.qualify_path(spark, source)
        manifest = {"source": source, "first_version": self.version + 1, "tables": {}}
        if self.version and not (start_over and source != self.root):
            manifest = json.loads(
                files.read_text(spark, self._manifest_path(self.version))
            )
        self._origin = {key: manifest[key] for key in ("source", "first_version")}
        has_source = manifest["source"] != self.root
        self._source = Warehouse(spark, manifest["source"]) if has_source else None
        self._layouts = {
            name: _TableLayout(**layout) for name, layout in manifest["tables"].items()
        }
        self._own_folders: list[files.ManagedDirectory] = []
        if self._source:
            source_tables = self._source.tables
        else:
            source_tables = Tables(
                {name: partial(self._read_input, name) for name in DECLARED_TABLES}
            )
        metadata = {
            key: manifest[key] for key in ("last_keys", "fresh") if key in manifest
        }
        self.tables = self._reading(replace(source_tables, **metadata), self._layouts)

    def input_path(self, name: str) -> str:
        """Return the input path of a declared table or feed: a Parquet file or directory."""
        return (
            self._source.input_path(name)
            if self._source
            else f"{self.root}/{name}.parquet"
        )

    def checkpoint_path(self, stream_name: str) -> str:
        """Return a stream's checkpoint location in this warehouse. `start_over` resets it."""
        return f"{self.root}/_streams/{self._origin['first_version']}/{stream_name}"

    def publish_view(self, name: str, view: View) -> DataFrame:
        """Register `view` as the temp view `name`, refreshed whenever this process commits here."""
        _published.setdefault(self.spark, {})[name] = self.root, view
        df = view(self.tables)
        df.createOrReplaceTempView(name)
        return df

    def update(self, build_change: Callable[[Tables], Change]) -> Tables:
        """Build a change from the current tables, commit it, and clean up its staged data."""
        with scratch_scope():
            return self.commit(build_change(self.tables))

    def commit(self, change: Change) -> Tables:
        """Commit `change` as the next version and return the tables backed by its files.

        A table's first write is a full snapshot. Later appends and merges are written
        incrementally.
        """
        layouts = dict(self._layouts)
        tables = self._write(self.tables, layouts, change)
        if layouts == self._layouts:
            return self.tables
        manifest = self._origin | {
            "tables": {name: asdict(layout) for name, layout in layouts.items()},
            "last_keys": tables.last_keys,
            "fresh": tables.fresh,
        }
        content = json.dumps(manifest).encode()
        files.create(self.spark, self._manifest_path(self.version + 1), content)
        self._retire_own_folders(
            still_read=[*self._layouts.values(), *layouts.values()]
        )
        self.version, self._layouts, self.tables = self.version + 1, layouts, tables
        self._refresh_views()
        return tables

    def _refresh_views(self) -> None:
        for session, views in list(_published.items()):
            for name, (root, view) in list(views.items()):
                if root == self.root:
                    warehouse = (
                        self if session is self.spark else Warehouse(session, root)
                    )
                    view(warehouse.tables).createOrReplaceTempView(name)

    def _manifest_path(self, version: int) -> str:
        return f"{self.root}/_commits/{version:08d}.json"

    def _latest_version(self) -> int:
        latest_manifest = files.find_last_filename(
            self.spark, f"{self.root}/_commits/*.json"
        )
        return int(latest_manifest.removesuffix(".json")) if latest_manifest else 0

    def _reading(self, tables: Tables, layouts: dict[str, _TableLayout]) -> Tables:
        """Return `tables` with each table in `layouts` read from this warehouse."""
        readers = {
            name: partial(self._read, name, layout) for name, layout in layouts.items()
        }
        return replace(tables, readers={**tables.readers, **readers})

    def _read_input(self, name: str) -> DataFrame:
        return self.spark.read.schema(DECLARED_TABLES[name].struct).parquet(
            self.input_path(name)
        )

    def _read_folders(
        self, name: str, schema: StructType, dir_names: list[str]
    ) -> DataFrame:
        paths = [f"{self.root}/{name}/{dir_name}" for dir_name in dir_names]
        return self.spark.read.schema(schema).parquet(*paths)

    def _read(self, name: str, layout: _TableLayout) -> DataFrame:
        df = self._read_folders(name, layout.struct(), [layout.whole, *layout.appended])
        if not layout.merged:
            return df
        schema = layout.struct().add(REMOVED, "boolean").add(_MERGE_NUMBER, "integer")
        updates = _get_latest_records(
            self._read_folders(name, schema, layout.merged), layout.keys
        )
        return Merge(updates, layout.keys).into(df)

    def _write(
        self, tables: Tables, layouts: dict[str, _TableLayout], change: Change
    ) -> Tables:
        """Write a change and its follow-ups to new directories, updating `layouts` in place."""
        updated_tables = tables.after(replace(change, follow_ups=()))
        writes: list[Callable[[], None]] = []
        for name in sorted(change.touched):
            layout = layouts.get(name)
            if name in change.replaced or not layout or self._outgrown(name, layout):
                df = updated_tables.with_notes(name)
                partition_col = change.partitioned_by.get(name)
                if partition_col and name not in change.arranged:
                    # Unlike a repartition, a rebalance splits skewed partitions.
                    df = df.hint("rebalance", partition_col)
                dir_name = self._plan(writes, name, df, partition_col)
                layouts[name] = _TableLayout(df.schema.jsonValue(), dir_name)
            else:
                layouts[name] = self._plan_increments(writes, name, layout, change)
        run_concurrently(self.spark, writes)
        written_tables = self._reading(updated_tables, layouts)
        for follow_up in change.follow_ups:
            written_tables = self._write(
                written_tables, layouts, follow_up(written_tables)
            )
        return written_tables

    def _outgrown(self, name: str, layout: _TableLayout) -> bool:
        def total_bytes(*dir_names: str) -> int:
            return sum(
                files.size(self.spark, f"{self.root}/{name}/{d}") for d in dir_names
            )

        if max(len(layout.appended), len(layout.merged)) < MAX_INCREMENTS:
            return False
        return total_bytes(
            *layout.appended, *layout.merged
        ) >= FOLDING_SHARE * total_bytes(layout.whole)

    def _plan(
        self, writes: list, name: str, df: DataFrame, partition_col: str | None = None
    ) -> str:
        """Queue a write of `df` to a new data directory and return the directory name."""
        directory = files.ManagedDirectory(
            self.spark, f"{self.root}/{name}", f"v{self.version + 1}"
        )
        self._own_folders.append(directory)
        if partition_col:
            writer = df.write.partitionBy(partition_col).option("compression", "zstd")
        elif self.sorts_files:
            sorted_df = df.sortWithinPartitions(_file_sort_key(name, df))
            writer = sorted_df.write.options(**_SMALL_PAGE_OPTIONS)
        else:
            writer = df.write
        writes.append(partial(writer.parquet, directory.path))
        return directory.name

    def _plan_increments(
        self, writes: list, name: str, layout: _TableLayout, change: Change
    ) -> _TableLayout:
        def add_increment(
            dir_names: list[str], df: DataFrame, keys: list[str]
        ) -> list[str]:
            if len(dir_names) < MAX_INCREMENTS:
                return [*dir_names, self._plan(writes, name, df)]
            combined = self._read_folders(name, df.schema, dir_names).unionByName(df)
            return [
                self._plan(
                    writes,
                    name,
                    _get_latest_records(combined, keys) if keys else combined,
                )
            ]

        columns = (
            STORED_TABLES[name].columns
            if name in STORED_TABLES
            else layout.struct().names
        )
        if name in change.appended:
            df = change.appended[name].select(*columns)
            layout = replace(layout, appended=add_increment(layout.appended, df, []))
        if name in change.merged:
            merge = change.merged[name]
            merge_number = layout.merge_count + 1
            df = merge.flagged_rows(columns).withColumn(
                _MERGE_NUMBER, F.lit(merge_number)
            )
            merge_dirs = add_increment(layout.merged, df, merge.keys)
            layout = replace(
                layout, merged=merge_dirs, keys=merge.keys, merge_count=merge_number
            )
        return layout

    def _retire_own_folders(self, still_read: list[_TableLayout]) -> None:
        """Delete this run's directories that neither the new nor the previous version uses."""
        referenced = {
            name
            for layout in still_read
            for name in (layout.whole, *layout.appended, *layout.merged)
        }
        for directory in self._own_folders:
            if directory.name not in referenced:
                directory.remove()
        self._own_folders = [d for d in self._own_folders if d.name in referenced]


def _get_latest_records(merges: DataFrame, keys: list[str]) -> DataFrame:
    values = F.struct(*(column for column in merges.columns if column not in keys))
    latest_df = merges.groupBy(*keys).agg(F.max_by(values, _MERGE_NUMBER).alias("row"))
    return latest_df.select(*keys, "row.*")


def _file_sort_key(name: str, df: DataFrame) -> Column:
    """Return the first column, Z-ordered with `order_id` for tables also looked up by order."""
    if name not in ("order_lines", "payments"):
        return df[0]

    def spread_bits(key: str) -> str:
        bits = f"(shiftright({key}, 10) & 2147483647)"
        for shift in 16, 8, 4, 2, 1:
            bits = f"(({bits} | shiftleft({bits}, {shift})) & {(2**64 - 1) // (2**shift + 1)})"
        return bits

    return F.expr(f"{spread_bits('order_id')} * 2 + {spread_bits(df.columns[0])}")


def read_tables(spark: SparkSession, data_dir: str) -> Tables:
    """Read tables from a directory of `<name>.parquet` inputs or a warehouse's current version."""
    return Warehouse(spark, data_dir).tables


def open_output(
    spark: SparkSession, data_dir: str, out_dir: str | None, start_over: bool = False
) -> Warehouse:
    """Open a job's output warehouse at `out_dir`, or a new one in the shared directory if None."""
    if out_dir is None:
        out_dir = files.ManagedDirectory(spark, get_shared_dir(spark), "output").path
        logging.getLogger(__name__).info(
            "no output folder given; writing to %s", out_dir
        )
    return Warehouse(spark, out_dir, data_dir, start_over)
