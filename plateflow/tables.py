"""Immutable snapshots of named tables, and the change sets applied to them.

Operators take `Tables` and return a `Change`. They never write tables themselves: the caller either
previews the result with `tables.after(change)` or commits the change to a warehouse.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plateflow.schema import STORED_TABLES

REMOVED = "removed"


@dataclass(frozen=True)
class Merge:
    """Rows to upsert into a table, at most one per key.

    A row whose optional `removed` column is true deletes the matching key instead.
    """

    rows: DataFrame
    keys: list[str]

    def flagged_rows(self, columns: list[str]) -> DataFrame:
        """Select `columns` plus the `removed` flag, which defaults to false if absent."""
        is_removed = F.col(REMOVED) if REMOVED in self.rows.columns else F.lit(False)
        return self.rows.select(*columns, is_removed.alias(REMOVED))

    def into(self, table: DataFrame) -> DataFrame:
        source_df = self.flagged_rows(table.columns)
        unchanged_df = table.join(source_df.select(*self.keys), self.keys, "left_anti")
        return unchanged_df.unionByName(source_df.filter(~F.col(REMOVED)).drop(REMOVED))


@dataclass(frozen=True)
class Change:
    """A set of writes applied atomically across tables.

    Writes to a table are applied in order: replace, append, merge. `last_keys` records each
    table's key high-water mark, so that keys up to it are never reissued or rescanned. `refreshed`
    maps each derived dataset that the change refreshes to its source tables. A replaced table may
    retain extra columns listed in `notes`, and may have a partition column in `partitioned_by`.
    It is then repartitioned by that column before writing, unless it is listed in `arranged`.
    """

    replaced: Mapping[str, DataFrame] = field(default_factory=dict)
    appended: Mapping[str, DataFrame] = field(default_factory=dict)
    merged: Mapping[str, Merge] = field(default_factory=dict)
    last_keys: Mapping[str, int] = field(default_factory=dict)
    refreshed: Mapping[str, list[str]] = field(default_factory=dict)
    notes: Mapping[str, list[str]] = field(default_factory=dict)
    partitioned_by: Mapping[str, str] = field(default_factory=dict)
    follow_ups: tuple[Callable[[Tables], Change], ...] = ()
    arranged: tuple[str, ...] = ()

    @property
    def touched(self) -> set[str]:
        """Names of the tables this change modifies directly, excluding follow-up steps."""
        return {*self.replaced, *self.appended, *self.merged}

    def then(self, step: Callable[[Tables], Change]) -> Change:
        """Add a follow-up step that reads the updated tables and is committed with them.

        A warehouse passes the step the materialized tables, so they are computed only once.
        """
        return replace(self, follow_ups=(*self.follow_ups, step))

    def without(self, *names: str) -> Change:
        """Return a copy of this change without its writes to the given tables."""
        replaced, appended, merged = (
            {name: write for name, write in writes.items() if name not in names}
            for writes in (self.replaced, self.appended, self.merged)
        )
        return replace(self, replaced=replaced, appended=appended, merged=merged)

    def __or__(self, other: Change) -> Change:
        """Combine two changes that modify disjoint sets of tables."""
        if conflicts := self.touched & other.touched:
            raise ValueError(f"both changes edit {sorted(conflicts)}")
        return Change(
            {**self.replaced, **other.replaced},
            {**self.appended, **other.appended},
            {**self.merged, **other.merged},
            {**self.last_keys, **other.last_keys},
            {**self.refreshed, **other.refreshed},
            {**self.notes, **other.notes},
            {**self.partitioned_by, **other.partitioned_by},
            self.follow_ups + other.follow_ups,
            self.arranged + other.arranged,
        )


@dataclass(frozen=True)
class Tables:
    """A collection of named tables, each loaded lazily on access."""

    readers: Mapping[str, Callable[[], DataFrame]]
    last_keys: Mapping[str, int] = field(default_factory=dict)
    fresh: Mapping[str, list[str]] = field(default_factory=dict)

    @classmethod
    def of(cls, **dataframes: DataFrame) -> Tables:
        """Wrap DataFrames from any source, such as a catalog or JDBC."""
        return cls({name: partial(dataframes.get, name) for name in dataframes})

    def __contains__(self, name: str) -> bool:
        return name in self.readers

    def __getitem__(self, name: str) -> DataFrame:
        df = self.with_notes(name)
        schema_columns = (
            STORED_TABLES[name].columns if name in STORED_TABLES else df.columns
        )
        extra_columns = [
            column for column in df.columns if column not in schema_columns
        ]
        return df.drop(*extra_columns) if extra_columns else df

    def with_notes(self, name: str) -> DataFrame:
        """Return a table including the extra `notes` columns saved when it was last replaced."""
        return self.readers[name]()

    def last_key(self, name: str) -> int:
        """Return the highest key a stored table has ever held, or 0 if there is none.

        Only rows above the recorded high-water mark are read; Parquet statistics prune the rest.
        """
        key = F.col(STORED_TABLES[name].key)
        high_water_mark = self.last_keys.get(name)
        newer_df = (
            self[name]
            if high_water_mark is None
            else self[name].filter(key > high_water_mark)
        )
        max_key = newer_df.agg(F.max(key)).first()[0]
        return (high_water_mark or 0) if max_key is None else max_key

    def after(self, change: Change) -> Tables:
        """Return a new snapshot with `change` and its follow-up steps applied."""
        modified = change.touched
        readers = {name: partial(self._changed, name, change) for name in modified}
        still_fresh = {
            name: sources
            for name, sources in self.fresh.items()
            if modified.isdisjoint(sources)
        }
        tables = Tables(
            {**self.readers, **readers},
            {**self.last_keys, **change.last_keys},
            {**still_fresh, **change.refreshed},
        )
        for step in change.follow_ups:
            tables = tables.after(step(tables))
        return tables

    def _changed(self, name: str, change: Change) -> DataFrame:
        appended_df = change.appended.get(name)
        merge = change.merged.get(name)
        if name in change.replaced:
            df = change.replaced[name]
        elif name in self:
            df = self[name]
        else:
            df = (
                merge.rows.drop(REMOVED) if appended_df is None else appended_df
            ).limit(0)
        if name in STORED_TABLES:
            df = df.select(*STORED_TABLES[name].columns, *change.notes.get(name, ()))
        if appended_df is not None:
            df = df.unionByName(appended_df.select(*df.columns))
        return df if merge is None else merge.into(df)
