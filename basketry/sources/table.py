"""Parquet tables with atomic commits and a write cost proportional to the size of the change.

Plain Parquet has no MERGE, and overwriting a folder exposes partial results to readers. So every write
goes to new folders, called parts, and a commit log entry then lists the active parts.
Readers see either the old or the new snapshot, and output from a failed job is never visible.

Updates are merge-on-read: a replaced row stays in its part, and a deletion vector tells readers to skip it.
A part is rewritten only once half of its rows are deleted, or during periodic compaction of small parts.
"""

import logging
import uuid
from collections.abc import Iterable, Mapping, Sequence
from datetime import date
from itertools import accumulate, groupby
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from basketry.functions.text import to_sql_literals
from basketry.functions.times import literal, truncate_to_month
from basketry.operators.joins import (
    sparse_lookup_join,
    with_join_hint,
    with_keys_in,
    anti_join_on_keys,
)
from basketry.session import setting_in_bytes
from basketry.sources.files import Journal, remove_folder, size_of, list_subfolders

log = logging.getLogger(__name__)

CommitMetadata = Mapping[str, Any]

# Maps each part with deleted rows to {position delete folder: number of deleted rows}.
DeletionVectors = dict[str, dict[str, int]]

# Number of recent versions that stay readable. Also the compaction interval, in commits.
RETAINED_COMMITS = 16

_SMALL_PART_BYTES = 128 * 1024**2
_CODEC = "zstd"
_MONTH = "stored_month"
_POSITIONS = "stored_part STRING, stored_file BIGINT, stored_row BIGINT"
_POSITION_BYTES = 64


class Table:
    """A versioned, single-writer table. With `dated_by`, each write is partitioned by the month of that column.

    A write may include metadata in `notes`, which is committed atomically with its rows. The table schema
    evolves to match the incoming rows.
    """

    def __init__(self, spark: SparkSession, folder: str, dated_by: str | None = None):
        self.spark = spark
        self.folder = folder
        self.dated_by = dated_by
        self._journal = Journal(spark, f"{folder}/_commits")
        self._own_folders: set[str] = set()
        self._uncommitted: set[str] = set()

    def exists(self) -> bool:
        return self._journal.last() is not None

    def notes(self) -> CommitMetadata:
        """Return the metadata of the latest commit."""
        commit = self._journal.last()
        return commit["notes"] if commit else {}

    def read(self, since: date | None = None) -> DataFrame:
        """Read the current snapshot, optionally from `since` onward. It stays valid while its version is retained."""
        commit = self._last_commit()
        df = self._live(
            _parts(commit, since),
            _get_deletion_vectors(commit),
            StructType.fromJson(commit["schema"]),
        )
        return df.filter(f"{self.dated_by} >= {literal(since)}") if since else df

    def last_added(self) -> DataFrame:
        """Return the rows added by the latest commit."""
        commit = self._last_commit()
        return self._read(commit["added"], StructType.fromJson(commit["schema"]))

    def last_kept(self, since: date | None = None) -> DataFrame:
        """Return the existing rows retained by the latest commit, optionally from the month of `since` onward."""
        commit = self._last_commit()
        return self._live(
            _filter_parts_since(commit["kept"], since),
            _get_deletion_vectors(commit),
            StructType.fromJson(commit["schema"]),
        )

    def version(self) -> dict:
        """Return the current version, to pass to `changes_since` later."""
        return self._last_commit()

    def changes_since(self, version: dict) -> tuple[DataFrame, DataFrame]:
        """Return the rows inserted and the rows deleted since a retained version. Rewritten rows appear in both.

        Unchanged parts are not read.
        """
        commit = self._last_commit()
        schema = StructType.fromJson(commit["schema"])
        new_vectors = _get_deletion_vectors(commit)
        old_vectors = _get_deletion_vectors(version)
        common_parts = set(_parts(commit)) & set(_parts(version))
        inserted_df = self._live(
            [part for part in _parts(commit) if part not in common_parts],
            new_vectors,
            schema,
        )
        deleted_df = self._live(
            [part for part in _parts(version) if part not in common_parts],
            old_vectors,
            schema,
        )
        if changed_parts := sorted(
            part
            for part in common_parts
            if new_vectors.get(part) != old_vectors.get(part)
        ):
            previously_live_df = self._unreplaced(
                self._located(changed_parts, schema), [*old_vectors.values()]
            )
            newly_deleted_df = self._by_position(
                previously_live_df, [*new_vectors.values()], "left_semi"
            )
            deleted_df = deleted_df.union(newly_deleted_df.select(schema.names))
        return inserted_df, deleted_df

    def months(self) -> list[date]:
        """Return the sorted partition months of a date-partitioned table."""
        return sorted(set(map(_month_of_part, _parts(self._journal.last()))))

    def overwrite(self, rows: DataFrame, notes: CommitMetadata | None = None) -> None:
        base_commit = self._journal.last()
        self._commit(base_commit, [], self.write_parts(rows), rows.schema, notes)

    def append(self, rows: DataFrame, notes: CommitMetadata | None = None) -> None:
        base_commit = self._journal.last()
        self._commit(
            base_commit,
            self._parts_in_layout(base_commit, rows.schema),
            self.write_parts(rows),
            rows.schema,
            notes,
        )

    def insert_new(
        self, rows: DataFrame, keys: Sequence[str], since: date | None = None
    ) -> None:
        """Insert the rows whose key is not in the table yet, leaving existing rows unchanged.

        `since` prunes older partitions. The caller must guarantee that no older row can match.
        """
        self.append(
            anti_join_on_keys(rows, self.read(since), keys) if self.exists() else rows
        )

    def merge(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        notes: CommitMetadata | None = None,
        since: date | None = None,
        outdated: DataFrame | None = None,
    ) -> None:
        """Upsert: insert all of `rows` and delete existing rows with the same key, using null-safe equality.

        If `outdated` is given, its keys are deleted instead, so a key can be deleted without a replacement.
        """
        base_commit = self._journal.last()
        schema = rows.schema
        added, kept, deletion_vectors = (
            self.write_parts(rows),
            self._parts_in_layout(base_commit, schema),
            _get_deletion_vectors(base_commit),
        )
        candidate_parts = _filter_parts_since(kept, since)
        if candidate_parts and (added or outdated is not None):
            outdated = (
                self._possible_successors(added, candidate_parts, keys, schema)
                if outdated is None
                else outdated
            )
            live_counts = self._mark_replaced(
                with_keys_in(self._located(candidate_parts, schema), outdated, keys),
                deletion_vectors,
                schema,
            )
            kept = [part for part in kept if live_counts.get(part) != 0]
            kept = self._rewritten(
                kept,
                [part for part in kept if part in live_counts],
                deletion_vectors,
                schema,
            )
        self._commit(base_commit, kept, added, schema, notes, deletion_vectors)

    def replace_since(self, since: date, rows: DataFrame) -> None:
        """Overwrite all rows dated `since` or later with the input rows in that date range."""
        base_commit = self._journal.last()
        schema = rows.schema
        start_month = since.replace(day=1)
        replace_condition = f"{self.dated_by} >= {literal(since)}"
        parts = self._parts_in_layout(base_commit, schema)
        kept = [part for part in parts if _month_of_part(part) < start_month]
        if boundary_parts := [
            part for part in parts if _month_of_part(part) == start_month
        ]:
            kept += self.write_parts(
                self._live(
                    boundary_parts, _get_deletion_vectors(base_commit), schema
                ).filter(f"NOT {replace_condition}")
            )
        self._commit(
            base_commit,
            kept,
            self.write_parts(rows.filter(replace_condition)),
            schema,
            None,
        )

    def write_parts(self, rows: DataFrame) -> list[str]:
        """Write rows to new parts, which are invisible to readers until committed.

        Small writes are rebalanced by month to reduce the file count. Large writes keep their existing
        partitioning to avoid an extra shuffle.
        """
        folder = self._new_folder()
        if not self.dated_by:
            rows.write.parquet(self._location(folder), compression=_CODEC)
            return [folder]
        with_month_df = (
            rows
            if _MONTH in rows.columns
            else self._with_month(rows, gathered=_fits_one_partition(rows))
        )
        with_month_df.write.partitionBy(_MONTH).parquet(
            self._location(folder), compression=_CODEC
        )
        return [
            f"{folder}/{month}"
            for month in list_subfolders(self.spark, self._location(folder))
            if month.startswith(_MONTH)
        ]

    def unused_folders(self) -> list[str]:
        """List the folders that no retained version references. A run cleans up only those it wrote itself."""
        folders = (
            list_subfolders(self.spark, self._location("")) if self.exists() else []
        )
        return [
            self._location(folder)
            for folder in sorted(set(folders) - self._folders_in_use())
        ]

    def _last_commit(self) -> dict:
        commit = self._journal.last()
        if commit is None:
            raise FileNotFoundError(f"No table has been committed at {self.folder}")
        return commit

    def _commit(
        self,
        base_commit: dict | None,
        kept: list[str],
        added: list[str],
        schema: StructType,
        notes: CommitMetadata | None,
        replaced: DeletionVectors | None = None,
    ) -> None:
        replaced = _get_deletion_vectors(base_commit) if replaced is None else replaced
        should_compact = (
            base_commit is not None and base_commit["number"] % RETAINED_COMMITS == 0
        )
        if should_compact:
            kept = self._rewritten(kept, self._small_parts(kept), replaced, schema)
            replaced = self._in_one_folder(
                {part: replaced[part] for part in kept if part in replaced}
            )
        entry = {
            "kept": kept,
            "added": added,
            "replaced": {part: replaced[part] for part in kept if part in replaced},
            "schema": schema.jsonValue(),
            "dropped_columns": (
                sorted(_columns_in_files(base_commit) - set(schema.names))
                if kept
                else []
            ),
            "notes": dict(notes or {}),
        }
        orphan_folders, self._uncommitted = (
            self._uncommitted - _referenced_folders(entry),
            set(),
        )
        self._journal.add(entry, after=base_commit)
        for folder in (
            self._own_folders - self._folders_in_use()
            if should_compact
            else orphan_folders
        ):
            self._own_folders.remove(folder)
            remove_folder(self.spark, self._location(folder))

    def _location(self, part: str) -> str:
        return f"{self.folder}/data/{part}"

    def _with_month(self, rows: DataFrame, gathered: bool) -> DataFrame:
        """Add the month partition column. Rebalancing evens out file sizes by splitting large months and coalescing small ones."""
        with_month_df = rows.withColumn(_MONTH, expr(truncate_to_month(self.dated_by)))
        return with_month_df.hint("rebalance", _MONTH) if gathered else with_month_df

    def _new_folder(self) -> str:
        folder = uuid.uuid4().hex
        self._own_folders.add(folder)
        self._uncommitted.add(folder)
        return folder

    def _folders_in_use(self) -> set[str]:
        return set().union(
            *map(_referenced_folders, self._journal.recent(RETAINED_COMMITS))
        )

    def _read(self, parts: Sequence[str], schema: StructType | str) -> DataFrame:
        if not parts:
            return _conform_to_schema(self.spark.range(0).select(), schema)
        return self.spark.read.schema(schema).parquet(*map(self._location, parts))

    def _located(self, parts: Sequence[str], schema: StructType) -> DataFrame:
        """Read all rows of the parts, including deleted ones, with their part, file and row position."""
        depth = parts[0].count("/") + 1
        file_path_expr = f"substring_index(_metadata.file_path, '/', {-depth - 1})"
        return self._read(parts, schema).selectExpr(
            "*",
            f"substring_index({file_path_expr}, '/', {depth}) AS stored_part",
            f"xxhash64({file_path_expr}) AS stored_file",
            "_metadata.row_index AS stored_row",
        )

    def _unreplaced(
        self, indexed_df: DataFrame, vectors: Sequence[Mapping[str, int]]
    ) -> DataFrame:
        return (
            self._by_position(indexed_df, vectors, "left_anti")
            if vectors
            else indexed_df
        )

    def _by_position(
        self, indexed_df: DataFrame, vectors: Sequence[Mapping[str, int]], how: str
    ) -> DataFrame:
        positions_df = self._read(_position_folders(vectors), _POSITIONS)
        estimated_bytes = (
            sum(count for vector in vectors for count in vector.values())
            * _POSITION_BYTES
        )
        return indexed_df.join(
            with_join_hint(positions_df, estimated_bytes),
            ["stored_file", "stored_row"],
            how,
        )

    def _live(
        self, parts: Sequence[str], replaced: DeletionVectors, schema: StructType
    ) -> DataFrame:
        unmodified_df = self._read(
            [part for part in parts if part not in replaced], schema
        )
        if not (parts_with_deletes := [part for part in parts if part in replaced]):
            return unmodified_df
        return unmodified_df.union(
            self._unreplaced(
                self._located(parts_with_deletes, schema), [*replaced.values()]
            ).select(schema.names)
        )

    def _possible_successors(
        self,
        added: Sequence[str],
        stored: Sequence[str],
        keys: Sequence[str],
        schema: StructType,
    ) -> DataFrame:
        """Return added rows that may match an existing key, prefiltered by key hash if the existing data is much smaller."""
        added_df = self._read(added, schema)
        if 2 * self._size_of(stored) > self._size_of(added):
            return added_df
        key_hash_expr = f"xxhash64({', '.join(keys)}) AS stored_code"
        existing_hashes_df = self._read(stored, schema).selectExpr(key_hash_expr)
        return sparse_lookup_join(
            added_df.selectExpr(*keys, key_hash_expr),
            existing_hashes_df,
            ["stored_code"],
            "left_semi",
        )

    def _size_of(self, parts: Sequence[str]) -> int:
        return sum(size_of(self.spark, self._location(part)) for part in parts)

    def _mark_replaced(
        self, indexed_df: DataFrame, replaced: DeletionVectors, schema: StructType
    ) -> dict[str, int]:
        """Write position deletes for the rows and update `replaced` in place.

        Return the live row count of each affected part in which at least half of the rows are now deleted.
        """
        folder = self._new_folder()
        to_delete_df = self._unreplaced(indexed_df, [*replaced.values()])
        to_delete_df.select("stored_part", "stored_file", "stored_row").write.parquet(
            self._location(folder)
        )
        delete_counts = dict(
            self._read([folder], _POSITIONS).groupBy("stored_part").count().collect()
        )
        if not delete_counts:
            return {}
        replaced |= {
            part: {**replaced.get(part, {}), folder: count}
            for part, count in delete_counts.items()
        }
        row_counts = (
            self._located(list(delete_counts), schema)
            .groupBy("stored_part")
            .count()
            .collect()
        )
        live_counts = {
            part: total - sum(replaced[part].values()) for part, total in row_counts
        }
        return {
            part: live_counts[part]
            for part, total in row_counts
            if 2 * live_counts[part] <= total
        }

    def _rewritten(
        self,
        parts: list[str],
        parts_to_rewrite: list[str],
        replaced: DeletionVectors,
        schema: StructType,
    ) -> list[str]:
        if not parts_to_rewrite:
            return parts
        live_df = self._live(parts_to_rewrite, replaced, schema)
        rebalanced_df = (
            self._with_month(live_df, gathered=True)
            if self.dated_by
            else live_df.hint("rebalance")
        )
        return [
            part for part in parts if part not in parts_to_rewrite
        ] + self.write_parts(rebalanced_df)

    def _small_parts(self, parts: list[str]) -> list[str]:
        """Select parts to compact per month. To limit write amplification, the result must be at least twice each input's size."""
        parts_to_compact = []
        for _, month_parts in groupby(
            sorted(parts, key=_month_of_part), _month_of_part
        ):
            sizes = {
                part: size_of(self.spark, self._location(part)) for part in month_parts
            }
            candidates = sorted(
                (part for part in sizes if sizes[part] < _SMALL_PART_BYTES),
                key=sizes.get,
            )
            while candidates and 2 * sizes[candidates[-1]] > sum(
                map(sizes.get, candidates)
            ):
                candidates.pop()
            parts_to_compact += candidates
        return parts_to_compact

    def _in_one_folder(self, replaced: DeletionVectors) -> DeletionVectors:
        folders = _position_folders(replaced.values())
        if len(folders) < 2:
            return replaced
        target_folder = self._new_folder()
        positions_df = self._read(folders, _POSITIONS)
        positions_df.filter(f"stored_part IN ({to_sql_literals(replaced)})").hint(
            "rebalance"
        ).write.parquet(self._location(target_folder))
        return {
            part: {target_folder: sum(counts.values())}
            for part, counts in replaced.items()
        }

    def _parts_in_layout(self, commit: dict | None, schema: StructType) -> list[str]:
        """Return the existing parts, rewriting them only if a column changes type or a dropped column is re-added."""
        if commit is None:
            return []
        stored_schema = StructType.fromJson(commit["schema"])
        added_columns = set(schema.names) - set(stored_schema.names)
        dropped_columns = set(stored_schema.names) - set(schema.names)
        if added_columns or dropped_columns:
            log.info(
                "%s changes its layout: adding %s, dropping %s",
                self.folder,
                sorted(added_columns),
                sorted(dropped_columns),
            )
        common_columns = set(schema.names) - added_columns
        has_type_change = any(
            stored_schema[name].simpleString() != schema[name].simpleString()
            for name in common_columns
        )
        if has_type_change or added_columns & _columns_in_files(commit):
            return self.write_parts(
                _conform_to_schema(
                    self._live(
                        _parts(commit), _get_deletion_vectors(commit), stored_schema
                    ),
                    schema,
                )
            )
        return _parts(commit)


def _fits_one_partition(rows: DataFrame) -> bool:
    """Return whether the DataFrame's input files would all fit in one shuffle partition."""
    spark = rows.sparkSession
    max_bytes = setting_in_bytes(
        spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    )
    return all(
        total <= max_bytes
        for total in accumulate(
            size_of(spark, unquote(file)) for file in rows.inputFiles()
        )
    )


def _conform_to_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    input_columns = rows.columns
    return rows.selectExpr(
        *(
            f"CAST({f.name if f.name in input_columns else 'NULL'} AS {f.dataType.simpleString()}) AS {f.name}"
            for f in schema
        )
    )


def _columns_in_files(commit: dict) -> set[str]:
    return {
        *StructType.fromJson(commit["schema"]).names,
        *commit.get("dropped_columns", ()),
    }


def _parts(commit: dict | None, since: date | None = None) -> list[str]:
    return (
        _filter_parts_since(commit["kept"] + commit["added"], since) if commit else []
    )


def _get_deletion_vectors(commit: dict | None) -> DeletionVectors:
    return dict(commit.get("replaced", {})) if commit else {}


def _referenced_folders(commit: dict) -> set[str]:
    return {
        path.partition("/")[0]
        for path in _parts(commit)
        + _position_folders(_get_deletion_vectors(commit).values())
    }


def _position_folders(vectors: Iterable[Mapping[str, int]]) -> list[str]:
    return sorted({folder for vector in vectors for folder in vector})


def _filter_parts_since(parts: list[str], since: date | None) -> list[str]:
    return [
        part
        for part in parts
        if since is None or _month_of_part(part) >= since.replace(day=1)
    ]


def _month_of_part(part: str) -> date:
    return date.fromisoformat(part.partition("=")[2]) if "=" in part else date.min
