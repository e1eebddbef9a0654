"""Versioned Parquet tables with atomic commits.

Overwriting a directory deletes the old rows before the new ones exist. Instead, every write goes to a new
directory, ``<root>/<table>/<version>``, and a small commit file then records which directories are
current. A job that fails before committing leaves the tables unchanged. Nothing is ever deleted.

Updates are merge-on-read: only the changed rows are written, as a new *layer*, and newer layers take
precedence at read time. A layer is compacted only once the newer layers together exceed its size, which
keeps both the layer count and write amplification low.
"""

import json
import uuid
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from lotwatch.cluster import new_work_dir
from lotwatch.operators.frames import union_all
from lotwatch.sources.filesystem import Location

COMMITS = "_commits"


@dataclass
class _Commit:
    """Contents of a commit file. ``layers`` maps each table to its (directory, size in bytes) pairs, oldest first."""

    version: int = 0
    last_batch: int = -1
    settings: str | None = None
    schemas: dict[str, dict] = field(default_factory=dict)
    keys: dict[str, list[str]] = field(default_factory=dict)
    layers: dict[str, list[tuple[str, int]]] = field(default_factory=dict)


class Store:
    """A snapshot of the tables under ``root`` at the latest commit, plus this instance's subsequent writes.

    Supports one writer at a time; a commit fails if another job has committed in the meantime.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._spark = spark
        self._root = Location(spark, root)
        commits = self._commit_files()
        self._state = (
            _Commit(**json.loads((self._root / commits[-1]).read_text()))
            if commits
            else _Commit()
        )

    def __contains__(self, table: str) -> bool:
        return table in self._state.layers

    @property
    def tables(self) -> list[str]:
        """The table names, sorted."""
        return sorted(self._state.layers)

    @property
    def last_batch(self) -> int:
        """The ID of the last committed micro-batch, or -1 if there is none."""
        return self._state.last_batch

    def require_settings(self, settings: object) -> None:
        """Record ``settings``, raising if the store was built with different ones, such as another grid."""
        if self._state.settings not in (None, repr(settings)):
            raise ValueError(
                f"{self._root} was built with {self._state.settings}, not with {settings}."
            )
        self._state.settings = repr(settings)

    def read(self, table: str) -> DataFrame:
        """Read the current snapshot of a table."""
        if table not in self:
            raise ValueError(
                f"{self._root} has no table {table!r}, only {self.tables}."
            )
        return self._current(table, self._state.layers[table])

    def replace(
        self, table: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        """Replace the entire contents of a table with ``df``."""
        self._state.layers[table] = [self._write(table, df, partition_by)]
        self._state.schemas[table] = df.schema.jsonValue()

    def append(self, table: str, df: DataFrame) -> DataFrame:
        """Append ``df`` to a table and return the written rows."""
        return self.upsert(table, df, key=())

    def upsert(self, table: str, df: DataFrame, key: Sequence[str]) -> DataFrame:
        """Upsert ``df``, replacing all stored rows with the same non-null ``key``, and return the written rows."""
        new_layer = self._write(table, _sort_by_key(df, key))
        self._state.schemas[table], self._state.keys[table] = (
            df.schema.jsonValue(),
            list(key),
        )
        layers = self._state.layers.setdefault(table, [])
        layers.append(new_layer)
        for start, (_, size) in enumerate(layers[:-1]):
            if size < sum(newer_size for _, newer_size in layers[start + 1 :]):
                compacted_df = self._current(table, layers[start:]).hint("rebalance")
                layers[start:] = [self._write(table, _sort_by_key(compacted_df, key))]
                break
        return self._current(table, [new_layer])

    def stage(self, table: str, df: DataFrame) -> DataFrame:
        """Materialize an update's input in a staging directory and read it back, without adding it to the table."""
        staging_dir, _ = self._write(table, df)
        return self._spark.read.schema(df.schema).parquet(
            f"{self._root}/{table}/{staging_dir}"
        )

    def commit(self, batch: int | None = None) -> None:
        """Atomically commit all pending writes, along with the ID of the micro-batch that produced them."""
        self._state.version += 1
        if batch is not None:
            self._state.last_batch = batch
        (self._root / f"{COMMITS}/{self._state.version:010d}.json").create_text(
            json.dumps(asdict(self._state))
        )

    def superseded(self) -> list[str]:
        """List the directories and commit files that are no longer in use, for a retention policy to remove.

        Directories of the next version are excluded, since a running job may be about to commit them.
        """
        unused = self._commit_files()[:-1]
        for table, layers in self._state.layers.items():
            active_dirs = {layer_dir for layer_dir, _ in layers}
            for name in (self._root / table).names():
                version = name.partition("-")[0]
                if (
                    version.isdigit()
                    and int(version) <= self._state.version
                    and name not in active_dirs
                ):
                    unused.append(f"{table}/{name}")
        return [f"{self._root}/{path}" for path in unused]

    def _commit_files(self) -> list[str]:
        return [
            f"{COMMITS}/{name}"
            for name in (self._root / COMMITS).names()
            if name.endswith(".json")
        ]

    def _write(
        self, table: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> tuple[str, int]:
        layer_dir = f"{self._state.version + 1:010d}-{uuid.uuid4().hex[:8]}"
        df.write.partitionBy(*partition_by).parquet(f"{self._root}/{table}/{layer_dir}")
        return layer_dir, (self._root / f"{table}/{layer_dir}").size()

    def _current(self, table: str, layers: Sequence[tuple[str, int]]) -> DataFrame:
        reader = self._spark.read.schema(
            StructType.fromJson(self._state.schemas[table])
        )
        base, *deltas = (f"{self._root}/{table}/{layer_dir}" for layer_dir, _ in layers)
        if not deltas or not (key := self._state.keys.get(table)):
            return reader.parquet(base, *deltas)
        # Apply the window to the delta layers only. While they are small, the base layer is not shuffled.
        delta_df = union_all(
            reader.parquet(path).withColumn("_layer", lit(i))
            for i, path in enumerate(deltas)
        )
        ranked_df = delta_df.withColumn(
            "_newest", F.max("_layer").over(Window.partitionBy(*key))
        )
        latest_df = ranked_df.filter("_layer = _newest").drop("_layer", "_newest")
        return latest_df.unionByName(
            reader.parquet(base).join(delta_df, key, "left_anti")
        )


def open_store(spark: SparkSession, root: str | None) -> Store:
    """Open the store at ``root``, or create one in the shared work directory if no root is given."""
    return Store(spark, root or new_work_dir(spark, "store"))


def _sort_by_key(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Sort each partition by ``key`` so that selective lookups can skip most Parquet pages."""
    return df.sortWithinPartitions(*key) if key else df
