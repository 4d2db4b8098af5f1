"""Upserts on plain Parquet."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from holdfast.operators.dedupe import latest_per_key
from holdfast.storage.workspace import CHANGES_SUFFIX, Workspace


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table that keeps the latest row per ``key``, ordered by the ``recency`` columns.

    An upsert writes only a delta, so its cost scales with the batch size rather than the table size. Readers merge
    the latest full snapshot with subsequent deltas, which are compacted into a new snapshot every ``compact_after``
    upserts. An interrupted write leaves the table unchanged. Conflicts are resolved by recency rather than arrival
    order, so upserts are idempotent and can be applied in any order. Concurrent writers are not supported.
    """

    workspace: Workspace
    name: str
    schema: StructType | str
    key: Sequence[str]
    recency: Sequence[str]
    compact_after: int = 32

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        paths = self.live_paths()
        df = self.workspace.spark.read.schema(self.schema).parquet(*paths)
        return latest_per_key(df, self.key, self.recency) if len(paths) > 1 else df

    def upsert(self, df: DataFrame) -> None:
        """Upsert ``df``. Each row fully replaces the stored row with the same key, unless that row is more recent."""
        self.workspace.publish(
            self.name,
            latest_per_key(df, self.key, self.recency).write.parquet,
            CHANGES_SUFFIX,
        )
        if len(self.live_paths()) > self.compact_after:
            self.compact()

    def compact(self) -> None:
        """Write the current rows as a full snapshot, which can be read without a shuffle."""
        self.workspace.write(self.name, self.read())

    def live_paths(self) -> list[str]:
        """Return the version directories that readers need. All older ones can be expired."""
        return self.workspace.live_versions(self.name)
