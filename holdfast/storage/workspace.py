"""Versioned output directory for a job."""

import logging
import re
from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, lit, xxhash64, zeroifnull

from holdfast.storage.scratch import make_scratch_path

CHANGES_SUFFIX = "-changes"

_LOG = logging.getLogger(__name__)
_VERSION_PATTERN = re.compile(r"v(\d{8})(-\w+)?")


class Workspace:
    """A directory that stores a job's tables, models and progress, on any file system that Spark supports.

    Each table or model is a directory of numbered versions, and the latest committed version is current. Overwrites
    are therefore atomic: a failed write leaves the previous version current, and concurrent readers are unaffected.
    Nothing is ever deleted; the directory's owner can expire all but the current version.
    """

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.root = root.rstrip("/") if root else make_scratch_path(spark, "run")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def folder(self, name: str) -> "Workspace":
        return Workspace(self.spark, self.path(name))

    def write(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write ``df`` as the current version of the Parquet table ``name`` and return the stored table."""
        path = self.publish(name, df.write.partitionBy(*partition_by).parquet)
        return self.spark.read.schema(df.schema).parquet(path)

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.current(name))

    def publish(
        self, name: str, save: Callable[[str], object], suffix: str = ""
    ) -> str:
        """Write a new version of ``name`` using ``save``, commit it with a ``_SUCCESS`` marker and return its path."""
        existing = self._begun_versions(name)
        version = f"{name}/v{int(existing[-1][1]) + 1 if existing else 1:08d}{suffix}"
        save(self.path(version))
        self._mark(f"{version}/_SUCCESS")
        _LOG.info("published %s", self.path(version))
        return self.path(version)

    def versions(self, name: str) -> Iterator[str]:
        """Yield the paths of the committed versions of ``name``, newest first."""
        for version in reversed(self._begun_versions(name)):
            if self.exists(f"{name}/{version[0]}/_SUCCESS"):
                yield self.path(f"{name}/{version[0]}")

    def current(self, name: str) -> str:
        for path in self.versions(name):
            return path
        raise FileNotFoundError(f"{self.path(name)} has no complete version")

    def live_versions(self, name: str) -> list[str]:
        """Return the paths of the latest full snapshot and any later deltas (``CHANGES_SUFFIX``), newest first."""
        paths = []
        for path in self.versions(name):
            paths.append(path)
            if not path.endswith(CHANGES_SUFFIX):
                break
        return paths

    def outputs(self) -> Iterator[tuple[str, str, str]]:
        """Yield (output name, state, path) for each stored version. Versions that are not 'current' can be expired."""
        for name in self.entries():
            version_paths = [
                self.path(f"{name}/{version[0]}")
                for version in reversed(self._begun_versions(name))
            ]
            states = dict.fromkeys(self.versions(name), "superseded")
            states |= dict.fromkeys(self.live_versions(name), "current")
            yield from (
                (name, states.get(path, "unfinished"), path) for path in version_paths
            )
            if not version_paths:
                yield from (
                    (f"{name}/{child}", state, path)
                    for child, state, path in self.folder(name).outputs()
                )

    def once(self, stage: str, action: Callable[[], object]) -> None:
        """Run ``action`` unless a previous run completed ``stage``. It is marked complete only after it returns."""
        if self.exists(f"_finished/{stage}"):
            _LOG.info("keeping stage %s of an earlier run", stage)
            return
        action()
        self._mark(f"_finished/{stage}")

    def bind_to(self, source_df: DataFrame, *settings: object) -> None:
        """Record a fingerprint of the input files and ``settings``, and reject a restart if they have changed."""
        metadata_columns = [
            f"_metadata.file_{field}" for field in ("path", "size", "modification_time")
        ]
        file_hash = xxhash64(*metadata_columns, lit(repr(settings)))
        file_hashes = source_df.select(file_hash.alias("file")).distinct()
        (fingerprint,) = file_hashes.agg(F.hex(zeroifnull(bit_xor("file")))).first()
        if self.folder("_input").entries() not in ([], [fingerprint]):
            raise ValueError(
                f"{self.root} holds a run on other input or settings; choose a new output folder"
            )
        self._mark(f"_input/{fingerprint}")

    def exists(self, name: str) -> bool:
        file_system, path = self._locate(name)
        return file_system.exists(path)

    def is_folder(self) -> bool:
        file_system, path = self._locate("")
        return (
            file_system.exists(path) and file_system.getFileStatus(path).isDirectory()
        )

    def entries(self) -> list[str]:
        """Return the sorted names of the workspace's top-level files and directories."""
        if not self.is_folder():
            return []
        file_system, path = self._locate("")
        return sorted(
            status.getPath().getName() for status in file_system.listStatus(path)
        )

    def _begun_versions(self, name: str) -> list[re.Match]:
        return [
            version
            for entry in self.folder(name).entries()
            if (version := _VERSION_PATTERN.fullmatch(entry))
        ]

    def _mark(self, name: str) -> None:
        file_system, path = self._locate(name)
        file_system.createNewFile(path)

    def _locate(self, name: str):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path(name))
        return (
            path.getFileSystem(
                self.spark._jsparkSession.sessionState().newHadoopConf()
            ),
            path,
        )


def resolve_current_version(spark: SparkSession, path: str) -> str:
    """Return the current version's path if ``path`` is a workspace table or model, otherwise ``path`` unchanged."""
    root, _, name = path.rstrip("/").rpartition("/")
    return next(Workspace(spark, root or ".").versions(name), path)
