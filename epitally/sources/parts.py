"""A partitioned Parquet table in which each load overwrites some partitions and leaves the others untouched.

A load writes its partitions to a new directory, then appends a commit log entry mapping each partition to its load.
Nothing is modified in place, so readers and restarted runs always see the complete table as of the latest commit.
"""

import json
import re
import uuid
from collections.abc import Callable, Collection, Mapping
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from epitally.sources import folders

LOAD_COLUMN = "_load"
PARTITION_COLUMN = "_part"

_LOG_ENTRY_PATTERN = re.compile(r"[0-9]{10}\.json")


@dataclass(frozen=True)
class Commit:
    """A table version: its schema (``columns``), partition-to-load mapping and writer metadata (``notes``)."""

    number: int
    columns: Mapping
    loads: Mapping[str, str]
    notes: Mapping = field(default_factory=dict)

    @property
    def schema(self) -> StructType:
        """The table schema as a Spark ``StructType``."""
        return StructType.fromJson(self.columns)


class PartitionedTable:
    """A table with optimistic concurrency: if two loads start from the same commit, the second to finish fails.

    A writer deletes superseded partitions that it wrote itself once they are two commits old. Those of other writers
    are left in place; ``outdated_folders`` lists them.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.data = f"{root}/data"
        self._log = f"{root}/_log"
        self._written: dict[tuple[str, str], folders.WorkFolder] = {}

    def latest(self) -> Commit | None:
        """Return the latest commit, or None if nothing has been committed."""
        entries = list(
            filter(
                _LOG_ENTRY_PATTERN.fullmatch,
                folders.list_child_names(self.spark, self._log),
            )
        )
        return (
            Commit(
                **json.loads(
                    folders.read_text(self.spark, f"{self._log}/{entries[-1]}")
                )
            )
            if entries
            else None
        )

    def require_latest(self) -> Commit:
        """Return the latest commit, or raise ``FileNotFoundError`` if there is none."""
        if not (commit := self.latest()):
            raise FileNotFoundError(f"nothing has been committed at {self._log} yet")
        return commit

    def read(
        self, commit: Commit, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read all or selected partitions as of a commit. No other directory is listed or opened."""
        selected = (
            commit.loads
            if partitions is None
            else filter(commit.loads.__contains__, partitions)
        )
        paths = (
            f"{self.data}/{LOAD_COLUMN}={commit.loads[part]}/{PARTITION_COLUMN}={part}"
            for part in selected
        )
        return self.spark.read.schema(commit.schema).parquet(*paths)

    def load(
        self,
        base: Commit | None,
        schema: StructType,
        write: Callable[[str], object],
        dropped: Collection[str] = (),
        metadata: Mapping | None = None,
    ) -> Commit:
        """Commit a new version on top of ``base``. ``write`` fills an empty directory with the new data.

        The data must be partitioned by ``PARTITION_COLUMN``. Written partitions overwrite those of the same name, and
        partitions in ``dropped`` are removed from the table unless they are rewritten.
        """
        name = f"l{uuid.uuid4().hex[:15]}"
        folder = folders.WorkFolder(self.spark, self.data, f"{LOAD_COLUMN}={name}")
        try:
            write(folder.path)
        except Exception:
            folder.remove()
            raise
        written, dropped = self._parts_in(folder.path), set(dropped)
        base = base or Commit(0, {}, {})
        loads = {
            part: load for part, load in base.loads.items() if part not in dropped
        } | dict.fromkeys(written, name)
        commit = Commit(
            base.number + 1,
            schema.toNullable().jsonValue(),
            loads,
            metadata or base.notes,
        )
        folders.write_new(
            self.spark,
            f"{self._log}/{commit.number:010d}.json",
            json.dumps(asdict(commit)),
        )

        for part, load in [
            key for key in self._written if base.loads.get(key[0]) != key[1]
        ]:
            self._written.pop((part, load)).remove(f"{PARTITION_COLUMN}={part}")
        self._written |= {(part, name): folder for part in written}
        return commit

    def outdated_folders(self) -> list[str]:
        """List partition directories that the latest commit does not reference.

        They are safe to delete as long as no load is running and no reader is using an older commit.
        """
        loads = self.require_latest().loads
        return [
            f"{self.data}/{load_dir}/{PARTITION_COLUMN}={part}"
            for load_dir in folders.list_child_names(self.spark, self.data)
            for part in self._parts_in(f"{self.data}/{load_dir}")
            if load_dir != f"{LOAD_COLUMN}={loads.get(part)}"
        ]

    def _parts_in(self, folder: str) -> list[str]:
        names = folders.list_child_names(self.spark, folder)
        return [
            name.removeprefix(f"{PARTITION_COLUMN}=")
            for name in names
            if name.startswith(f"{PARTITION_COLUMN}=")
        ]


def compaction_tiers(num_loads: int) -> list[int]:
    """Return the tiers holding ``num_loads`` appended loads, each identified by its last load: 13 gives 13, 12 and 8.

    Tiers merge like carries in a binary counter, so reads touch few tables and each load is rewritten only a few times.
    """
    return [
        num_loads >> bit << bit
        for bit in range(num_loads.bit_length())
        if num_loads >> bit & 1
    ]
