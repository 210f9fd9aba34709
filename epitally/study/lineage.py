"""Track each table's inputs and settings, so that a study reruns only stale stages and never mixes runs.

A completed stage writes a manifest into each output table. It records the settings and the signatures of all input and
output files and tables, for that stage and its upstream stages. The manifest is deleted when the table is overwritten
and is copied along with it, so an output directory is self-describing and any process can validate it.
"""

import json
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass, is_dataclass

from pyspark.sql import SparkSession

from epitally.sources import folders
from epitally.sources.tables import files_signature, table_signature

MANIFEST = "_LINEAGE.json"


class StaleTableError(ValueError):
    """Raised when a stage depends on a table that is out of date with the study's inputs and settings."""


@dataclass(frozen=True)
class Stage:
    """A pipeline stage: ``action`` builds the ``writes`` tables from ``reads`` tables, ``files`` and ``settings``."""

    action: Callable[[], object]
    writes: Sequence[str]
    settings: Mapping[str, object]
    reads: Sequence[str] = ()
    files: Sequence[str] = ()


class Lineage:
    """Runs one output directory's stages and detects stale outputs. ``get_path`` returns a table's current path."""

    def __init__(
        self,
        spark: SparkSession,
        stages: Mapping[str, Stage],
        get_path: Callable[[str], str],
    ) -> None:
        self._spark = spark
        self._stages = stages
        self._locate = get_path
        self._makers = {
            table: name for name, stage in stages.items() for table in stage.writes
        }

    def run(self, name: str) -> None:
        """Run a stage and record the lineage of its outputs. Raises ``StaleTableError`` if an input is stale."""
        stage = self._stages[name]
        for table in self._ancestors(stage):
            self._require_sound(table, name)
        upstream = {}
        for input_manifest in filter(None, map(self._manifest, stage.reads)):
            upstream |= input_manifest.pop("earlier") | {
                input_manifest["stage"]: input_manifest
            }
        manifest = {
            "stage": name,
            "settings": _serialise_settings(stage.settings),
            "inputs": self._inputs(stage),
        }
        stage.action()
        manifest |= {
            "outputs": {table: self._signature(table) for table in stage.writes},
            "earlier": upstream,
        }
        for table in stage.writes:
            if self._is_finished(table) and not self._manifest(table):
                folders.write_new(
                    self._spark,
                    f"{self._locate(table)}/{MANIFEST}",
                    json.dumps(manifest, indent=1),
                )

    def faults(self, name: str) -> list[str]:
        """Return the reasons a stage's outputs are stale, or an empty list if they are up to date with its inputs.

        A deleted input does not count as changed, since raw extracts are often removed. If an intermediate table is
        missing, the inputs and settings that produced it are checked instead.
        """
        stage = self._stages[name]
        manifests = list(map(self._manifest, stage.writes))
        if not all(manifests) or any(
            manifest != manifests[0] or manifest["stage"] != name
            for manifest in manifests
        ):
            return ["it has not run to its end"]
        outputs = manifests[0]["outputs"]
        upstream = manifests[0]["earlier"]
        incomplete_stages = (
            self._makers[table]
            for table in self._ancestors(stage)
            if not self._is_finished(table)
        )
        records = [manifests[0], *filter(None, map(upstream.get, incomplete_stages))]
        altered = (
            f"{table} was altered"
            for table in stage.writes
            if self._signature(table) != outputs.get(table)
        )
        return [
            *(change for record in records for change in self._changes_since(record)),
            *altered,
        ]

    def status(self) -> dict[str, list[str]]:
        """Map each stage to the reasons it would be rerun in a full pipeline run."""
        reasons: dict[str, list[str]] = {}
        for name, stage in self._stages.items():
            upstream_reasons = [
                f"{table} is out of date"
                for table in stage.reads
                if reasons[self._makers[table]]
            ]
            reasons[name] = self.faults(name) or upstream_reasons
        return reasons

    def _require_sound(self, table: str, consumer: str) -> None:
        """Raise if a table is stale. A table without a manifest is trusted unless one of its source tables exists."""
        producer = self._makers[table]
        if self._manifest(table):
            reasons = self.faults(producer)
        else:
            sources = (
                filter(self._is_finished, self._stages[producer].reads)
                if self._is_finished(table)
                else ()
            )
            reasons = [
                f"nothing shows that it was made from {source}" for source in sources
            ]
        if reasons:
            raise StaleTableError(
                f"cannot run {consumer}: {table} is stale, as {'; '.join(reasons)}. Run {producer} onwards"
            )

    def _changes_since(self, record: Mapping) -> Iterator[str]:
        stage = self._stages[record["stage"]]
        for key, current_value in _serialise_settings(stage.settings).items():
            if current_value != record["settings"].get(key):
                yield f"the setting {key} has changed"
        for source, current_signature in self._inputs(stage).items():
            if current_signature and current_signature != record["inputs"].get(source):
                yield f"{source} was replaced"

    def _ancestors(self, stage: Stage) -> list[str]:
        """Return all of a stage's upstream tables in dependency order."""
        upstream = (
            name
            for table in stage.reads
            for name in self._ancestors(self._stages[self._makers[table]])
        )
        return list(dict.fromkeys([*upstream, *stage.reads]))

    def _inputs(self, stage: Stage) -> dict[str, str | None]:
        existing_paths = (
            path for path in stage.files if folders.exists(self._spark, path)
        )
        signatures = {
            path: files_signature(self._spark, path) for path in existing_paths
        }
        return signatures | {table: self._signature(table) for table in stage.reads}

    def _is_finished(self, table: str) -> bool:
        return folders.exists(self._spark, f"{self._locate(table)}/_SUCCESS")

    def _manifest(self, table: str) -> dict | None:
        return read_manifest(self._spark, self._locate(table))

    def _signature(self, table: str) -> str | None:
        return table_signature(self._spark, self._locate(table))


def read_manifest(spark: SparkSession, path: str) -> dict | None:
    """Return the lineage manifest of the table at ``path``, or None if it has none."""
    text = folders.read_text(spark, f"{path}/{MANIFEST}")
    return json.loads(text) if text else None


def _serialise_settings(settings: Mapping[str, object]) -> dict[str, str]:
    """Serialise each setting to JSON, preserving rule order and treating lists and tuples as equivalent."""

    def to_serialisable(value: object) -> object:
        return asdict(value) if is_dataclass(value) else str(value)

    return {
        key: json.dumps(value, default=to_serialisable)
        for key, value in settings.items()
    }
