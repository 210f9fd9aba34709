"""File system operations that Spark's readers and writers do not provide."""

import atexit
import os
import shutil
import tempfile
import threading
import uuid
from collections.abc import Iterable
from pathlib import Path

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_SCRATCH_LOCK = threading.Lock()
_scratch_folders: dict[tuple[str, str], "WorkFolder"] = {}


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether the path or glob pattern matches any file or folder."""
    file_system, hadoop_path = _locate(spark, path)
    return bool(file_system.globStatus(hadoop_path))


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a single file."""
    file_system, hadoop_path = _locate(spark, path)
    return file_system.isFile(hadoop_path)


def is_within_folder(spark: SparkSession, path: str, folder: str) -> bool:
    """Return whether the path is the folder or a descendant of it, comparing fully qualified paths."""
    return f"{qualify_path(spark, path)}/".startswith(f"{qualify_path(spark, folder)}/")


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the path with its scheme and authority, so that it resolves identically in any session."""
    file_system, hadoop_path = _locate(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def get_file_metadata(spark: SparkSession, path: str) -> tuple[str, int, int]:
    """Return a file's full path, size and modification time."""
    file_system, hadoop_path = _locate(spark, path)
    status = file_system.getFileStatus(hadoop_path)
    return status.getPath().toString(), status.getLen(), status.getModificationTime()


def to_full_uri(spark: SparkSession, path: str) -> str:
    """Return the path as a fully qualified URI for use by libraries outside Spark."""
    file_system, hadoop_path = _locate(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names of a small folder, or an empty list if it does not exist."""
    file_system, hadoop_path = _locate(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def find_first_data_file(spark: SparkSession, path: str) -> str | None:
    """Return the name of the first data file at or under the path. Like Spark, skip names starting with _ or ."""
    file_system, hadoop_path = _locate(spark, path)

    def search(statuses: Iterable[JavaObject]) -> str | None:
        for status in statuses:
            name = status.getPath().getName()
            if name.startswith(("_", ".")):
                continue
            if file_name := (
                name
                if status.isFile()
                else search(file_system.listStatus(status.getPath()))
            ):
                return file_name
        return None

    return search(file_system.globStatus(hadoop_path) or ())


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file; fail if it already exists."""
    file_system, hadoop_path = _locate(spark, path)
    file_system.create(hadoop_path, False).close()


def write_new(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file; fail if it already exists."""
    file_system, hadoop_path = _locate(spark, path)
    _, temp_path = _locate(
        spark, f"{hadoop_path.getParent()}/_draft_{uuid.uuid4().hex}"
    )
    stream = file_system.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if file_system.exists(hadoop_path) or not file_system.rename(
        temp_path, hadoop_path
    ):
        file_system.delete(temp_path, False)
        raise FileExistsError(f"{path} was written by someone else")


def read_text(spark: SparkSession, path: str) -> str | None:
    """Return the contents of a small text file, or None if it does not exist."""
    file_system, hadoop_path = _locate(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def require_symlink_or_absent(spark: SparkSession, path: str) -> None:
    """Raise if a local path exists and is not a symlink, in which case ``update_symlink`` must not replace it."""
    link = _to_local_path(spark, path)
    if link and link.exists() and not link.is_symlink():
        raise FileExistsError(
            f"{path} must be a link to the current release; move what is there out of the way"
        )


def update_symlink(spark: SparkSession, path: str, target: str) -> None:
    """Atomically point a symlink at a target relative to its folder. This only applies to mounted file systems."""
    require_symlink_or_absent(spark, path)
    link = _to_local_path(spark, path)
    if link and not (link.is_symlink() and link.readlink() == Path(target)):
        temp_link = link.with_name(f"_draft_{uuid.uuid4().hex}")
        temp_link.symlink_to(target, target_is_directory=True)
        temp_link.replace(link)


def claim_folder(spark: SparkSession, folder: str, fingerprint: str) -> None:
    """Reserve a state folder for one fingerprint of settings and inputs; raise if it is marked with another."""
    marker = f"_SETTINGS_{fingerprint}"
    existing_markers = [
        name
        for name in list_child_names(spark, folder)
        if name.startswith("_SETTINGS_")
    ]
    if not existing_markers:
        create_marker(spark, f"{folder}/{marker}")
    elif existing_markers != [marker]:
        raise ValueError(
            f"{folder} holds results of other settings or another cohort; use a new folder"
        )


class WorkFolder:
    """A new folder for a run's intermediate results. This is the only kind of folder that the library deletes."""

    def __init__(self, spark: SparkSession, parent: str, name: str) -> None:
        self.path = f"{parent}/{name}"
        self._spark = spark
        self._file_system, self._location = _locate(spark, self.path)
        if self._file_system.exists(self._location):
            raise FileExistsError(f"{self.path} was not made by this run")
        self._file_system.mkdirs(self._location)

    def remove(self, child: str | None = None) -> None:
        """Recursively delete the folder, or only ``child`` if given."""
        self._file_system.delete(
            self._location.suffix(f"/{child}") if child else self._location, True
        )

    def hand_over(self, child: str, path: str) -> None:
        """Move a child to a permanent path, which must be on the same file system and not yet exist."""
        _, target = _locate(self._spark, path)
        self._file_system.mkdirs(target.getParent())
        if self._file_system.exists(target) or not self._file_system.rename(
            self._location.suffix(f"/{child}"), target
        ):
            raise FileExistsError(f"cannot move {self.path}/{child} to {path}")


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in this session's scratch folder, under the cluster's shared checkpoint folder."""
    return f"{scratch_folder(spark).path}/{uuid.uuid4().hex}"


def scratch_folder(spark: SparkSession) -> WorkFolder:
    """Return this session's folder for intermediate tables. Remove it once no result derived from them is needed."""
    with _SCRATCH_LOCK:
        checkpoint_dir = _get_checkpoint_dir(spark)
        cache_key = (spark.sparkContext.applicationId, checkpoint_dir)
        if cache_key not in _scratch_folders:
            _scratch_folders[cache_key] = WorkFolder(
                spark, checkpoint_dir, f"epitally-{uuid.uuid4().hex}"
            )
        return _scratch_folders[cache_key]


def _get_checkpoint_dir(spark: SparkSession) -> str:
    context = spark.sparkContext
    if (
        configured_dir := spark.conf.get(CHECKPOINT_SETTING, None)
        or context.getCheckpointDir()
    ):
        return configured_dir
    if context.master != "local" and not context.master.startswith("local["):
        raise ValueError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="epitally-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    context.setCheckpointDir(temp_dir)
    return context.getCheckpointDir()


def _to_local_path(spark: SparkSession, path: str) -> Path | None:
    full_path = qualify_path(spark, path)
    return (
        Path(full_path.removeprefix("file:"))
        if full_path.startswith("file:") and os.name == "posix"
        else None
    )


def _locate(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
