"""Atomic publishing of tables, so that external readers never see a partial release."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from epitally.functions.columns import quote_identifier
from epitally.sources import folders
from epitally.sources.outputs import OutputFolder
from epitally.sources.snapshots import Snapshots

PUBLISHED_DIR = "publish"
RELEASES_DIR = "releases"


class Publication:
    """Stages releases in immutable, numbered directories, then switches each access method over atomically.

    * This class reads the highest-numbered directory with a commit marker, as any tool can on any file system.
    * Where symlinks are supported, ``publish`` links to that directory and exposes no other release.
    * ``views`` maps Spark catalog names to Parquet tables within a release. Each view adds a ``release`` column, so
      readers can check that two views point to the same release.

    If a writer fails between these steps, some readers stay on the previous release until ``announce`` is called.
    """

    def __init__(
        self,
        out: OutputFolder,
        releases: str = RELEASES_DIR,
        views: Mapping[str, str] | None = None,
    ) -> None:
        self._out = out
        self._releases = Snapshots(out.spark, out.path(releases))
        self._views = views or {}

    def current(self) -> OutputFolder | None:
        """Return the latest committed release, or None if there is none."""
        return self._releases.current()

    def require_current(self) -> OutputFolder:
        """Return the latest committed release, or raise ``FileNotFoundError`` if there is none."""
        return self._releases.require_current()

    @contextmanager
    def next_version(self) -> Iterator[OutputFolder]:
        """Yield an empty directory for the next release, and publish it only if the block succeeds."""
        folders.require_symlink_or_absent(
            self._out.spark, self._out.path(PUBLISHED_DIR)
        )
        with self._releases.next_version() as release:
            yield release
        self.announce()

    def announce(self) -> None:
        """Point the symlink and the views at the latest committed release. This is idempotent."""
        spark = self._out.spark
        release = self.require_current()
        relative_path = release.root.removeprefix(f"{self._out.root}/")
        version = relative_path.rpartition("/")[2]
        folders.update_symlink(spark, self._out.path(PUBLISHED_DIR), relative_path)
        for view, table in self._views.items():
            quoted_path = quote_identifier(
                folders.qualify_path(spark, release.path(table))
            )
            # Use ALTER for an existing view, since replacing it would drop it first.
            command = "ALTER" if spark.catalog.tableExists(view) else "CREATE"
            quoted_view = ".".join(map(quote_identifier, view.split(".")))
            spark.sql(
                f"{command} VIEW {quoted_view} AS SELECT *, '{version}' AS release FROM parquet.{quoted_path}"
            )
