"""Atomic commits across multiple output folders.

Spark commits one folder at a time, and overwriting a folder exposes partial results to readers.
Jobs therefore write to new folders and then commit a small manifest that lists the current ones::

    <root>/data/<random name>/...      immutable data files
    <root>/versions/0000000007.json    manifest; the highest version number is live

A run that fails before writing the manifest has no effect on readers. Nothing is deleted here:
:meth:`VersionedFolder.unused_folders` lists the folders that a retention job may remove.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import SparkSession

from marketlens.sources import files


class VersionError(Exception):
    """Raised when the requested version does not exist or a concurrent run committed first."""


@dataclass(frozen=True)
class Version:
    """A manifest of named folders under the root, with job-defined metadata in ``info``.

    Version 0 is the empty state before the first commit. ``parent`` is the rollback target.
    """

    number: int = 0
    parent: int = 0
    folders: Mapping[str, str] = field(default_factory=dict)
    info: Mapping[str, object] = field(default_factory=dict)


class VersionedFolder:
    """Version history under one root. Supports a single writer and any number of readers."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root

    def live(self) -> Version:
        """Return the latest committed version, or the empty version if there is none."""
        version_numbers = self._numbers()
        return self._load(version_numbers[-1]) if version_numbers else Version()

    def parent_of(self, version: Version) -> Version:
        """Return the version that a rollback from ``version`` would restore."""
        if not version.parent:
            raise VersionError(f"{self.root} has no earlier version")
        return self._load(version.parent)

    def new_folder(self) -> str:
        """Generate a unique path for a new data folder, relative to the root."""
        return f"data/{uuid.uuid4().hex}"

    def path(self, folder: str) -> str:
        """Return the full path of a folder under the root."""
        return f"{self.root}/{folder}"

    def commit(
        self,
        base_version: Version,
        folders: Mapping[str, str],
        info: Mapping[str, object],
    ) -> Version:
        """Commit ``folders`` as the successor of ``base_version``, which must still be live."""
        return self._save(
            Version(
                base_version.number + 1, base_version.number, dict(folders), dict(info)
            )
        )

    def roll_back(self) -> Version:
        """Restore the live version's parent as a new version. No data is read or moved."""
        live_version = self.live()
        return self._save(
            replace(self.parent_of(live_version), number=live_version.number + 1)
        )

    def unused_folders(self, keep: int = 2) -> list[str]:
        """Return data paths not referenced by the live version or its ``keep - 1`` ancestors.

        Call only while no job is writing here, as uncommitted folders would be reported as unused.
        """
        versions = [self.live()]
        while len(versions) < keep and versions[-1].parent:
            versions.append(self.parent_of(versions[-1]))
        referenced_names = {
            folder.split("/")[1]
            for version in versions
            for folder in version.folders.values()
        }
        folder_names = files.list_names(self.spark, self.path("data"))
        return [
            self.path(f"data/{name}")
            for name in folder_names
            if name not in referenced_names
        ]

    def _numbers(self) -> list[int]:
        file_names = files.list_names(self.spark, self.path("versions"))
        return [int(name.removesuffix(".json")) for name in file_names]

    def _file(self, version_number: int) -> str:
        return self.path(f"versions/{version_number:010d}.json")

    def _load(self, version_number: int) -> Version:
        return Version(
            **json.loads(files.read_text(self.spark, self._file(version_number)))
        )

    def _save(self, version: Version) -> Version:
        try:
            files.create_text_file(
                self.spark, self._file(version.number), json.dumps(asdict(version))
            )
        except FileExistsError as error:
            raise VersionError(
                f"another run has committed to {self.root} meanwhile"
            ) from error
        return version
