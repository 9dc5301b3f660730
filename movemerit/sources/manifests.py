"""Versioned manifests that track a table's data directories without directory listings.

Each commit adds a numbered manifest containing the full table state. The latest one is found by
exponential search from the last known version, which avoids scanning the table's history.
"""

from __future__ import annotations

import json
import threading
from collections.abc import Callable
from dataclasses import asdict, dataclass, field
from typing import Any

from movemerit.sources.folders import Folder


@dataclass(frozen=True)
class ManifestEntry:
    """A fully written data directory.

    If it is a slice, it contains all rows where ``column`` equals ``value``. If it is partitioned,
    it has one subdirectory per partition in ``parts``. ``level`` is its number of compactions.
    """

    folder: str
    schema: str
    column: str | None = None
    value: str | None = None
    parts: list[int] | None = None
    level: int = 0

    @property
    def number(self) -> int:
        """The directory's sequence number within the table."""
        return int(self.folder.partition("/")[2].partition("-")[0])


@dataclass(frozen=True)
class Manifest:
    """A table's active writes, oldest first, and the metadata (``facts``) its writer recorded."""

    writes: tuple[ManifestEntry, ...] = ()
    hides_adopted: bool = False
    facts: dict[str, Any] = field(default_factory=dict)


class Manifests:
    """Manifest store for all tables under one directory. Thread-safe within a single process."""

    def __init__(self, folder: Folder) -> None:
        self._folder = folder
        self._known: dict[str, tuple[int, Manifest]] = {}
        self._lock = threading.RLock()

    def tables(self) -> set[str]:
        """Return the names of the tables that have a manifest."""
        return {path.partition("/")[0] for path in self._folder.names(_name("*", 1))}

    def newest(self, table: str) -> Manifest:
        """Return the table's latest manifest, regardless of which process wrote it."""
        with self._lock:
            cached_version, manifest = self._known.get(table, (0, Manifest()))
            version, step = cached_version, 1
            while step:
                exists = self._folder.holds(_name(table, version + step))
                version, step = (
                    (version + step, step * 2) if exists else (version, step // 2)
                )
            if version > cached_version:
                fields = json.loads(self._folder.read_text(_name(table, version)))
                entries = tuple(
                    ManifestEntry(**entry) for entry in fields.pop("writes")
                )
                manifest = Manifest(entries, **fields)
            self._known[table] = version, manifest
            return manifest

    def change(self, table: str, update_fn: Callable[[Manifest], Manifest]) -> None:
        """Apply ``update_fn`` to the latest manifest and commit the result as a new version."""
        with self._lock:
            manifest = update_fn(self.newest(table))
            version = self._known[table][0] + 1
            self._folder.write_text(_name(table, version), json.dumps(asdict(manifest)))
            self._known[table] = version, manifest


def _name(table: str, version: int) -> str:
    return f"{table}/_manifests/{version:09d}.json"
