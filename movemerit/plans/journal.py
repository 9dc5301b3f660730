"""Record each stage's duration and results for use by the run's final stage."""

from __future__ import annotations

import json
from collections.abc import Mapping
from typing import Any
from urllib.parse import quote

from movemerit.sources.folders import Folder
from movemerit.sources.store import Store


class StageJournal:
    """A journal stored as one small file per stage execution, so separate processes can append."""

    def __init__(self, store: Store, run_id: str) -> None:
        path = store.folder.child(f"_journal/run_{quote(run_id, safe='')}")
        self._folder = Folder(store.spark, path)

    def add(self, stage: str, seconds: float, details: Mapping[str, Any]) -> None:
        """Append an entry for a stage that has ended."""
        entry = {"stage": stage, "seconds": seconds, "details": details}
        sequence_number = len(self._folder.names("*.json")) + 1
        self._folder.write_text(f"{sequence_number:06d}.json", json.dumps(entry))

    def seconds(self) -> float:
        """Return the total duration of all stages so far, including reruns."""
        return sum(entry["seconds"] for entry in self._entries())

    def details(self) -> dict[str, Mapping[str, Any]]:
        """Return the details reported by each stage's latest successful execution."""
        return {
            entry["stage"]: entry["details"]
            for entry in self._entries()
            if entry["details"]
        }

    def _entries(self) -> list[dict]:
        return [
            json.loads(self._folder.read_text(name))
            for name in self._folder.names("*.json")
        ]
