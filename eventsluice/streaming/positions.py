"""Track stream positions so that consumers running together can share a checkpoint.

Each consumer records its current checkpoint and group size next to its table. Only that exact group ever
advances the checkpoint. Any other group starts from a copy, so an excluded consumer can resume from its
original position at any time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence

from eventsluice.sinks.folder import Folder
from eventsluice.sinks.lake import checkpoint_path
from eventsluice.sinks.table import Table, UnsafeWriteError


class StreamPosition:
    """Tracks the checkpoint that the query ``writer`` uses for ``table``. Defaults to a dedicated checkpoint."""

    def __init__(self, table: Table, writer: str):
        self._spark = table.spark
        self.home = checkpoint_path(table, writer)
        self._notes = Folder(table.spark, f"{self.home}.follows")
        self._moves = sum(name.endswith(".json") for name in self._notes.list())
        pointer = (
            json.loads(self._notes.read_text(f"{self._moves}.json"))
            if self._moves
            else {}
        )
        self.checkpoint: str = pointer.get("checkpoint", self.home)
        self.company: int = pointer.get("company", 1)

    @property
    def at_beginning(self) -> bool:
        return not Folder(self._spark, self.checkpoint).exists("offsets")

    def fork(self) -> str:
        """Return the path of a new checkpoint with the same offsets and a new query ID."""
        forked = Folder(self._spark, f"{self.home}.{uuid.uuid4().hex}")
        if not self.at_beginning:
            original = Folder(self._spark, self.checkpoint)
            for name in {"offsets", "commits", "sources"}.intersection(original.list()):
                original.copy(name, forked)
            forked.create_text("metadata", json.dumps({"id": str(uuid.uuid4())}))
        return forked.path

    def follow(self, checkpoint: str, group_size: int) -> None:
        pointer = json.dumps({"checkpoint": checkpoint, "company": group_size})
        if not self._notes.create_text(f"{self._moves + 1}.json", pointer):
            raise UnsafeWriteError(f"another job is starting from {self.home}")


def get_shared_checkpoint(positions: Sequence[StreamPosition]) -> str:
    """Return a checkpoint exclusive to these consumers, which must already share one or all be at the beginning."""
    first = positions[0]
    if all(
        (position.checkpoint, position.company) == (first.checkpoint, len(positions))
        for position in positions
    ):
        return first.checkpoint
    checkpoint = first.fork()
    for position in positions:
        position.follow(checkpoint, len(positions))
    return checkpoint
