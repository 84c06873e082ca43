"""A crash-safe commit log for table or run state."""

from typing import Any

from tripmill.storage.folder import TableFolder


class CommitLog:
    """An append-only log of versioned entries, each holding a full snapshot of the state.

    The latest readable entry is the current state. An interrupted write therefore loses only its own
    update, and readers never see a partial state. Assumes a single writer at a time.
    """

    def __init__(self, folder: TableFolder, name: str):
        self.folder = folder
        self.name = name
        self._seen = 0

    def latest(self) -> dict[str, Any] | None:
        """Return the current state, or ``None`` if none has been committed."""
        entries = (
            self.folder.read_note(self._note(version))
            for version in range(self._last_number(), 0, -1)
        )
        return next((entry for entry in entries if entry is not None), None)

    def record(self, state: dict[str, Any]) -> None:
        """Commit ``state`` as the latest entry."""
        self.folder.write_note(self._note(self._last_number() + 1), state)

    def _last_number(self) -> int:
        """Return the latest version. The log is listed only once, since streaming adds an entry per micro-batch."""
        version = self._seen or max(
            (int(name.partition(".")[0]) for name in self.folder.names_in(self.name)),
            default=0,
        )
        while self.folder.exists(f"{self._note(version + 1)}.json"):
            version += 1
        self._seen = version
        return version

    def _note(self, version: int) -> str:
        return f"{self.name}/{version:09}"
