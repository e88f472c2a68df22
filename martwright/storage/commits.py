"""Atomic commits for data directories.

Each write goes to its own directory and becomes visible only once an empty marker file with the
same name exists in `_commits`. Readers therefore never see partial output from a failed job, and
data is never overwritten while it is being read. Only one writer per path is supported at a time.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from enum import StrEnum

from pyspark.sql import SparkSession

from martwright.storage import files

_COMMITS_DIR = "_commits"
_GLOB_CHARACTERS = frozenset("*?[]{}")


class CommitKind(StrEnum):
    """The write mode of a commit."""

    REPLACE = "replace"
    APPEND = "append"
    UPSERT = "upsert"


@dataclass(frozen=True)
class Commit:
    """A single write. `batches` is the number of micro-batches applied as of this commit."""

    number: int
    kind: CommitKind
    batches: int
    token: str

    @property
    def name(self) -> str:
        return f"{self.number:010d}-{self.kind}-{self.batches}-{self.token}"

    @classmethod
    def from_name(cls, name: str) -> Commit:
        number, kind, batch_count, token = name.split("-")
        return cls(int(number), CommitKind(kind), int(batch_count), token)


class CommitLog:
    """The log of published commits under a path."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        if _GLOB_CHARACTERS.intersection(path):
            raise ValueError(f"Spark would write to {path} but read it as a pattern")
        self._spark = spark
        self._path = path.rstrip("/")

    def current(self) -> list[Commit]:
        """Return the latest replace commit and all subsequent commits, oldest first."""
        commits = []
        for name in files.list_names_descending(
            self._spark, f"{self._path}/{_COMMITS_DIR}"
        ):
            commits.append(Commit.from_name(name))
            if commits[-1].kind is CommitKind.REPLACE:
                break
        return commits[::-1]

    def begin(self, kind: CommitKind, batch_id: int | None = None) -> Commit:
        """Create the next commit. It is not visible to readers until `publish` is called."""
        commits = self.current()
        number, batch_count = (
            (commits[-1].number, commits[-1].batches) if commits else (0, 0)
        )
        if batch_id is not None:
            batch_count = batch_id + 1
        return Commit(
            number + 1,
            kind if commits else CommitKind.REPLACE,
            batch_count,
            uuid.uuid4().hex,
        )

    def publish(self, commit: Commit) -> None:
        """Make a fully written commit visible to readers."""
        files.write_text(self._spark, f"{self._path}/{_COMMITS_DIR}/{commit.name}", "")

    def folder(self, commit: Commit) -> str:
        """Return the data directory of a commit."""
        return f"{self._path}/data/{commit.name}"

    def superseded_folders(self) -> list[str]:
        """List directories of replaced or abandoned writes, for a retention policy to expire."""
        active_commits = self.current()
        if not active_commits:
            return []
        all_commits = map(
            Commit.from_name,
            files.list_names_descending(self._spark, f"{self._path}/data"),
        )
        return [
            self.folder(commit)
            for commit in all_commits
            if commit not in active_commits
            and commit.number <= active_commits[-1].number
        ]
