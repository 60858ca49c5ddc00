"""An append-only commit log for atomic writes to an output directory.

Each write goes to a new numbered subdirectory and becomes visible only once its marker file exists. A crash therefore
never exposes a partial write, readers see the old contents until the new ones are committed, and nothing is
overwritten or deleted. If two writes overlap, the one that finishes later fails without committing; only a compaction
may run concurrently with a write.

Markers are sharded into directories of 100 commit numbers and scanned newest first, and tags are looked up by name.
Reads and writes therefore list only a few small directories, regardless of the number of commits.
"""

import re
import uuid
from collections.abc import Iterable, Iterator
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass
from itertools import dropwhile, islice

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from bayflow.sources.files import HadoopFileSystem
from bayflow.sources.locks import FolderLockedError, sole_writer

# Commit directories are named commit=NUMBER.KIND.TAG.RANDOM, so partition discovery exposes the name as this column.
COMMIT_COLUMN = "commit"

_COMMIT_NUMBER_WIDTH = 10
_MARKERS, _TAGS = "_commits", "_tags"
_COMMIT_NAME_PATTERN = re.compile(
    rf"{COMMIT_COLUMN}=(?P<number>\d+)\.(?P<kind>full|change)\.(?P<tag>[^./]*)\.\w+"
)


def commit_number() -> Column:
    """Return the number of each row's source commit, as a zero-padded string that sorts in numeric order."""
    return F.substring(COMMIT_COLUMN, 1, _COMMIT_NUMBER_WIDTH)


@dataclass(frozen=True)
class Commit:
    """A completed write: either a full snapshot that supersedes all commits up to its number, or a delta."""

    path: str
    number: int
    is_full: bool
    tag: str

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]


class CommitLog:
    """The commit history of one output directory."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._spark = spark
        self._files = HadoopFileSystem(spark)

    def finished(self) -> list[Commit]:
        """Return all commits, oldest first."""
        return list(self._newest_first())[::-1]

    def current(self, before: str = "") -> list[Commit]:
        """Return the latest full commit, if any, and the deltas after it.

        If ``before`` is a committed tag, return the state just before the commit with that tag.
        """
        history, commits = self._newest_first(), []
        if before and self.has_tag(before):
            history = islice(
                dropwhile(lambda commit: commit.tag != before, history), 1, None
            )
        for commit in history:
            commits.append(commit)
            if commit.is_full:
                break
        return commits[::-1]

    def inherited(self, commit: Commit) -> list[str]:
        """List the subdirectories that a full commit reuses unchanged from earlier commits, relative to ``path``."""
        return (
            self._files.read_text(self._marker(commit)).splitlines()
            if commit.is_full
            else []
        )

    def subfolders(self, commits: Iterable[Commit], pattern: str) -> list[str]:
        """List the commits' subdirectories that match ``pattern``, plus all inherited ones, relative to ``path``."""
        return [
            name
            for commit in commits
            for name in [
                *self._files.names(self.path, f"{commit.name}/{pattern}"),
                *self.inherited(commit),
            ]
        ]

    def latest(self) -> str:
        """Return the latest commit's path. Intended for outputs that are always replaced in full."""
        commits = self.current()
        if not commits:
            raise FileNotFoundError(f"Nothing has been written to {self.path}")
        return commits[-1].path

    def superseded(self, pattern: str = "*=*") -> list[str]:
        """List obsolete paths that new readers ignore, for an operator or a storage lifecycle rule to delete.

        For a partially inherited commit, only the non-inherited subdirectories matching ``pattern`` are listed. The
        last tagged commit and the state before it are never listed, because a restarted stream may need them.
        """
        last_tag = self.last_tag()
        commits = self.finished()
        retained_commits = {
            *self.current(),
            *self.current(last_tag),
            *[c for c in commits if last_tag and c.tag == last_tag],
        }
        inherited_dirs = {
            name for commit in retained_commits for name in self.inherited(commit)
        }
        partially_inherited = {name.partition("/")[0] for name in inherited_dirs}
        existing_dirs = set(self._files.names(self.path, "*"))
        candidates = []
        for commit in commits:
            if commit not in retained_commits and commit.name in existing_dirs:
                is_partial = commit.name in partially_inherited
                candidates += (
                    self._files.names(self.path, f"{commit.name}/{pattern}")
                    if is_partial
                    else [commit.name]
                )
        return [
            f"{self.path}/{name}" for name in candidates if name not in inherited_dirs
        ]

    def last_tag(self) -> str:
        return next((commit.tag for commit in self._newest_first() if commit.tag), "")

    def has_tag(self, tag: str) -> bool:
        """Return whether ``tag`` is committed. The tag file is written before the marker, so both must exist."""
        tag_path = f"{self.path}/{_TAGS}/{tag}"
        commit = self._files.exists(tag_path) and self._named(
            self._files.read_text(tag_path)
        )
        return bool(commit) and self._files.exists(self._marker(commit))

    def adding(self, tag: str = "") -> AbstractContextManager[str]:
        """Return a context manager that yields a new path for a delta and commits it if the block succeeds."""
        if not re.fullmatch(r"[\w-]*", tag):
            raise ValueError(
                f"A tag holds only letters, digits, '_' and '-', unlike {tag!r}"
            )
        return self._committing(None, "change", tag, ())

    def replacing(
        self, through: int | None = None, keeping: Iterable[str] = ()
    ) -> AbstractContextManager[str]:
        """Like ``adding``, but for a full snapshot that supersedes all commits, or those numbered up to ``through``.

        The subdirectories in ``keeping`` are inherited: they stay in place and become part of the new commit.
        """
        return self._committing(through, "full", "", keeping)

    def _named(self, name: str) -> Commit | None:
        match = _COMMIT_NAME_PATTERN.fullmatch(name)
        return match and Commit(
            f"{self.path}/{name}",
            int(match["number"]),
            match["kind"] == "full",
            match["tag"],
        )

    def _shelf(self, number: int) -> str:
        """Return the marker directory for a commit number, sharded by ranges of 10,000 and then 100."""
        return (
            f"{self.path}/{_MARKERS}/{number // 10_000:06d}/{number // 100 % 100:02d}"
        )

    def _marker(self, commit: Commit) -> str:
        return f"{self._shelf(commit.number)}/{commit.name}"

    def _newest_first(self, marker_dir: str = _MARKERS) -> Iterator[Commit]:
        """Yield the commits under ``marker_dir``, newest first. Older subdirectories are listed lazily."""
        for name in reversed(self._files.names(f"{self.path}/{marker_dir}", "*")):
            if name.isdigit():
                yield from self._newest_first(f"{marker_dir}/{name}")
            elif commit := self._named(name):
                yield commit

    def _next_number(self) -> int:
        return 1 + next((commit.number for commit in self._newest_first()), 0)

    @contextmanager
    def _committing(
        self, through: int | None, kind: str, tag: str, keeping: Iterable[str]
    ) -> Iterator[str]:
        number = self._next_number() if through is None else through
        prefix = f"{COMMIT_COLUMN}={number:0{_COMMIT_NUMBER_WIDTH}d}"
        commit = self._named(f"{prefix}.{kind}.{tag}.{uuid.uuid4().hex[:8]}")
        yield commit.path
        temp_marker = f"{self._shelf(number)}/_{commit.name}"
        self._files.write_text(temp_marker, "\n".join(keeping))
        if through is not None:
            self._files.move(temp_marker, self._marker(commit))
            return
        with sole_writer(self._spark, f"{self.path}/{_MARKERS}"):
            if self._files.glob(f"{self._shelf(number)}/{prefix}.*"):
                raise FolderLockedError(
                    f"Another job wrote to {self.path} meanwhile, so this write was not committed"
                )
            if tag:
                self._files.write_text(f"{self.path}/{_TAGS}/{tag}", commit.name)
            self._files.move(temp_marker, self._marker(commit))
