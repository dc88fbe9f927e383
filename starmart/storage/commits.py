"""Atomic publishing on a plain file system.

A job writes to its own folder, then adds a numbered JSON commit file listing the folders to read.
Readers follow the latest commit, so they never see partial or aborted writes, and a job can read
the output it is replacing. Nothing is overwritten or deleted.
"""

import json
import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import groupby

from starmart.errors import ConcurrentWriteError
from starmart.storage.files import Location

_FOLDER_PREFIX = "write-"


@dataclass(frozen=True)
class Commit:
    """A published version of an output. Number 0 means the output has never been written."""

    number: int
    content: dict


class CommitLog:
    """The commit log for a single output folder."""

    def __init__(self, folder: Location):
        self._log = folder / "_commits"

    def latest(self) -> Commit:
        latest_file = self._log.last("*.json")
        number = int(latest_file.removesuffix(".json")) if latest_file else 0
        return Commit(
            number, json.loads(self._file(number).read_text()) if number else {}
        )

    def commit(self, content: dict, after: Commit) -> None:
        """Commit `content`, raising if another writer has committed since `after` was read."""
        temp_file = self._log / f"{uuid.uuid4().hex}.draft"
        temp_file.write_text(json.dumps(content, indent=1))
        if not temp_file.rename_to(self._file(after.number + 1)):
            raise ConcurrentWriteError(
                f"another job committed to {self._log.uri} first"
            )

    def _file(self, number: int) -> Location:
        return self._log / f"{number:010d}.json"


def new_folder_name() -> str:
    """Generate a unique folder name for a write attempt."""
    return f"{_FOLDER_PREFIX}{uuid.uuid4().hex}"


@contextmanager
def publishing(output: Location) -> Iterator[Location]:
    """Yield a new folder to write to, and commit it as the output if the block succeeds."""
    commit_log = CommitLog(output)
    base_commit = commit_log.latest()
    folder_name = new_folder_name()
    yield output / folder_name
    commit_log.commit({"folder": folder_name}, after=base_commit)


def published_folder(output: Location) -> Location | None:
    """Return the folder last committed by `publishing`, if any."""
    folder_name = CommitLog(output).latest().content.get("folder")
    return output / folder_name if folder_name else None


def superseded_folders(root: Location, max_depth: int = 4) -> list[Location]:
    """List the folders under `root` that their output's latest commit does not reference.

    They hold replaced data or aborted writes, and can be deleted while no job or reader is running.
    """
    superseded = []
    for depth in range(1, max_depth + 1):
        write_paths = root.glob("*/" * depth + f"{_FOLDER_PREFIX}*")
        for output, folders in groupby(write_paths, key=posixpath.dirname):
            manifest = json.dumps(CommitLog(root / output).latest().content)
            for write in map(posixpath.basename, folders):
                paths = (
                    (root / output).glob(f"{write}/*=*")
                    if write in manifest
                    else [write]
                )
                superseded += [
                    root / output / path
                    for path in paths
                    if f'"{path}"' not in manifest
                ]
    return superseded
