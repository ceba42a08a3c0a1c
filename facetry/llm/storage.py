"""Files in shared storage that tasks write and read themselves.

Tasks write under a name that holds their attempt, and report that name in
their result. A retried or speculative task thus never touches another's file,
and only files named in the finished result are read.
"""

from __future__ import annotations

import re

from pyarrow import fs
from pyspark import TaskContext


def locate(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a URI or local path."""
    local = re.sub(r"\Afile:/*", "/", uri)
    return (fs.LocalFileSystem(), local) if local.startswith("/") else fs.FileSystem.from_uri(uri)


def attempt_name(prefix: str) -> str:
    """A file name of this task attempt's own, in the order of partitions."""
    task = TaskContext.get()
    return f"{prefix}-{task.partitionId():06d}-{task.taskAttemptId()}"
