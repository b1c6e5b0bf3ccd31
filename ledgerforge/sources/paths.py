"""Filesystem helpers for driver-side metadata checks (existence, listing)."""

from __future__ import annotations

import os
import sys

from pyspark import cloudpickle

# Used inside tasks as well; ship by value so executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def local_path(path: str) -> str:
    if path.startswith("file:"):
        path = path[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
    return path


def absolute(path: str) -> str:
    """A local path from the root, without doubled or trailing slashes; other URIs as they are."""
    return path.rstrip("/") if "://" in path and not path.startswith("file:") else os.path.abspath(local_path(path)).replace("//", "/")


def filesystem(path: str):
    """A pyarrow filesystem and the path within it."""
    from pyarrow import fs

    if "://" in path and not path.startswith("file:"):
        return fs.FileSystem.from_uri(path)
    return fs.LocalFileSystem(), local_path(path)


def exists(path: str) -> bool:
    from pyarrow import fs

    fsys, inner = filesystem(path)
    return fsys.get_file_info(inner).type != fs.FileType.NotFound
