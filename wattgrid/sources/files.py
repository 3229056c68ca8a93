"""Files that Python tasks read and write by URI.

Tasks run on any machine of a cluster, so they reach shared storage through
the file system that a URI names (a mounted folder, HDFS, an object store)
and never through a path of their own machine.
"""

from __future__ import annotations

from typing import BinaryIO

from pyarrow import fs


def file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system that a URI or an absolute path names, and the path in it."""
    # Hadoop writes local URIs with one slash (file:/a), which the URI parser does not accept.
    if uri.startswith("file:/") and not uri.startswith("file://"):
        uri = "file://" + uri[len("file:"):]
    return fs.FileSystem.from_uri(uri)


def create_file(uri: str) -> BinaryIO:
    """A new binary file at ``uri``, its folders made where the store has folders."""
    system, path = file_system(uri)
    system.create_dir(path.rsplit("/", 1)[0], recursive=True)
    return system.open_output_stream(path)


def open_file(uri: str) -> BinaryIO:
    """The binary file at ``uri``, for reading from the start."""
    system, path = file_system(uri)
    return system.open_input_stream(path)
