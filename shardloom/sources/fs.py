"""File-system access through ``pyarrow.fs``, by the same URIs that Spark's readers and writers take.

Local paths, ``file://``, ``hdfs://``, ``viewfs://``, ``s3://``, ``gs://`` and ``abfss://`` work as they
are, and Hadoop's ``s3a://`` and ``s3n://`` mean ``s3://``. ``register_file_system`` adds any other scheme,
or a client with its own endpoint or credentials. What follows the authority is a literal name, in which
``%``, ``#`` and ``?`` have no special meaning.

Streams are opened with ``compression=None``: bytes are read and written exactly as stored,
whatever the file name's extension.
"""

from __future__ import annotations

import errno
import os
from collections.abc import Iterable

from pyarrow import fs as pafs


_HADOOP_NAMES = {"s3a": "s3", "s3n": "s3"}

_registered: dict[str, pafs.FileSystem] = {}


def register_file_system(scheme: str, file_system: pafs.FileSystem) -> None:
    """Uses ``file_system`` for ``scheme://authority/name``, which it gets as ``authority/name``.

    Register before the session's first read or write, as both carry the setting to their workers.
    """
    _registered[scheme] = file_system


def resolve(path: str) -> tuple[pafs.FileSystem, str]:
    if "://" in path and not path.startswith("file://"):
        scheme, rest = path.split("://", 1)
        if scheme in _registered:
            return _registered[scheme], rest
        authority, _, name = rest.partition("/")
        found, root = pafs.FileSystem.from_uri(f"{_HADOOP_NAMES.get(scheme, scheme)}://{authority}/")
        return found, f"{root.rstrip('/')}/{name}"
    if path.startswith("file://"):
        path = path[len("file://") :]
    elif path.startswith("file:"):
        path = path[len("file:") :]
    return pafs.LocalFileSystem(), os.path.abspath(path)


def join(base: str, *parts: str) -> str:
    out = base.rstrip("/")
    for part in parts:
        if part:
            out = f"{out}/{part.strip('/')}"
    return out


def make_dirs(path: str) -> None:
    fs, p = resolve(path)
    fs.create_dir(p, recursive=True)


def exists(path: str) -> bool:
    fs, p = resolve(path)
    return fs.get_file_info(p).type != pafs.FileType.NotFound


def is_file(path: str) -> bool:
    """Whether a file stands at ``path``; a storage error is raised, not taken for an answer."""
    fs, p = resolve(path)
    try:
        return fs.get_file_info(p).type == pafs.FileType.File
    except OSError as error:
        if error.errno == errno.ENAMETOOLONG:
            return False
        raise


def list_files(path: str) -> list[tuple[str, int]]:
    """Every file below ``path`` as (path relative to it, size)."""
    fs, root = resolve(path)
    info = fs.get_file_info(root)
    if info.type == pafs.FileType.NotFound:
        return []
    if info.type == pafs.FileType.File:
        return [("", info.size)]
    out = []
    for item in fs.get_file_info(pafs.FileSelector(root, recursive=True)):
        if item.type == pafs.FileType.File:
            out.append((item.path[len(root) :].lstrip("/"), item.size))
    return sorted(out)


def list_folder(path: str) -> tuple[list[str], list[str]]:
    """Names of the subfolders and of the empty files directly in ``path``."""
    fs, root = resolve(path)
    items = fs.get_file_info(pafs.FileSelector(root))
    folders = [i.base_name for i in items if i.type == pafs.FileType.Directory]
    return folders, [i.base_name for i in items if i.type == pafs.FileType.File and i.size == 0]


def read_bytes(path: str) -> bytes:
    fs, p = resolve(path)
    with fs.open_input_stream(p, compression=None) as f:
        return f.read()


def write_bytes(path: str, data: bytes) -> None:
    fs, p = resolve(path)
    fs.create_dir(os.path.dirname(p), recursive=True)
    with fs.open_output_stream(p, compression=None) as f:
        f.write(data)


def open_output(path: str):
    fs, p = resolve(path)
    fs.create_dir(os.path.dirname(p), recursive=True)
    return fs.open_output_stream(p, compression=None)


def open_input(path: str):
    fs, p = resolve(path)
    return fs.open_input_stream(p, compression=None)


def open_part(path: str, start: int, length: int):
    """A stream of ``length`` bytes of a file from position ``start``."""
    fs, p = resolve(path)
    return fs.open_input_file(p).get_stream(start, length)


def size(path: str) -> int:
    fs, p = resolve(path)
    return fs.get_file_info(p).size


def _local_name(path: str) -> str | None:
    """The path by which the operating system knows a file, if it does."""
    fs, p = resolve(path)
    while isinstance(fs, pafs.SubTreeFileSystem):
        fs, p = fs.base_fs, join(fs.base_path, p)
    return p if isinstance(fs, pafs.LocalFileSystem) else None


def fills_in_parts(path: str) -> bool:
    """Whether several writers can fill one file at the same time, as on local and mounted file systems.
    Object stores and HDFS only take a file from its start to its end."""
    return _local_name(path) is not None


def write_part(path: str, start: int, chunks: Iterable[bytes]) -> None:
    """Writes ``chunks`` from position ``start`` of a file that other writers may be filling as well."""
    name = _local_name(path)
    os.makedirs(os.path.dirname(name), exist_ok=True)
    with open(os.open(name, os.O_WRONLY | os.O_CREAT, 0o666), "wb") as out:
        out.seek(start)
        for chunk in chunks:
            out.write(chunk)


def open_random(path: str):
    """A stream that can be read from any position."""
    fs, p = resolve(path)
    return fs.open_input_file(p)


def move(src: str, dst: str) -> None:
    """Renames src to dst, replacing dst; both must be on the same file system."""
    fs, s = resolve(src)
    _, d = resolve(dst)
    fs.create_dir(os.path.dirname(d), recursive=True)
    fs.move(s, d)


def remove_file(path: str) -> None:
    fs, p = resolve(path)
    if fs.get_file_info(p).type == pafs.FileType.File:
        fs.delete_file(p)


def remove_tree(path: str) -> None:
    fs, p = resolve(path)
    if fs.get_file_info(p).type == pafs.FileType.Directory:
        fs.delete_dir(p)


def remove_dir_if_empty(path: str) -> None:
    fs, p = resolve(path)
    info = fs.get_file_info(p)
    if info.type == pafs.FileType.Directory and not fs.get_file_info(pafs.FileSelector(p)):
        fs.delete_dir(p)
