"""Small file-system helpers over ``pyarrow.fs`` (local, HDFS, S3, GCS URIs alike).

Used on the Spark driver for metadata only (does a folder exist, which versions
are there) and on executors for listing and moving individual files. Data never flows
through these helpers.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from urllib.parse import urlparse
from uuid import uuid4

from pyarrow import fs as pafs


def resolve(uri: str) -> tuple[pafs.FileSystem, str]:
    """File system and path inside it for a URI or a plain local path."""
    parsed = urlparse(uri)
    if parsed.scheme in ("", "file"):
        return pafs.LocalFileSystem(), os.path.abspath(parsed.path if parsed.scheme else uri)
    return pafs.FileSystem.from_uri(uri)


def path_part(uri: str) -> str:
    """The path component of a URI, as Spark reports it after the scheme and authority."""
    parsed = urlparse(uri)
    if parsed.scheme in ("", "file"):
        return os.path.abspath(parsed.path if parsed.scheme else uri)
    return parsed.path


def exists(uri: str) -> bool:
    """True when the path exists."""
    filesystem, path = resolve(uri)
    return filesystem.get_file_info(path).type != pafs.FileType.NotFound


def visible_files(uri: str) -> Iterator[str]:
    """Paths of the visible files in a folder and below it, one after another; none when it is missing."""
    filesystem, path = resolve(uri)
    folders = [path] if filesystem.get_file_info(path).type == pafs.FileType.Directory else []
    while folders:
        for entry, is_folder in _entries(filesystem, folders.pop()):
            if os.path.basename(entry).startswith(("_", ".")):
                continue
            if is_folder:
                folders.append(entry)
            else:
                yield entry


def _entries(filesystem: pafs.FileSystem, path: str) -> Iterator[tuple[str, bool]]:
    """Path of everything directly in a folder, and whether it is a folder itself."""
    if isinstance(filesystem, pafs.LocalFileSystem):
        with os.scandir(path) as entries:
            yield from ((entry.path, entry.is_dir()) for entry in entries)
    else:
        infos = filesystem.get_file_info(pafs.FileSelector(path, recursive=False))
        yield from ((info.path, info.type == pafs.FileType.Directory) for info in infos)


def subfolders(uri: str) -> list[str]:
    """Names of the immediate subfolders; empty when the folder is missing."""
    filesystem, path = resolve(uri)
    if filesystem.get_file_info(path).type != pafs.FileType.Directory:
        return []
    infos = filesystem.get_file_info(pafs.FileSelector(path, recursive=False))
    return sorted(os.path.basename(i.path) for i in infos if i.type == pafs.FileType.Directory)


def file_names(uri: str) -> list[str]:
    """Names of the visible files directly in a folder; empty when the folder is missing."""
    filesystem, path = resolve(uri)
    infos = filesystem.get_file_info(pafs.FileSelector(path, recursive=False, allow_not_found=True))
    names = [os.path.basename(i.path) for i in infos if i.type == pafs.FileType.File]
    return sorted(n for n in names if not n.startswith(("_", ".")))


def file_sizes(uri: str) -> list[int]:
    """Bytes of every visible file directly in a folder."""
    filesystem, path = resolve(uri)
    infos = filesystem.get_file_info(pafs.FileSelector(path, recursive=False, allow_not_found=True))
    return [i.size for i in infos
            if i.type == pafs.FileType.File and not os.path.basename(i.path).startswith(("_", "."))]


def make_folder(uri: str) -> str:
    """Make a folder if it is absent; returns its URI."""
    filesystem, path = resolve(uri)
    filesystem.create_dir(path, recursive=True)
    return uri


def write_text(uri: str, text: str) -> None:
    """Write or replace a small text file in one step, so that no reader sees half of it."""
    filesystem, path = resolve(uri)
    folder, _, name = path.rpartition("/")
    draft = f"{folder}/.{name}-{uuid4().hex}"
    with filesystem.open_output_stream(draft) as out:
        out.write(text.encode("utf-8"))
    filesystem.move(draft, path)


def read_text(uri: str) -> str:
    """The content of a small text file."""
    filesystem, path = resolve(uri)
    with filesystem.open_input_stream(path) as file:
        return file.read().decode("utf-8")


def join(root: str, relative: str) -> str:
    """Join a root and a relative path with one '/'."""
    return f"{root.rstrip('/')}/{relative.lstrip('/')}"
