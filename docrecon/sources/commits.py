"""Which folders hold a table's rows: data folders that never change and small files that name them.

A write makes a new data folder and is committed by one file, in a single step. So readers
see a write whole or not at all, a result opened earlier stays readable, and a write that was
interrupted leaves a folder that nothing names. There is one writer at a time for each table.

``commits/<number>`` names the rows that a batch added. ``merges/<first>-<last>`` names a folder
that stands for all batches from the first to the last: their rows in fewer files, or a table
written anew. Batches count from 0, and -1 stands for what was there before any of them, so these
names hold the numbers plus one. Nothing is ever deleted; a folder that is not in force any more may be removed
once nobody reads it and no stream has yet to take its batches.
"""

from __future__ import annotations

from dataclasses import dataclass
from uuid import uuid4

from docrecon.sources import fs

DIGITS = 12
BATCH_DATA = "data/batches"


@dataclass(frozen=True)
class Part:
    """Rows of the batches from ``first`` to ``last``."""

    first: int
    last: int
    entry: str

    @property
    def folder(self) -> str | None:
        """Where the rows are; None if there are none."""
        return fs.read_text(self.entry) or None


def commit_log(table: str) -> str:
    """The folder of the files that batches are committed with, made if absent."""
    return fs.make_folder(fs.join(table, "commits"))


def new_folder(table: str, first: int, last: int | None = None) -> str:
    """A data folder of its own for one write: for one batch, or for what stands for several."""
    label = f"{BATCH_DATA}/{first}" if last is None else f"data/merged/{first}-{last}"
    return fs.join(table, f"{label}-{uuid4().hex}")


def commit_batch(table: str, number: int, folder: str | None) -> None:
    """Let the table hold the rows of ``folder`` as batch ``number``; a batch that is run again replaces itself."""
    fs.write_text(fs.join(commit_log(table), f"{number:0{DIGITS}d}"), folder or "")


def commit_merge(table: str, first: int, last: int, folder: str | None) -> None:
    """Let the rows of ``folder`` stand for all batches from ``first`` to ``last``."""
    name = f"{first + 1:0{DIGITS}d}-{last + 1:0{DIGITS}d}"
    fs.write_text(fs.join(fs.make_folder(fs.join(table, "merges")), name), folder or "")


def batches(table: str, numbers: list[int]) -> list[Part]:
    """These batches as they were committed, merged since or not."""
    return [Part(n, n, fs.join(table, f"commits/{n:0{DIGITS}d}")) for n in numbers]


def parts(table: str) -> list[Part]:
    """The parts in force, in order. One that lies within another's batches is not."""
    found = batches(table, [int(name) for name in fs.file_names(fs.join(table, "commits"))])
    for name in fs.file_names(fs.join(table, "merges")):
        first, last = (int(number) - 1 for number in name.split("-"))
        found.append(Part(first, last, fs.join(table, f"merges/{name}")))
    out: list[Part] = []
    # A merge comes before the single batch with the same number.
    for part in sorted(found, key=lambda p: (p.first, -p.last, "/merges/" not in p.entry)):
        if not out or part.last > out[-1].last:
            out.append(part)
    return out


def last_batch(table: str) -> int:
    """Number of the last batch; -1 if there is none."""
    return max((part.last for part in parts(table)), default=-1)
