"""Helpers to feed a table to a file stream in arrival-order pieces."""

from __future__ import annotations

import os

import pyarrow.parquet as pq


def split_by_order(src_file: str, dest_dir: str, pieces: int, order: str = "seq") -> list[str]:
    """Cut a Parquet table into ``pieces`` files by ranges of ``order``; return their paths (not yet in place)."""
    table = pq.read_table(src_file)
    table = table.sort_by(order)
    n = table.num_rows
    staged = []
    os.makedirs(dest_dir, exist_ok=True)
    for i in range(pieces):
        part = table.slice(i * n // pieces, (i + 1) * n // pieces - i * n // pieces)
        path = os.path.join(dest_dir, f"part-{i:05d}.parquet")
        pq.write_table(part, path)
        staged.append(path)
    return staged


def land(staged: list[str], watched_dir: str, start_mtime: int = 1_700_000_000) -> None:
    """Move staged files into the watched folder with increasing modification times."""
    os.makedirs(watched_dir, exist_ok=True)
    for path in staged:
        target = os.path.join(watched_dir, os.path.basename(path))
        os.replace(path, target)
        idx = int(os.path.basename(path).split("-")[1].split(".")[0])
        os.utime(target, (start_mtime + idx, start_mtime + idx))
