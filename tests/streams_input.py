"""Builds stream inputs for tests: a table cut into files that arrive one by one."""

from __future__ import annotations

import os
import shutil

import pyarrow.compute as pc
import pyarrow.parquet as pq

STREAMED = {
    "production_events": ["arrival_ts", "seq"],
    "statistic_changes": ["change_seq"],
    "output_messages": ["timestamp", "partition", "offset"],
    "catalog_messages": ["timestamp", "partition", "offset"],
}


def arrival_files(src_dir: str, dst_dir: str, pieces: int, first: int | None = None) -> None:
    """Copy the tables of ``src_dir`` into ``dst_dir``; streamed tables become a
    folder of ``pieces`` files in arrival order (only the first ``first`` of
    them when given). Cuts fall anywhere, also between replayed copies."""
    os.makedirs(dst_dir, exist_ok=True)
    for name in os.listdir(src_dir):
        table = name[:-len(".parquet")]
        if table not in STREAMED:
            if not os.path.exists(os.path.join(dst_dir, name)):
                shutil.copyfile(os.path.join(src_dir, name), os.path.join(dst_dir, name))
            continue
        data = pq.read_table(os.path.join(src_dir, name))
        order = pc.sort_indices(data, sort_keys=[(c, "ascending") for c in STREAMED[table]])
        data = data.take(order)
        folder = os.path.join(dst_dir, table)
        os.makedirs(folder, exist_ok=True)
        step = max(1, -(-data.num_rows // pieces))
        count = pieces if first is None else first
        for i in range(count):
            path = os.path.join(folder, f"part-{i:04d}.parquet")
            if os.path.exists(path):
                continue
            pq.write_table(data.slice(i * step, step), path)
            os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
