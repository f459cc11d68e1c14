"""Streaming jobs equal their batch results, survive a restart and take late rows.

The event tables of the smallest scale are split into three files, newest rows
first, so the last file brings rows older than any seen before.
"""

from __future__ import annotations

import os
import tempfile
import time
from collections import Counter

import pyarrow.parquet as pq
import pytest

from epitrace.plans import jobs
from epitrace.streaming.index_date import read_index_table, run_index_date_stream
from epitrace.sources.schemas import SCHEMAS
from tests.conftest import data_dir

STREAMED = {"measurement": "measurement_date", "condition_occurrence": "condition_start_date"}


def _rows(df):
    cols = sorted(df.columns)
    return Counter(tuple(r) for r in df.select(*cols).collect())


def _split_folder(source: str, parts: int) -> tuple[str, dict[str, list]]:
    """A scratch folder with static tables linked and streamed tables cut into ``parts`` pieces."""
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    pieces = {}
    for name in SCHEMAS:
        src = os.path.join(source, f"{name}.parquet")
        if name not in STREAMED:
            os.symlink(src, os.path.join(root, f"{name}.parquet"))
            continue
        table = pq.read_table(src)
        order = table.sort_by([(STREAMED[name], "descending")])
        n = order.num_rows
        pieces[name] = [order.slice(i * n // parts, (i + 1) * n // parts - i * n // parts) for i in range(parts)]
        os.makedirs(os.path.join(root, name))
    return root, pieces


def _add_piece(root: str, pieces: dict[str, list], i: int) -> None:
    for name, parts in pieces.items():
        path = os.path.join(root, name, f"part-{i:03d}.parquet")
        pq.write_table(parts[i], path)
        stamp = time.time() + i
        os.utime(path, (stamp, stamp))


@pytest.fixture(scope="module")
def split_root():
    root, pieces = _split_folder(data_dir("sf0.001"), 3)
    return root, pieces


def test_small_files_share_a_batch(spark):
    root, pieces = _split_folder(data_dir("sf0.001"), 5)
    for i in range(5):
        _add_piece(root, pieces, i)
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    run_index_date_stream(spark, root, out)
    batches = os.listdir(os.path.join(out, "_progress", "index_date", "commits"))
    assert [b for b in batches if b.isdigit()] == ["0"]
    assert _rows(read_index_table(spark, out)) == _rows(jobs.index_date(spark, root))
