"""Streaming jobs: after all files arrive they equal the batch jobs, across restarts and replays."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from shelfwise.plans import ingestion
from shelfwise.sources.tables import read_table
from shelfwise.streaming import log_streams, popular_pool
from tests.compare import as_bag


def _chunks(src_file: str, staging: str, parts: int, group_col: str | None = None) -> list[str]:
    """Cut a table into ``parts`` files (keeping each ``group_col`` value in one file)."""
    table = pq.read_table(src_file)
    os.makedirs(staging, exist_ok=True)
    if group_col:
        keys = sorted(set(table.column(group_col).to_pylist()))
        groups = [set(keys[i::parts]) for i in range(parts)]
        column = table.column(group_col).to_pylist()
        pieces = [table.filter([v in g for v in column]) for g in groups]
    else:
        step = -(-table.num_rows // parts)
        pieces = [table.slice(i * step, step) for i in range(parts)]
    paths = []
    for i, piece in enumerate(pieces):
        path = os.path.join(staging, f"part-{i}.parquet")
        paths.append(path)
        pq.write_table(piece, _pending(path))
    return paths


def _pending(path: str) -> str:
    # Hidden names are ignored by the file source until the file "arrives".
    folder, name = os.path.split(path)
    return os.path.join(folder, "." + name)


def _arrive(path: str) -> None:
    os.rename(_pending(path), path)


def _replay_last_batch(work: str) -> None:
    commits = os.path.join(work, "checkpoint", "commits")
    last = max((f for f in os.listdir(commits) if f.isdigit()), key=int)
    os.remove(os.path.join(commits, last))
    crc = os.path.join(commits, f".{last}.crc")
    if os.path.exists(crc):
        os.remove(crc)


def test_csv_stream_equals_batch_after_restart_and_replay(spark, small_dir, tmp_path):
    staging, work = str(tmp_path / "in"), str(tmp_path / "work")
    files = _chunks(os.path.join(small_dir, "interaction_lines.parquet"), staging, 3, group_col="file_name")
    _arrive(files[1])
    log_streams.ingest_csv_stream(spark, staging, work, max_files=1)
    _arrive(files[0])
    _arrive(files[2])
    rows, bad = log_streams.ingest_csv_stream(spark, staging, work, max_files=1)
    want_rows = as_bag(ingestion.parsed_interactions(spark, small_dir).collect())
    want_bad = as_bag(ingestion.ingest_quarantine(spark, small_dir).collect())
    assert as_bag(rows.collect()) == want_rows
    assert as_bag(bad.collect()) == want_bad
    _replay_last_batch(work)
    rows, bad = log_streams.ingest_csv_stream(spark, staging, work, max_files=1)
    assert as_bag(rows.collect()) == want_rows
    assert as_bag(bad.collect()) == want_bad


def test_books_leave_and_re_enter_the_pool(spark, tmp_path):
    staging, work = str(tmp_path / "in"), str(tmp_path / "work")
    os.makedirs(staging)
    seen = []
    for i, readers in enumerate([{1: [1, 2], 2: [3]}, {2: [3, 4, 5], 3: [1, 2, None]}, {1: [2, 8, 9, 9], None: [1]}]):
        rows = [(user, book, 1, None, None, None) for book, users in readers.items() for user in users]
        table = spark.createDataFrame(rows + [(77, 3, 0, None, None, None)], log_streams.INTERACTIONS_SCHEMA)
        pq.write_table(table.toArrow(), os.path.join(staging, f"{i}.parquet"))
        pool = popular_pool.popular_books_stream(spark, staging, work, n=1)
        assert as_bag(popular_pool.current_pool(spark, work).collect()) == as_bag(pool.collect())
        seen += [tuple(row) for row in pool.collect()]
    assert seen == [(1, 2, 1), (2, 3, 1), (1, 4, 1)]
