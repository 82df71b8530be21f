"""The status stream: copies, late rows, several batches and a restart give the batch answer."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import functions as F

from tests.builders import table
from vitrine.sources.tables import new_run_folder
from vitrine.streaming.status import current_status, read_history_stream, run_status_stream


def _rows():
    t = lambda h: f"2026-01-01T{h:02d}:00:00Z"
    return [
        {"history_id": 1, "order_id": 1, "status": "pending", "changed_at": t(1)},
        {"history_id": 2, "order_id": 1, "status": "paid", "changed_at": t(2)},
        {"history_id": 3, "order_id": 1, "status": "shipped", "changed_at": t(5)},
        {"history_id": 4, "order_id": 2, "status": "pending", "changed_at": t(1)},
        {"history_id": 5, "order_id": 2, "status": "cancelled", "changed_at": t(3)},
        # Same instant as id 5: the larger id wins.
        {"history_id": 6, "order_id": 2, "status": "paid", "changed_at": t(3)},
        {"history_id": 7, "order_id": 3, "status": "pending", "changed_at": t(4)},
    ]


def _expected(rows):
    seen = {r["history_id"]: r for r in rows}
    out = {}
    for r in seen.values():
        key = (r["changed_at"], r["history_id"])
        best = out.get(r["order_id"])
        if best is None or key > best[0]:
            out[r["order_id"]] = (key, r["status"])
    counts = {}
    for r in seen.values():
        counts[r["order_id"]] = counts.get(r["order_id"], 0) + 1
    return {o: (v[1], dt.datetime.fromisoformat(v[0][0].replace("Z", "+00:00")), counts[o])
            for o, v in out.items()}


def _write(spark, folder, name, rows):
    table(spark, "order_status_history", rows).coalesce(1).write.parquet(f"{folder}/{name}")


def test_restart_with_late_rows_and_copies(spark):
    work = new_run_folder(spark, f"test-stream-{uuid.uuid4().hex[:6]}")
    inbox = f"{work}/inbox"
    rows = _rows()
    # Late arrival order: the latest change of order 1 comes first, copies repeat.
    _write(spark, inbox, "part1", [rows[2], rows[0], rows[4]])
    run_status_stream(read_history_stream(spark, inbox, max_files_per_trigger=1),
                      f"{work}/out", f"{work}/ck")
    _write(spark, inbox, "part2", [rows[1], rows[2], rows[3], rows[5]])
    _write(spark, inbox, "part3", [rows[6], rows[0], rows[6]])
    # A restart on the same checkpoint picks up only the new files.
    run_status_stream(read_history_stream(spark, inbox, max_files_per_trigger=1),
                      f"{work}/out", f"{work}/ck")
    run_status_stream(read_history_stream(spark, inbox), f"{work}/out", f"{work}/ck")
    got = {r.order_id: (r.status, r.micros, r.n_changes)
           for r in current_status(spark, f"{work}/out")
           .withColumn("micros", F.unix_micros("changed_at")).collect()}
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    want = {o: (s, (t - epoch) // dt.timedelta(microseconds=1), n)
            for o, (s, t, n) in _expected(rows).items()}
    assert got == want


def test_compaction_keeps_the_answer(spark):
    from vitrine.streaming.status import compact_status

    work = new_run_folder(spark, f"test-compact-{uuid.uuid4().hex[:6]}")
    inbox = f"{work}/inbox"
    rows = _rows()
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)

    def answer():
        return {r.order_id: (r.status, r.micros, r.n_changes)
                for r in current_status(spark, f"{work}/out")
                .withColumn("micros", F.unix_micros("changed_at")).collect()}

    def expected(seen):
        return {o: (s, (t - epoch) // dt.timedelta(microseconds=1), n)
                for o, (s, t, n) in _expected(seen).items()}

    assert compact_status(spark, f"{work}/out") is None
    _write(spark, inbox, "part1", rows[:3])
    run_status_stream(read_history_stream(spark, inbox), f"{work}/out", f"{work}/ck")
    first = compact_status(spark, f"{work}/out")
    assert first is not None and answer() == expected(rows[:3])
    _write(spark, inbox, "part2", rows[2:] + rows[:1])
    run_status_stream(read_history_stream(spark, inbox), f"{work}/out", f"{work}/ck")
    assert answer() == expected(rows)
    assert compact_status(spark, f"{work}/out") > first
    assert answer() == expected(rows)


def test_the_status_job_reads_a_file_and_a_folder_of_parts_alike(spark, data_dir, tmp_path):
    from vitrine.plans.jobs import order_status_latest

    source = f"{data_dir}/sf0.001"
    log = spark.read.parquet(f"{source}/order_status_history.parquet")
    log.repartition(3).write.parquet(f"{tmp_path}/order_status_history.parquet")
    rows = lambda folder: sorted(map(tuple, order_status_latest(spark, folder).drop("batch_id").collect()), key=str)
    assert rows(str(tmp_path)) == rows(source) and len(rows(source)) == log.select("order_id").distinct().count()
