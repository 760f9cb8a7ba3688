"""Conformed tables that follow an export's files."""

from __future__ import annotations

import datetime as _dt
import os
import tempfile

import pytest

from stylepulse import jobs
from stylepulse.operators import upsert
from stylepulse.operators.conform import conform_orders
from stylepulse.sources import blocks, conformed
from tests.compare import assert_same, spark_rows

ORDERS = (
    "order_line_id long, created_on string, style_id string, seller_sku string, size string, brand string, final_amount string, ingested_at timestamp_ntz"
)


class Export:
    """A folder of order export files of made-up rows, and what is read of it."""

    def __init__(self, spark):
        self.spark, self.parsed = spark, []
        self.folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        self.root = f"{self.folder}/conformed"
        self.path = f"{self.folder}/order_export.parquet"
        os.mkdir(self.path)

    def put(self, name: str, *lines: int) -> None:
        """Write one file that holds these order lines, in place of an earlier one of the name."""
        rows = [(n, f"2024-{1 + n % 12:02d}-01", f"S{n % 3}", "sku", "M", "brand", "100", _dt.datetime(2024, 12, 1)) for n in lines]
        made = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        self.spark.createDataFrame(rows, ORDERS).coalesce(1).write.mode("overwrite").parquet(made)
        (part,) = (file for file in os.listdir(made) if file.endswith(".parquet"))
        target = f"{self.path}/{name}"
        os.makedirs(os.path.dirname(target), exist_ok=True)
        os.replace(f"{made}/{part}", target)

    def _conform(self, raw, keep):
        self.parsed.append(raw.count())
        return conform_orders(raw, keep=keep)

    def table(self):
        return conformed.current(self.spark, self.root, self.path, self._conform, "order_date")

    def lines(self) -> list[int]:
        return sorted(row.order_line_id for row in self.table().collect())


def test_only_new_and_changed_files_are_parsed(spark):
    export = Export(spark)
    export.put("day=1/a [1].parquet", *range(40))
    export.put("day=2/b%20é.parquet", 100, 101, 101)
    assert export.lines() == [*range(40), 100, 101, 101]
    export.put("day=2/c.parquet", 200)
    assert export.lines() == [*range(40), 100, 101, 101, 200]
    assert export.lines() == [*range(40), 100, 101, 101, 200] and export.parsed == [43, 1]
    # A file of the same size in a folder further down, and one that is gone.
    export.put("day=2/b%20é.parquet", 110, 111, 111)
    os.remove(f"{export.path}/day=1/a [1].parquet")
    before = export.table()
    assert export.lines() == [110, 111, 111, 200] and export.parsed == [43, 1, 3]
    assert_same(spark_rows(export.table()), spark_rows(conform_orders(spark.read.parquet(export.path))), "rebuilt")
    # What is no longer read can be deleted.
    unused = conformed.unused_folders(spark, export.root)
    assert len(unused) == 1
    os.rename(unused[0], f"{export.folder}/deleted")
    assert export.lines() == [110, 111, 111, 200] == sorted(row.order_line_id for row in before.collect())


def test_exports_that_many_tasks_read_are_sorted_without_a_shuffle(spark):
    export = Export(spark)
    for number in range(spark.sparkContext.defaultParallelism):
        export.put(f"{number}.parquet", *range(number, number + 30))
    spark.sparkContext.setJobGroup(export.root, "conforming")
    try:
        table = conformed.current(spark, export.root, export.path, conform_orders, "order_date")
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    tracker = spark.sparkContext.statusTracker()
    jobs_run = [tracker.getJobInfo(job) for job in tracker.getJobIdsForGroup(export.root)]
    assert jobs_run and all(len(job.stageIds) == 1 for job in jobs_run)
    for path in table.inputFiles():
        days = [row.order_date for row in spark.read.parquet(path).collect()]
        assert len(days) == 30 and days == sorted(days)


def test_an_export_without_files_keeps_its_columns(spark):
    export = Export(spark)
    export.put("a.parquet", 1)
    columns = export.table().dtypes
    os.remove(f"{export.path}/a.parquet")
    assert export.lines() == [] and export.table().dtypes == columns
    export.put("a.parquet", 2)
    assert export.lines() == [2]


def test_a_run_that_stops_leaves_the_table_as_it_was(spark, monkeypatch):
    export = Export(spark)
    export.put("a.parquet", 1)
    assert export.lines() == [1]
    export.put("b.parquet", 2)
    monkeypatch.setattr(conformed.manifests, "publish_next", lambda *_: pytest.fail("stopped"))
    with pytest.raises(pytest.fail.Exception):
        export.table()
    monkeypatch.undo()
    assert len(conformed.unused_folders(spark, export.root)) == 1
    assert export.lines() == [1, 2]


def test_two_runs_at_once_leave_one_copy_of_each_row(spark, monkeypatch):
    export = Export(spark)
    export.put("a.parquet", 1, 2)
    real = conformed.manifests.publish_next

    def after_the_other(*args):
        monkeypatch.setattr(conformed.manifests, "publish_next", real)
        assert export.lines() == [1, 2]
        return real(*args)

    monkeypatch.setattr(conformed.manifests, "publish_next", after_the_other)
    assert export.lines() == [1, 2] == export.lines()
    assert export.parsed == [2, 2]


def test_upserts_merge_only_what_is_new(spark):
    export = Export(spark)
    target = f"{export.folder}/current"

    def merged() -> dict[int, int]:
        export.table()
        rows = upsert.merge_added(spark, target, export.root, "order_line_id", block_size=10).collect()
        assert len({row.order_line_id for row in rows}) == len(rows) == len(set(export.lines()))
        return blocks.current_versions(spark, target)

    export.put("a.parquet", 1, 2, 2, 11, 21)
    assert merged() == {0: 0, 1: 0, 2: 0} == merged()
    # A file of the next day, and one that grows but repeats its earlier rows; all arrived at the same moment.
    export.put("b.parquet", 12, 31)
    assert merged() == {0: 0, 1: 1, 2: 0, 3: 0}
    export.put("a.parquet", 1, 2, 2, 11, 21, 22)
    assert merged() == {0: 0, 1: 1, 2: 1, 3: 0} == merged()
    assert [folder.removeprefix(target) for folder in blocks.unused_folders(spark, target)] == ["/block=1/v=0", "/block=2/v=0"]


def test_reports_follow_an_added_file(spark, tiny_dir):
    """A report after one more file equals that of a folder which held all of them from the start."""
    source, whole = (tempfile.mkdtemp(prefix="run-", dir="/tmp") for _ in range(2))
    for name in ("order_export", "return_export", "catalog_export"):
        rows = spark.read.parquet(f"{tiny_dir}/{name}.parquet")
        rows.write.parquet(f"{whole}/{name}.parquet")
        rows.where("hash(style_id) % 2 = 0 or style_id is null").write.parquet(f"{source}/{name}.parquet")
    jobs.master_table(spark, source)
    for name in ("order_export", "return_export", "catalog_export"):
        spark.read.parquet(f"{tiny_dir}/{name}.parquet").where("hash(style_id) % 2 <> 0").write.mode("append").parquet(f"{source}/{name}.parquet")
    assert_same(spark_rows(jobs.master_table(spark, source)), spark_rows(jobs.master_table(spark, whole)), "master")
