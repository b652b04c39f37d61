"""Silver trip under compaction, clustering and replacements that stop half-way."""

from __future__ import annotations

import datetime as dt
import glob

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from triplake import storage
from triplake.plans import lake
from triplake.sinks import write_path
from triplake.sources import read_parquet


def ids(spark, path):
    return sorted(r[0] for r in read_parquet(spark, path).select("id").collect())


class Stopped(Exception):
    """Stands for a run that is killed, in these tests only."""


# Each way to stop: the call of the file system at which the run dies, and how often it succeeds before.
@pytest.mark.parametrize("call, before, after", [("create", 0, "old"), ("create", 1, "new"), ("rename", 0, "new"), ("rename", 2, "new"), ("delete", 0, "new")])
def test_stopped_replacement_leaves_old_or_new_rows(spark, tmp_root, monkeypatch, call, before, after):
    path = f"{tmp_root}/silver/trip"
    write_path(spark.range(10), path)
    done = []

    class Dying:
        def __init__(self, fs):
            self.fs = fs

        def __getattr__(self, name):
            def run(*args):
                if name == call:
                    if len(done) == before:
                        raise Stopped
                    done.append(name)
                return getattr(self.fs, name)(*args)

            return run

    with monkeypatch.context() as patch:
        made = storage._Store.__init__

        def dying(self, *args):
            made(self, *args)
            self.fs = Dying(self.fs)

        patch.setattr(storage._Store, "__init__", dying)
        with pytest.raises(Stopped):
            write_path(spark.range(100, 140).repartition(5), path, "overwrite")
    want = list(range(10)) if after == "old" else list(range(100, 140))
    assert ids(spark, path) == want
    write_path(spark.range(900, 901), path)  # finishes what was stopped
    assert ids(spark, path) == [*want, 900] == sorted(r.id for r in spark.read.parquet(path).collect())


def test_replacement_may_read_its_own_folder_and_leaves_nothing_behind(spark, tmp_root):
    path = f"{tmp_root}/silver/trip"
    write_path(spark.range(6).withColumn("part", F.col("id") % 2), path, partition_by=("part",))
    write_path(read_parquet(spark, path).where("id > 1"), path, "overwrite", partition_by=("part",))
    assert ids(spark, path) == [2, 3, 4, 5]
    assert [p.split("/")[-1] for p in glob.glob(f"{tmp_root}/silver/*")] == ["trip"]


def silver(spark, root, rows=4000):
    """Made-up refined trips of one year: a third in zone 1, some without a pickup, many repeated."""
    day = F.timestamp_seconds(F.lit(1_704_067_200) + F.pmod(F.xxhash64("id"), F.lit(366 * 86400)))
    trips = spark.range(rows).select(
        F.when(F.col("id") % 3 == 0, 1).otherwise(F.col("id") % 40).cast("long").alias("PULocationID"),
        F.when(F.col("id") % 97 != 0, day).alias("lpep_pickup_datetime"), (F.col("id") % 1500).alias("fare"),
    )
    layout = lake.Layout(bronze="", silver=f"{root}/silver", gold="")
    for _ in range(2):
        write_path(trips.repartition(60), layout.silver_trips)
    return layout


def bag(df):
    return df.groupBy(*df.columns).count()


def test_compaction_merges_files_and_keeps_rows(spark, tmp_root):
    layout = silver(spark, tmp_root)
    before = bag(read_parquet(spark, layout.silver_trips)).collect()
    assert len(glob.glob(f"{layout.silver_trips}/part-*")) == 120
    size = lake._silver_size(spark, layout)[1]
    assert lake.compact_silver_trips(spark, layout, size // 5)
    assert 1 < len(glob.glob(f"{layout.silver_trips}/part-*")) <= 6
    assert lake.compact_silver_trips(spark, layout)
    assert len(glob.glob(f"{layout.silver_trips}/part-*")) == 1
    assert not lake.compact_silver_trips(spark, layout)
    after = read_parquet(spark, layout.silver_trips)
    assert sorted(map(str, bag(after).collect())) == sorted(map(str, before))
    assert after.columns == ["PULocationID", "lpep_pickup_datetime", "fare"]


def test_clustered_files_let_filters_skip_most_row_groups(spark, tmp_root):
    layout = silver(spark, tmp_root)
    before = sorted(map(str, bag(read_parquet(spark, layout.silver_trips)).collect()))
    lake.cluster_silver_trips(spark, layout)
    assert sorted(map(str, bag(read_parquet(spark, layout.silver_trips)).collect())) == before
    groups = []
    for path in glob.glob(f"{layout.silver_trips}/part-*"):
        data = pq.ParquetFile(path)
        for i in range(data.num_row_groups):
            part = data.read_row_group(i).to_pandas()
            pickups = part["lpep_pickup_datetime"].dropna()
            groups.append((len(part), part["PULocationID"].min(), part["PULocationID"].max(), pickups.min(), pickups.max()))
    rows, low, high, first, last = map(np.array, zip(*groups, strict=True))
    assert len(groups) >= 64 and rows.max() <= 2 * rows.mean()
    zones = [(low > z) | (high < z) for z in range(40)]
    weeks = [dt.datetime(2024, 1, 1) + dt.timedelta(weeks=i) for i in range(52)]
    zone_of = getattr(first[0], "tzinfo", None)
    weeks = [[(f >= (w + dt.timedelta(weeks=1)).replace(tzinfo=zone_of)) or (t < w.replace(tzinfo=zone_of)) for f, t in zip(first, last, strict=True)] for w in weeks]
    assert np.mean(zones) >= 0.5 and np.mean(weeks) >= 0.5
    assert np.mean([np.array(z) | np.array(w) for z in zones for w in weeks]) >= 0.85
