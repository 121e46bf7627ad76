"""Published folders hold each dataset's points, edges, forest and centers, and survive a stop."""

import os

import pytest
from tessera.sources import folders


def test_a_stop_leaves_the_old_version(spark, scratch_dir, monkeypatch):
    def publish(value, names=("a", "b c")):
        rows = spark.createDataFrame([(n, float(value)) for n in names], "dataset string, x double")
        folders.publish_folders(spark, scratch_dir, names, {"v.csv": [rows], "empty.csv": [rows.limit(0)]})

    def published():
        found = folders.summarise_folders(spark, scratch_dir, ["a", "b c"], ["v.csv", "empty.csv"]).collect()
        return sorted((r.dataset, r.file, r.lines, r.total) for r in found)

    def version(value):
        return [(n, f, int(f == "v.csv"), float(value * (f == "v.csv"))) for n in ("a", "b c") for f in ("empty.csv", "v.csv")]

    publish(1)
    assert published() == version(1)
    move = folders.hadoop_rename

    def stops(spark, source, target):
        if target == f"{scratch_dir}/a":
            raise InterruptedError
        move(spark, source, target)

    monkeypatch.setattr(folders, "hadoop_rename", stops)
    with pytest.raises(InterruptedError):
        publish(2)
    monkeypatch.setattr(folders, "hadoop_rename", move)
    folders.settle(spark, scratch_dir)
    assert published() == version(1)
    publish(3)
    assert published() == version(3)
