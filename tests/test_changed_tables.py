"""Jobs answer from the tables as they are, whole or in part files, and cover every dataset."""

import os
import shutil

import pytest

from tessera.plans import clustering, graphs, sites

from conftest import data_root


@pytest.fixture
def tables(scratch_dir):
    target = f"{scratch_dir}/tables"
    shutil.copytree(os.path.join(data_root(), "sf0.001"), target, copy_function=shutil.copyfile)
    os.chmod(target, 0o755)
    return target


def _replace(spark, tables, name, frame):
    """Put a table of several part files in the place of ``name``."""
    frame.repartition(3).write.parquet(f"{tables}/new")
    os.rename(f"{tables}/{name}.parquet", f"{tables}/old-{name}")
    os.rename(f"{tables}/new", f"{tables}/{name}.parquet")


def test_jobs_follow_a_replaced_table(spark, tables):
    before = sites.site_catchment_counts(spark, tables).count()
    assert clustering.lloyd(spark, tables).agg({"size": "sum"}).first()[0] > 400
    kept = spark.read.parquet(f"{tables}/store_sites.parquet").where("site_id % 2 = 0")
    _replace(spark, tables, "store_sites", kept)
    assert sites.site_catchment_counts(spark, tables).count() < before
    blocks = spark.read.parquet(f"{tables}/demand_blocks.parquet").where("latitude is not null").limit(300)
    _replace(spark, tables, "demand_blocks", blocks)
    points = spark.read.parquet(f"{tables}/demand_blocks.parquet").select("block_id").distinct().count()
    assert clustering.lloyd(spark, tables).agg({"size": "sum"}).first()[0] == points


def test_datasets_without_usable_edges_or_points_keep_their_row(spark, tables):
    edges = [(1, "a-2", 0.0, 0.0, 1.0, 0.0, None), (2, "b-1", 5.0, 5.0, 6.0, 6.0, 1.0)]
    points = [(1, "a-2", 0.0, 0.0, None, 0), (2, "a-2", 1.0, 0.0, None, 1), (3, "b-1", None, None, None, 0)]
    schema = spark.read.parquet(f"{tables}/graph_edges.parquet").schema
    _replace(spark, tables, "graph_edges", spark.createDataFrame(edges, schema))
    schema = spark.read.parquet(f"{tables}/point_sets.parquet").schema
    _replace(spark, tables, "point_sets", spark.createDataFrame(points, schema))
    assert sorted(map(tuple, graphs.vertex_degrees(spark, tables).collect())) == [
        ("a-2", 1, 0, None, None),
        ("a-2", 2, 0, None, None),
    ]
    assert sorted(map(tuple, graphs.component_size_summary(spark, tables).collect())) == [
        ("a-2", 2, 2, 2, 1, 1),
        ("b-1", 0, 0, 0, None, None),
    ]
    assert sorted(map(tuple, graphs.spanning_forest_all_datasets(spark, tables).collect())) == [
        ("a-2", 0, 0.0, None, 0),
        ("b-1", 0, 0.0, None, 0),
    ]
    assert sorted(map(tuple, graphs.shape_recovery_purity(spark, tables).collect())) == [
        ("a-2", 2, 2, 1.0, 2),
        ("b-1", 0, 0, None, 0),
    ]
