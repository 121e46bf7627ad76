"""Declared schemas and readers for the project's Parquet tables.

Every table is read with a fixed schema so that a drifted file fails fast
instead of silently changing types. Readers take the folder that holds the
``<name>.parquet`` files; the caller owns the paths.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

D = T.DoubleType()
L = T.LongType()
I = T.IntegerType()
S = T.StringType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "subdivisions": _schema(
        ("code", S), ("name", S), ("lat_min", D), ("lat_max", D), ("lon_min", D), ("lon_max", D)
    ),
    "demand_blocks": _schema(
        ("block_id", L),
        ("med_inc", D),
        ("house_age", D),
        ("ave_rooms", D),
        ("ave_bedrms", D),
        ("population", D),
        ("ave_occup", D),
        ("latitude", D),
        ("longitude", D),
        ("med_house_val", D),
    ),
    "store_sites": _schema(
        ("site_id", L),
        ("store_number", S),
        ("subdivision", S),
        ("city", S),
        ("address_line1", S),
        ("postcode", S),
        ("drive_thru", T.BooleanType()),
        ("geometry_type", S),
        ("coordinates", S),
    ),
    "point_sets": _schema(
        ("point_id", L), ("dataset", S), ("x", D), ("y", D), ("radius", D), ("label", I)
    ),
    "graph_edges": _schema(
        ("edge_id", L), ("dataset", S), ("p1x", D), ("p1y", D), ("p2x", D), ("p2y", D), ("w", D)
    ),
    "center_sets": _schema(
        ("center_id", L), ("center_set", S), ("dataset", S), ("cluster_no", I), ("x", D), ("y", D)
    ),
    "run_log": _schema(
        ("dataset", S), ("n", L), ("runtime", L), ("k", I), ("finished_at", T.TimestampType())
    ),
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one project table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


class Tables:
    """Lazy accessors for the tables in one folder."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.base_dir, name)
        raise AttributeError(name)
