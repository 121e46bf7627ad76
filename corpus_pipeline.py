"""From raw documents to packed training sequences, in five stages.

Each stage takes all documents that the stage before it kept and returns
documents again; the last returns where each document's tokens lie in the
training sequences. Every stage is written as Parquet and read back, so a lost
executor costs no more than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import read_table
from tessera.llm.mixing import take_mix
from tessera.llm.packing import pack_documents
from tessera.llm.privacy import redact
from tessera.llm.quality import quality_rules
from tessera.llm.simhash import keep_one_of_each
from tessera.session import run_id, work_path


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules; labelled good documents are the trusted ones.

    Kept rows stay as they are, whatever their columns are called.
    """
    trusted = read_table(spark, sf_dir, "labels").where("quality = 1")
    rows = docs.select("doc_id", "text", F.struct("*").alias("_row"))
    return quality_rules(rows, trusted).where("kept").select("_row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return keep_one_of_each(docs)


def remove_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind."""
    return redact(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents as often as their source's weight asks."""
    return take_mix(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the documents' tokens in training sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", drop_near_duplicates),
    ("personal data", remove_personal_data),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of a folder."""
    folder = work_path(spark, "pipeline", run_id())
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
