"""Intermediate tables in the cluster's shared folder, and connected groups of links."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_folder(spark: SparkSession) -> str:
    """The folder that the driver and all executors share (``spark.checkpoint.dir``)."""
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    return folder.rstrip("/")


def hashed_sample(df: DataFrame, key: str, size: int) -> DataFrame:
    """About ``size`` rows of ``df`` (all of a smaller one), the same ones each time, by a hash of
    ``key``. Never over twice as many, even if many rows share a key."""
    part = max(1, df.count() // size)
    return df.where(F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(part)) == 0).limit(2 * size)


class Staged:
    """Tables written once and read back, so that a lost executor costs no recomputation
    and each step reads only the columns it needs. ``drop`` removes tables that are no
    longer read; the others stay until the shared folder is cleaned."""

    def __init__(self, spark: SparkSession, purpose: str):
        self.spark = spark
        self.root = f"{shared_folder(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"

    def save(self, df: DataFrame, name: str) -> DataFrame:
        path = f"{self.root}/{name}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, name: str) -> None:
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")
        path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def connected_groups(staged: Staged, links: DataFrame, name: str) -> DataFrame:
    """The connected groups of undirected links ``(a, b)`` of longs: ``(node, root)``, root
    being a group's smallest node. Nodes without links are left out.

    Every round points each node at the smallest neighbour, alternating between larger and
    smaller neighbours, until all links of a group end at its root. Sums and joins do the
    work, so a node with very many links needs no task of its own.
    """
    edges = staged.save(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
        f"{name}-0")
    turn = 0
    while True:
        both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        larger = (both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                  .distinct())
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        joined = larger.join(least, "a")
        smaller = (joined.where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                   .union(least.select("a", F.col("m").alias("b"))).distinct())
        turn += 1
        after = staged.save(smaller, f"{name}-{turn}")
        # Finished when every link goes from a node straight to a root: one link a node, and no
        # node that is pointed at points on.
        pointing = after.select(F.col("b").alias("a")).distinct().join(after, "a", "left_semi")
        done = after.count() == after.select("a").distinct().count() and pointing.isEmpty()
        staged.drop(f"{name}-{turn - 1}")
        edges = after
        if done:
            roots = edges.select("b").distinct().select(F.col("b").alias("node"), F.col("b").alias("root"))
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots)
