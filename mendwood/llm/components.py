"""Distributed connected components over an edge table, without collecting any component in one place."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from mendwood.local import broadcast_if_small
from mendwood.workspace import materialize

MAX_BROADCAST_KEYS = 300_000
ROWS_PER_TASK = 4_000_000


@dataclass(frozen=True)
class NarrowTables:
    """Materializes key tables in `n_tasks` partitions. Shuffle partitions are sized for text and yield tiny files."""

    n_tasks: int

    @classmethod
    def for_rows(cls, spark: SparkSession, n_rows: int) -> "NarrowTables":
        """Use one task per `ROWS_PER_TASK` rows of the largest table, and at least one per core."""
        return cls(
            max(spark.sparkContext.defaultParallelism, -(-n_rows // ROWS_PER_TASK))
        )

    def compact(self, aggregated_df: DataFrame, name: str) -> DataFrame:
        return materialize(aggregated_df.coalesce(self.n_tasks), name)

    def lookup(self, aggregated_df: DataFrame) -> DataFrame:
        """Prepare a lookup table for a skewed join, broadcasting it if its row count is small enough.

        It is always materialized: Spark splits skewed partitions only if neither side comes directly from an aggregation.
        """
        return broadcast_if_small(
            self.compact(aggregated_df, "lookup"), MAX_BROADCAST_KEYS
        )


def connected_components(pairs_df: DataFrame, tables: NarrowTables) -> DataFrame:
    """Given (`node`, `other`) edges, map each non-root `node` to `root`, the smallest node in its component.

    Edges are directed from the larger node to the smaller. Each iteration redirects an edge to the smallest node that
    either endpoint points to, halving path lengths (pointer jumping). Iteration stops when no edge changes.
    """
    directed_df = pairs_df.select(
        F.greatest("node", "other").alias("node"),
        F.least("node", "other").alias("root"),
    )
    edges_df = tables.compact(
        directed_df.filter(F.col("node") != F.col("root")).distinct(), "links"
    )
    while True:
        min_roots_df = tables.lookup(
            edges_df.groupBy("node").agg(F.min("root").alias("least"))
        )
        root_parent = F.coalesce("least_of_root", "root")
        new_root = F.least("least", root_parent)
        observation = Observation()
        updated_df = (
            edges_df.join(min_roots_df, "node")
            .join(min_roots_df.toDF("root", "least_of_root"), "root", "left")
            .select(
                F.explode(
                    F.array_compact(
                        F.array("node", F.when(new_root < root_parent, F.col("root")))
                    )
                ).alias("node"),
                new_root.alias("root"),
                (new_root != F.col("root")).alias("has_moved"),
            )
            .groupBy("node", "root")
            .agg(F.max("has_moved").alias("has_moved"))
        )
        edges_df = tables.compact(
            updated_df.observe(observation, F.count_if("has_moved").alias("n")).drop(
                "has_moved"
            ),
            "links",
        )
        if not observation.get["n"]:
            return edges_df
