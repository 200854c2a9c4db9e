"""Audit the fixity of replicated WARC files using Merkle trees.

The leaves of a file's tree are its record digests. Each internal node covers a fixed offset range and hashes its
children in order, so identical ranges have the same digest in every replica, regardless of changes elsewhere in the
file. The audit compares the roots first, then descends only into mismatched nodes until it reaches the records.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mendwood.local import broadcast_if_small
from mendwood.workspace import materialize

# Bytes covered by a node at each level below the root. Each size divides the next, which bounds the fan-out.
RANGE_BYTES = (1 << 16, 1 << 22, 1 << 28)
MAX_BROADCAST_BRANCHES = 100_000
REPLICA_FILE_KEYS = ["replica", "file"]

INTACT = "intact"
ALTERED = "altered"
MISSING = "missing"
UNEXPECTED = "unexpected"
DISPUTED = "disputed"


def _hash_node(*parts: Column | str) -> Column:
    return F.unhex(F.sha2(F.concat_ws(",", F.lit("node"), *parts), 256))


def _leaves(hashed_records: DataFrame) -> DataFrame:
    """Build one leaf per offset. Conflicting records at the same offset produce a digest that matches no record."""
    record = F.struct("digest", "length", "target_uri")
    digest_bounds = (
        hashed_records.dropna(subset=[*REPLICA_FILE_KEYS, "offset"])
        .groupBy(*REPLICA_FILE_KEYS, F.col("offset").alias("start"))
        .agg(F.min(record).alias("least"), F.max("digest").alias("greatest"))
    )
    digests_match = F.col("least.digest") == F.col("greatest")
    digest = F.when(digests_match, F.col("greatest")).otherwise(
        _hash_node(F.hex("least.digest"), F.hex("greatest"))
    )
    return digest_bounds.select(
        *REPLICA_FILE_KEYS,
        "start",
        digest.alias("digest"),
        "least.length",
        "least.target_uri",
    )


def _build_parent_level(children: DataFrame) -> DataFrame:
    sorted_children = F.sort_array(F.collect_list(F.struct("start", "digest")))
    serialized = F.transform(
        sorted_children,
        lambda child: F.concat_ws(":", child["start"], F.hex(child["digest"])),
    )
    parents = children.groupBy(*REPLICA_FILE_KEYS, "parent").agg(
        _hash_node(serialized).alias("digest")
    )
    return parents.withColumnRenamed("parent", "start")


@dataclass(frozen=True)
class MerkleForest:
    """Merkle trees for every file in every replica, materialized as one table per level from leaves to roots.

    Each node has `replica`, `file`, `start` (its range's start offset), `parent` (its parent's `start`) and `digest`.
    """

    levels: tuple[DataFrame, ...]

    @classmethod
    def build(
        cls, hashed_records: DataFrame, range_bytes: Sequence[int] = RANGE_BYTES
    ) -> "MerkleForest":
        """Build the trees from the output of `hash_records` or `hash_warc_files`.

        Rows with a null replica, file or offset cannot be placed in a tree and are dropped. Duplicate rows count
        once, and extra columns are ignored. Empty input produces an empty forest with an empty audit report.
        """
        levels, nodes = [], _leaves(hashed_records)
        for parent in (
            *(F.col("start") - F.pmod("start", F.lit(size)) for size in range_bytes),
            F.lit(0).cast("long"),
        ):
            levels.append(
                materialize(nodes.withColumn("parent", parent), "merkle-level")
            )
            nodes = _build_parent_level(levels[-1])
        return cls((*levels, materialize(nodes, "merkle-level")))

    def roots(self) -> DataFrame:
        """Return the hex-encoded `root` digest for each `replica` and `file`."""
        return self.levels[-1].select(
            *REPLICA_FILE_KEYS, F.lower(F.hex("digest")).alias("root")
        )

    def suspect_leaves(self, replicas: Sequence[str]) -> DataFrame:
        """Traverse the trees top-down and return the leaves whose ancestors all differ across replicas."""
        *lower_levels, nodes = (
            level.filter(F.col("replica").isin(*replicas)) for level in self.levels
        )
        differs = (F.count("*") < len(replicas)) | (F.min("digest") != F.max("digest"))
        for children in reversed(lower_levels):
            compared = nodes.groupBy("file", F.col("start").alias("parent")).agg(
                differs.alias("differs")
            )
            mismatched = materialize(
                compared.filter("differs").drop("differs"), "merkle-branches"
            )
            nodes = children.join(
                broadcast_if_small(mismatched, MAX_BROADCAST_BRANCHES),
                ["file", "parent"],
            )
        return nodes

    def findings(self, replicas: Sequence[str]) -> DataFrame:
        """Return mismatches against the majority as `file`, `replica`, `status`, `offset`, `length`, `target_uri`.

        The status is `ALTERED`, `MISSING` or `UNEXPECTED`, or `DISPUTED` for all replicas if there is no majority.
        Length and URI come from the majority record, if any. Inserted or deleted bytes shift all later records in a
        file, which are then reported as missing and unexpected; the lowest offset locates the corruption.
        """
        by_replica = F.map_from_entries(
            F.collect_list(
                F.struct("replica", F.struct("digest", "length", "target_uri"))
            )
        )
        votes = F.col("votes")

        def has_majority(vote: Column) -> Column:
            return 2 * F.size(
                F.filter(votes, lambda other: other.eqNullSafe(vote))
            ) > len(replicas)

        actual = F.col("own")
        expected = F.get("majority", 0)
        status = (
            F.when(F.size("majority") == 0, DISPUTED)
            .when(actual.eqNullSafe(expected), INTACT)
            .when(actual.isNull(), MISSING)
            .when(expected.isNull(), UNEXPECTED)
            .otherwise(ALTERED)
        )
        return (
            self.suspect_leaves(replicas)
            .groupBy("file", F.col("start").alias("offset"))
            .agg(F.array(*(by_replica[replica] for replica in replicas)).alias("votes"))
            .withColumn("majority", F.filter(votes, has_majority))
            .select(
                "*",
                F.explode(F.map_from_arrays(F.lit(list(replicas)), votes)).alias(
                    "replica", "own"
                ),
            )
            .withColumns({"status": status, "record": F.coalesce(expected, actual)})
            .filter(F.col("status") != INTACT)
            .select(
                "file",
                "replica",
                "status",
                "offset",
                "record.length",
                "record.target_uri",
            )
        )

    def audit(self, replicas: Sequence[str]) -> DataFrame:
        """Return the `findings` with each file replica's `root`, plus one `INTACT` row per undamaged file replica."""
        roots = self.roots().filter(F.col("replica").isin(*replicas))
        file_replicas = (
            roots.select("file")
            .distinct()
            .withColumn("replica", F.explode(F.lit(list(replicas))))
        )
        join_keys = ["file", "replica"]
        report = file_replicas.join(roots, join_keys, "left").join(
            self.findings(replicas), join_keys, "left"
        )
        return report.fillna({"status": INTACT})
