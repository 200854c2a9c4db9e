"""Hash-based and random train/test splits. Neither method shuffles or stratifies."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mendwood.functions.quoting import identifier
from mendwood.operators.cleaning import as_text

TRAIN = "train"
TEST = "test"
IS_TRAIN = f"split_name = '{TRAIN}'"
IS_TEST = f"split_name = '{TEST}'"

TRAIN_SHARE = 0.7
SPLIT_SEED = 46
HASH_RANGE = 10_000


def repartition_deterministically(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Hash-partition by `key_cols` into `spark.sql.shuffle.partitions` partitions, and sort each by the same key.

    Seeded sampling depends on partitioning and row order. After this step it depends only on the data and that
    setting, not on storage layout or cluster size. Returns `df` unchanged if there are no key columns.
    """
    quoted_cols = list(map(identifier, key_cols))
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        df.repartition(n_partitions, *quoted_cols).sortWithinPartitions(*quoted_cols)
        if quoted_cols
        else df
    )


def keyed_split(
    df: DataFrame,
    key_cols: Sequence[str],
    train_fraction: float = TRAIN_SHARE,
    seed: int = SPLIT_SEED,
) -> DataFrame:
    """Assign rows to splits by key hash, adding `split_hash` (0 to 9,999) and `split_name`.

    The hash is derived from the MD5 digest of the colon-separated seed and key values, so a row's
    assignment is independent of other rows, of partitioning and of the engine that computes it.
    """
    if not key_cols:
        raise ValueError(
            "A keyed split needs key columns. Use random_split for a table without any."
        )
    digest_sql = f"md5(concat_ws(':', '{seed}', {', '.join(map(as_text, key_cols))}))"
    split_hash_sql = f"CAST(CAST(conv(substr({digest_sql}, 1, 8), 16, 10) AS BIGINT) % {HASH_RANGE} AS INT)"
    split_name_sql = (
        f"IF(split_hash / {HASH_RANGE} < {train_fraction}D, '{TRAIN}', '{TEST}')"
    )
    return df.withColumn("split_hash", F.expr(split_hash_sql)).withColumn(
        "split_name", F.expr(split_name_sql)
    )


def random_split(
    df: DataFrame, train_fraction: float = TRAIN_SHARE, seed: int = SPLIT_SEED
) -> DataFrame:
    """Add a random `split_name`, for tables without a key.

    Each row is assigned by one random value, so the splits are disjoint and exhaustive. The values depend on
    partitioning and row order, so read the input from files or a checkpoint to keep task retries deterministic.
    """
    return df.withColumn(
        "split_name",
        F.expr(f"IF(rand({seed}) < {train_fraction}D, '{TRAIN}', '{TEST}')"),
    )


def train_test_split(
    df: DataFrame,
    key_cols: Sequence[str] = (),
    train_fraction: float = TRAIN_SHARE,
    seed: int = SPLIT_SEED,
) -> DataFrame:
    """Add `split_name`, assigned by hashing `key_cols` if given, or randomly otherwise."""
    return (
        keyed_split(df, key_cols, train_fraction, seed)
        if key_cols
        else random_split(df, train_fraction, seed)
    )


def class_balance(split_df: DataFrame, label_col: str, group_col: str) -> DataFrame:
    """Return `n_rows`, `n_groups` and `share` per split and class, flagging the training set's majority class."""
    counts_df = split_df.groupBy("split_name", F.col(label_col).alias("class")).agg(
        F.expr("count(*) AS n_rows"), F.count_distinct(group_col).alias("n_groups")
    )
    # The window functions run on aggregated data, with at most two rows per class.
    majority_sql = (
        f"min(IF({IS_TRAIN}, struct(-n_rows AS rarity, class), NULL)) OVER ()"
    )
    return counts_df.select(
        "split_name",
        F.col("class").alias(label_col),
        "n_rows",
        "n_groups",
        F.expr("n_rows / sum(n_rows) OVER (PARTITION BY split_name) AS share"),
        F.expr(f"coalesce(class = ({majority_sql}).class, false) AS is_majority"),
    )
