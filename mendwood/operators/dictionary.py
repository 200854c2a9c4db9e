"""Dictionary encoding that indexes a column's values by descending frequency."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mendwood.functions.quoting import identifier
from mendwood.local import create_local_dataframe
from mendwood.operators.carry import add_row_numbers
from mendwood.operators.cleaning import as_text
from mendwood.workspace import checkpoint

# A dictionary within both limits takes at most 40 MB, so it is collected to the driver and broadcast.
MAX_LOCAL_VALUES = 10_000
MAX_LOCAL_VALUE_BYTES = 4096

ENTRY_SCHEMA = "value string, index int, n_rows bigint"


@dataclass(frozen=True)
class CategoryDictionary:
    """Maps values to zero-based indexes by descending row count, breaking ties in code point order.

    Misaligned CSV fields put invalid values into categorical columns, so cardinality can grow with
    the data. MLlib's `StringIndexer` would collect every value in one process. This class keeps
    large dictionaries distributed instead.

    Attributes:
        entries: Lookup table with columns `value`, `index` and `n_rows`.
        size: Number of entries. Also the index assigned to unseen values.
        n_rows: Total number of rows counted.
        values: Values in index order, or None if the dictionary is too large to collect to the driver.
    """

    entries: DataFrame
    size: int
    n_rows: int
    values: tuple[str, ...] | None

    @classmethod
    def fit(
        cls, df: DataFrame, column: str, max_local_values: int = MAX_LOCAL_VALUES
    ) -> CategoryDictionary:
        """Build a dictionary from the non-null values of `column`."""
        values_df = df.selectExpr(f"{as_text(column)} AS value").filter(
            "value IS NOT NULL"
        )
        return cls.from_counts(
            values_df.groupBy("value").agg(F.expr("count(*) AS n_rows")),
            max_local_values,
        )

    @classmethod
    def from_counts(
        cls, counts: DataFrame, max_local_values: int = MAX_LOCAL_VALUES
    ) -> CategoryDictionary:
        """Build a dictionary from a DataFrame with one row per distinct `value` and its count in `n_rows`."""
        bounded_df = counts.selectExpr(
            f"IF(octet_length(value) <= {MAX_LOCAL_VALUE_BYTES}, value, NULL)", "n_rows"
        )
        local_counts = bounded_df.limit(max_local_values + 1).collect()
        if len(local_counts) <= max_local_values and all(
            value is not None for value, _ in local_counts
        ):
            ranked = sorted(local_counts, key=lambda entry: (-entry[1], entry[0]))
            entries = [
                (value, index, n_rows) for index, (value, n_rows) in enumerate(ranked)
            ]
            entries_df = create_local_dataframe(
                counts.sparkSession, entries, ENTRY_SCHEMA
            )
            return cls(
                entries_df,
                len(entries),
                sum(n_rows for _, n_rows in ranked),
                tuple(value for value, _ in ranked),
            )

        sorted_df = counts.orderBy(F.desc("n_rows"), "value").selectExpr(
            "value",
            "n_rows",
            "spark_partition_id() AS _chunk",
            "monotonically_increasing_id() AS _serial",
        )
        indexed_df = add_row_numbers(checkpoint(sorted_df), [], "index", first=0)
        entries_df = checkpoint(
            indexed_df.selectExpr("value", "CAST(index AS INT) AS index", "n_rows")
        )
        size, n_rows = entries_df.selectExpr("count(*)", "sum(n_rows)").first()
        return cls(entries_df, size, n_rows, None)

    def save(self, path: str) -> None:
        """Write the entries to `path` as Parquet, overwriting any existing data."""
        (self.entries if self.values is None else self.entries.coalesce(1)).write.mode(
            "overwrite"
        ).parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> CategoryDictionary:
        """Load a dictionary written by `save`."""
        return cls.from_counts(spark.read.schema(ENTRY_SCHEMA).parquet(path))

    def encode(self, df: DataFrame, input_col: str, output_col: str) -> DataFrame:
        """Add `output_col` with the index of each value in `input_col`, or `size` for null and unseen values."""
        keyed_df = df.withColumn("_value", F.expr(as_text(input_col)))
        lookup_df = self.entries.selectExpr("value AS _value", "index AS _index")
        if self.values is not None:
            joined_df = keyed_df.join(F.broadcast(lookup_df), "_value", "left")
        elif df.isStreaming:
            joined_df = _look_up(
                keyed_df,
                lookup_df,
                self.entries.selectExpr("value AS _value", "n_rows"),
            )
        else:
            joined_df = _look_up(
                keyed_df,
                lookup_df,
                keyed_df.groupBy("_value").agg(F.expr("count(*) AS n_rows")),
            )
        index_expr = f"coalesce(_index, {self.size}) AS {identifier(output_col)}"
        return joined_df.selectExpr(*map(identifier, df.columns), index_expr)

    def decode(self, df: DataFrame, input_col: str, output_col: str) -> DataFrame:
        """Add `output_col` with the value for each index in `input_col`, or null for unknown indexes."""
        lookup_df = self.entries.selectExpr(
            "index AS _index", f"value AS {identifier(output_col)}"
        )
        keyed_df = df.withColumn("_index", F.col(identifier(input_col)).cast("int"))
        return keyed_df.join(
            lookup_df if self.values is None else F.broadcast(lookup_df),
            "_index",
            "left",
        ).drop("_index")

    def index_of(self, value: str) -> int:
        """Return the index of `value`, or `size` if it is unseen."""
        if self.values is not None:
            return (*self.values, value).index(value)
        entry = self.entries.filter(F.col("value") == value).first()
        return entry["index"] if entry else self.size

    def listed(self) -> list[str]:
        """Collect all values in index order. Meant for class labels, as models already hold per-class stats per node."""
        return list(
            self.values
            or (entry.value for entry in self.entries.orderBy("index").take(self.size))
        )


def _look_up(df: DataFrame, lookup_df: DataFrame, frequencies: DataFrame) -> DataFrame:
    """Left-join `df` to a lookup table that is too large to broadcast, avoiding join key skew.

    Hot keys are resolved with a broadcast join on their fixed-size digests. Only the remaining rows
    are shuffled, and each of their keys accounts for only a tiny fraction of the data.
    """
    digest = "coalesce(sha2(_value, 256), '') AS _digest"
    hot_keys = (
        frequencies.selectExpr(digest, "n_rows")
        .orderBy(F.desc("n_rows"))
        .limit(MAX_LOCAL_VALUES)
        .drop("n_rows")
    )
    hot_lookup_df = F.broadcast(
        checkpoint(
            hot_keys.join(lookup_df.selectExpr(digest, "_index"), "_digest", "left")
        )
    )
    hashed_df = df.selectExpr("*", digest)
    long_tail_df = hashed_df.join(hot_lookup_df, "_digest", "left_anti").join(
        lookup_df, "_value", "left"
    )
    return hashed_df.join(hot_lookup_df, "_digest").unionByName(long_tail_df)
