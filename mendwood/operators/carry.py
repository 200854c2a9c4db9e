"""Distributed prefix scans over ordered groups of any size, without shuffling a whole group to a single task."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mendwood.functions.quoting import identifier
from mendwood.local import broadcast_if_small
from mendwood.workspace import checkpoint

DEFAULT_FAN_OUT = 1024


@dataclass(frozen=True)
class Fold:
    """An associative SQL aggregation: an initial value and a function combining the accumulator with the next value."""

    initial: str
    combine: Callable[[str, str], str]


RUNNING_SUM = Fold("0L", lambda acc, value: f"{acc} + {value}")


def exclusive_prefix_scan(
    df: DataFrame,
    keys: Sequence[str],
    span: int,
    fold: Fold,
    fan_out: int = DEFAULT_FAN_OUT,
) -> DataFrame:
    """Add a `carried` column that folds `value` over all rows with the same keys and a lower `position`.

    Positions must be integers that are unique within a key and differ by at most `span`. Adjacent
    positions are grouped into buckets, the bucket totals are scanned recursively, and each bucket
    is then scanned starting from its prefix. A bucket holds at most `2 * fan_out` rows, and `df`
    is evaluated only once.
    """
    if fan_out < 3:
        raise ValueError("fan_out must be at least 3.")
    if span == 0:
        return df.withColumn("carried", F.expr(fold.initial))

    key_columns = [identifier(key) for key in keys]
    other_columns = [
        identifier(name) for name in df.columns if name not in (*keys, "position")
    ]
    sorted_items = F.expr(
        f"sort_array(collect_list(struct(position, {', '.join(other_columns)}))) AS items"
    )
    if span < fan_out:
        buckets = (
            df.groupBy(*key_columns)
            .agg(sorted_items)
            .withColumn("carried", F.expr(fold.initial))
        )
    else:
        buckets = checkpoint(
            df.groupBy(*key_columns, F.expr(f"position DIV {fan_out} AS position")).agg(
                sorted_items
            )
        )
        total_sql = f"""aggregate(slice(items, 2, size(items)), items[0].value,
                              (total, item) -> {fold.combine("total", "item.value")})"""
        bucket_totals = buckets.selectExpr(
            *key_columns, "position", f"{total_sql} AS value"
        )
        bucket_prefixes = exclusive_prefix_scan(
            bucket_totals, keys, span // fan_out + 1, fold, fan_out
        ).drop("value")
        buckets = buckets.join(bucket_prefixes, [*keys, "position"])

    scan_sql = f"""aggregate(items, array(carried),
        (sofar, item) -> concat(sofar, array({fold.combine("element_at(sofar, -1)", "item.value")})))"""
    zipped_sql = f"zip_with(items, slice({scan_sql}, 1, size(items)), (item, before) -> struct(item, before AS carried))"
    return buckets.selectExpr(*key_columns, f"inline({zipped_sql})").selectExpr(
        *key_columns, "item.*", "carried"
    )


def add_row_numbers(
    df: DataFrame, keys: Sequence[str], output_column: str, first: int
) -> DataFrame:
    """Assign consecutive row numbers within each key, starting at `first`, without sorting the rows.

    The input must be chunked: `_chunk` orders the chunks within a key, and `_serial` increments by one
    within a chunk from any starting value. `df` is read multiple times, so it must be checkpointed.
    """
    key_columns = [identifier(key) for key in keys]
    span = df.selectExpr("coalesce(max(_chunk) - min(_chunk), 0)").first()[0]
    chunk_stats = df.groupBy(*key_columns, F.expr("_chunk AS position")).agg(
        F.expr("count(*) AS value"), F.expr("min(_serial) AS first_serial")
    )
    chunk_offsets = exclusive_prefix_scan(
        chunk_stats, keys, span, RUNNING_SUM
    ).selectExpr(
        *key_columns,
        "position AS _chunk",
        f"carried - first_serial + {first} AS _shift",
    )
    joined_df = df.join(
        broadcast_if_small(checkpoint(chunk_offsets)), [*keys, "_chunk"]
    )
    return joined_df.withColumn(output_column, F.expr("_serial + _shift")).drop(
        "_chunk", "_serial", "_shift"
    )
