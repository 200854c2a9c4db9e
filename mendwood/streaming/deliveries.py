"""Deduplicate streaming rows regardless of how often or how late they are redelivered."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_stream(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Keep the first row for each `key` in a streaming DataFrame.

    No watermark is used because it would drop late rows and admit late duplicates, so the state retains
    every key. Unlike batch deduplication, Spark's streaming version shuffles all duplicates of a key to one
    task. Deduplicating locally before the shuffle prevents a burst of duplicates from creating a hot key.
    """
    if not key:
        raise ValueError(
            "Without key columns, a repeated delivery cannot be told from a new row."
        )
    key_cols = list(key)

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(
                ~batch.select(key_cols)
                .to_pandas(integer_object_nulls=True)
                .duplicated()
                .to_numpy()
            )

    return df.mapInArrow(deduplicate_batches, df.schema).dropDuplicates(key_cols)
