import pyarrow as pa
from pyspark.sql import functions as F

from mendwood.llm.batches import (
    ARROW_BATCH_BYTES_KEY,
    TEXT_BATCH_BYTES,
    prepare_text_tasks,
)

TEXT_BYTES = 100_000


def test_limits_arrow_batch_size_for_text(spark):
    @F.arrow_udf("long")
    def batch_length(texts: pa.Array) -> pa.Array:
        return pa.repeat(len(texts), len(texts))

    prepare_text_tasks(session := spark.newSession())
    docs_df = session.range(300, numPartitions=1).select(
        F.rpad(F.col("id").cast("string"), TEXT_BYTES, "x").alias("text")
    )
    mapped_df = docs_df.mapInArrow(
        lambda batches: (pa.record_batch({"n": [len(batch)]}) for batch in batches),
        "n long",
    )
    for lengths_df in (mapped_df, docs_df.select(batch_length("text"))):
        assert (
            max(length for (length,) in lengths_df.collect())
            <= TEXT_BATCH_BYTES // TEXT_BYTES + 1
        )


def test_preserves_configured_batch_size_limit(spark):
    session = spark.newSession()
    session.conf.set(ARROW_BATCH_BYTES_KEY, "1234")
    prepare_text_tasks(session)
    assert session.conf.get(ARROW_BATCH_BYTES_KEY) == "1234"
