"""Filter tokens against a word list that is too large to embed in a query plan.

The list is stored as a table in the shared workspace, and each task reads only the words in its batch. Unlike a join,
this needs no row key to regroup the tokens and no shuffle of frequent words, so it also works on streaming DataFrames.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.dataset as ds
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mendwood.functions.text import lower_case
from mendwood.sources import filesystem
from mendwood.sources.arrow_files import resolve_uri
from mendwood.workspace import new_scratch_path, ship_package


def remove_listed_words(tokens: Column, stop_words_df: DataFrame) -> Column:
    """Remove the tokens found in the `word` column of `stop_words_df`, preserving order and duplicates.

    `tokens` must already be lowercase; the stop words may be in any case.
    """
    spark = stop_words_df.sparkSession
    ship_package(spark)
    scratch_path = new_scratch_path(spark, "word-list")
    stop_words_df.selectExpr(
        f"{lower_case('word')} AS word"
    ).dropna().distinct().write.parquet(scratch_path)
    uri = filesystem.uri(spark, scratch_path)

    @F.arrow_udf("array<string>")
    def filter_tokens(token_lists: pa.Array) -> pa.Array:
        (fs, path), words = resolve_uri(uri), token_lists.flatten()
        matches = ds.dataset(path, filesystem=fs).to_table(
            filter=pc.field("word").isin(words.unique())
        )
        keep_mask = pc.invert(pc.is_in(words, matches["word"].combine_chunks()))
        lengths = np.bincount(
            token_lists.value_parent_indices().filter(keep_mask).to_numpy(),
            minlength=len(token_lists),
        )
        offsets = pa.array(np.append(0, np.cumsum(lengths)), pa.int32())
        return pa.ListArray.from_arrays(
            offsets, words.filter(keep_mask), mask=token_lists.is_null()
        )

    return filter_tokens(tokens)
