"""Generate small synthetic corpora for tests."""

import random

from pyspark.sql import functions as F

from mendwood.local import create_local_dataframe

SCHEMA = "doc_id long, text string, lang string, source string"
SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu".split()


def make_prose(seed, n_words):
    """Generate `n_words` random pseudo-words, grouped into sentences and lines."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    sentences = [
        " ".join(words[start : start + 9]).capitalize() + "."
        for start in range(0, n_words, 9)
    ]
    return "\n".join(
        " ".join(sentences[start : start + 4]) for start in range(0, len(sentences), 4)
    )


def documents(spark, rows):
    """Create a DataFrame from (doc_id, text[, lang[, source]]) tuples."""
    return create_local_dataframe(
        spark, [(*row, *("en", "web")[len(row) - 2 :]) for row in rows], SCHEMA
    )


def make_numbered_documents(spark, texts):
    return documents(spark, enumerate(texts))


def with_conflicting_columns(df, *col_names):
    """Add dummy columns whose names collide with an operator's internal columns."""
    return df.withColumns({name: F.lit("x") for name in col_names})
