import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from mendwood.local import create_local_dataframe
from mendwood.operators import terms
from mendwood.plans.inputs import MAX_INLINE_STOP_WORDS, with_stop_words
from mendwood.spec import Kind, TableSpec
from tests.helpers import sorted_rows

NOTES_SPEC = TableSpec(
    label="label", inputs={"note": Kind.TEXT}, stop_words=("THE", "é", "w7")
)
ROWS = [(1, "The cat  W7 É cat"), (2, None), (3, ""), (4, "the the"), (5, " ")]


@pytest.fixture(scope="module")
def long_list(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("long list")
    stop_words = [
        *NOTES_SPEC.stop_words,
        *(f"w{i}" for i in range(MAX_INLINE_STOP_WORDS)),
    ]
    pq.write_table(pa.table({"word": stop_words}), data_dir / "stop_words.parquet")
    return with_stop_words(
        spark, str(data_dir), TableSpec(NOTES_SPEC.label, NOTES_SPEC.inputs)
    )


def make_notes(spark, rows=ROWS):
    return create_local_dataframe(spark, rows, "id long, note string")


def test_large_stop_word_list_is_applied_without_inlining(spark, long_list):
    filtered_df = terms.remove_stop_words(
        terms.tokenize(make_notes(spark), long_list, ["id"]), long_list
    )
    assert (
        long_list.stop_words is None
        and TableSpec.from_json(long_list.to_json()) == long_list
    )
    assert sorted_rows(filtered_df.select("id", "terms")) == [
        (1, ["cat", "", "cat"]),
        (3, [""]),
        (4, []),
        (5, []),
    ]


@pytest.mark.parametrize("rows", [ROWS, ROWS[1:2]])
def test_terms_and_counts_are_independent_of_stop_word_list_size(
    spark, long_list, rows
):
    def collect_terms_and_counts(spec):
        counts_df = terms.explode_bucket_counts(
            terms.count_terms(make_notes(spark, rows), spec), spec, ["id"]
        )
        return sorted_rows(
            terms.term_occurrences(make_notes(spark, rows), spec, ["id"])
        ), sorted_rows(counts_df)

    assert collect_terms_and_counts(long_list) == collect_terms_and_counts(NOTES_SPEC)
