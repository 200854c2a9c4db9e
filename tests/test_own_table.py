"""Test the public API on a synthetic tickets table unrelated to the profiles schema."""

import pytest

from mendwood import (
    Classifier,
    JobOptions,
    Kind,
    TableSpec,
    TreeSettings,
    classify_table,
    clean_inputs,
    count_terms,
)
from mendwood.streaming.deliveries import deduplicate_stream
from tests.helpers import sorted_rows

TICKETS_SPEC = TableSpec(
    key=("ticket_id",),
    label="team",
    inputs={
        "subject": Kind.TEXT,
        "country": Kind.CATEGORY,
        "opened": Kind.DATE,
        "amount": Kind.NUMBER,
    },
    n_buckets=32,
)


def make_tickets(spark, first_id, n_rows, country_expr):
    return spark.range(first_id, first_id + n_rows).selectExpr(
        "id AS ticket_id",
        "IF(id % 2 = 0, 'billing', 'support') AS team",
        "IF(id % 2 = 0, 'My INVOICE is wrong', 'the app will crash') AS subject",
        f"{country_expr} AS country",
        "concat(1 + id % 11, '/3/21 4:05') AS opened",
        "id % 7 AS amount",
    )


def test_train_save_and_score_unlabelled_rows(spark, tmp_path):
    experiment = classify_table(
        make_tickets(spark, 0, 2000, "IF(id % 3 = 0, NULL, 'fr')"), TICKETS_SPEC
    )
    assert experiment.report().columns[2:6] == [
        "team",
        "n_rows",
        "as_billing",
        "as_support",
    ]
    experiment.classifiers["forest"].save(str(tmp_path))

    new_df = make_tickets(spark, 5000, 20, "'unseen'")
    scored_df = Classifier.load(spark, str(tmp_path)).score(
        count_terms(clean_inputs(new_df.drop("team"), TICKETS_SPEC), TICKETS_SPEC)
    )
    assert sorted_rows(scored_df.select("ticket_id", "predicted_label")) == sorted_rows(
        new_df.select("ticket_id", "team")
    )


def test_supports_special_column_names_and_no_key(spark):
    spec = TableSpec(
        label="the.team",
        inputs={"sub ject.1": Kind.TEXT, "coun`try": Kind.CATEGORY},
        n_buckets=32,
    )
    df = (
        make_tickets(spark, 0, 300, "'fr'")
        .select("team", "subject", "country")
        .toDF(*spec.columns)
    )
    report_df = classify_table(df, spec, JobOptions(models=(TreeSettings(),))).report()
    assert sorted_rows(report_df.select("split_name", "accuracy").distinct()) == [
        ("test", 1.0),
        ("train", 1.0),
    ]


def test_invalid_arguments_raise_descriptive_errors(spark):
    df = make_tickets(spark, 0, 10, "'fr'")
    with pytest.raises(ValueError, match="one model of each kind"):
        JobOptions(models=(TreeSettings(), TreeSettings(max_depth=3)))
    with pytest.raises(ValueError, match="key columns"):
        deduplicate_stream(df, key=())
