"""Check that results are independent of the JVM locale. Turkish is used because it lowercases I to a dotless i."""

import pytest

from mendwood.functions import csv_text, text
from mendwood.local import create_local_dataframe
from tests.helpers import sorted_rows


@pytest.fixture
def turkish(spark):
    locale = spark._jvm.java.util.Locale
    original_locale = locale.getDefault()
    locale.setDefault(locale("tr", "TR"))
    yield spark
    locale.setDefault(original_locale)


def test_token_and_header_lowercasing_is_locale_independent(turkish):
    df = create_local_dataframe(
        turkish, [("THIS IS café", "ROW_ID,CAFÉ_ID")], "text string, header string"
    )
    lowercased_df = df.selectExpr(text.tokens("text"), csv_text.parse_header("header"))
    assert sorted_rows(lowercased_df) == [
        (["this", "is", "café"], ["row_id", "café_id"])
    ]
