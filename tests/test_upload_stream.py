import pytest

from mendwood.operators.repair import RepairRules
from mendwood.streaming.sinks import Destination
from mendwood.streaming.uploads import repair_arriving_files
from tests.helpers import sorted_rows

RULES = RepairRules(min_fields=3)


@pytest.fixture
def landing(tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    return landing_dir


def repaired(spark, landing_dir):
    destination = Destination(str(landing_dir.parent / "output"))
    return sorted_rows(
        repair_arriving_files(
            spark, str(landing_dir), destination, 1 << 20, RULES
        ).finish()
    )


def test_repairs_records_across_chunk_boundaries(spark, landing):
    # A byte order mark followed by synthetic records, each split across two lines.
    (landing / "large.csv").write_text(
        "".join(f"{n},torn\r\nhere,end\n" for n in range(3000)), "utf-8-sig"
    )
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 5000)
    assert repaired(session, landing) == [
        ("large.csv", 2 * n + 1, 2, f"{n},torn<br>here,end") for n in range(3000)
    ]


def test_file_names_are_not_globbed_and_empty_files_yield_no_rows(spark, landing):
    (landing / "empty.csv").touch()
    assert repaired(spark, landing) == []
    (landing / "a0.csv").write_text("x,y,z\n")
    existing_rows = repaired(spark, landing)
    file_names = sorted(["a 1%20+.csv", "a*.csv", "a1.csv", "a[1].csv", "a{1,2}.csv"])
    for name in file_names:
        (landing / name).write_text("x,y,z\n")
    assert (
        repaired(spark, landing)
        == sorted(existing_rows + [(name, 1, 1, "x,y,z") for name in file_names])
        and existing_rows
    )
