"""The results of the jobs, stated a second time in DuckDB SQL so that tests can compare the two.

The statements favour plainness over speed. Each reads the data folder's tables as views. `{{name}}`
stands for the statement in `name.sql`; a `WITH` clause named after a table feeds it other rows.
"""

import re
from importlib.resources import files


def load_expected_sql(name: str) -> str:
    """The statement `name`, with the statements that it builds on filled in."""
    text = files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda used: f"(\n{load_expected_sql(used[1])})", text
    )
