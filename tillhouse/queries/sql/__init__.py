"""Expected results of the entry points, implemented independently in DuckDB SQL for the tests.

Each file is named after an entry point and reads the feed tables as views of the same names.
Surrogate keys and free-form messages may vary, so the files omit those columns. An
`-- include <name>` directive is replaced with the contents of the named file.
"""

import re
from importlib.resources import files


def build_expected_sql(name: str) -> str:
    """Build the complete SQL query for an entry point's expected result."""
    return prepend_shared_ctes(_read_sql(name))


def prepend_shared_ctes(statement: str) -> str:
    """Prefix a statement with the CTEs shared by all files, such as `lines`."""
    return f"{_read_sql('shared_relations')}\nSELECT * FROM (\n{statement}\n)"


def _read_sql(name: str) -> str:
    sql = files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(r"-- include (\w+)", lambda match: _read_sql(match[1]), sql)
