"""Reference implementations of the queries in DuckDB SQL, over views named after the tables.

Each file is named after its query function. The statements favour clarity and correctness over
performance, and share no code with the Spark jobs; the tests compare the two.
A `${name}` placeholder expands to the contents of `steps/name.sql`.
"""

from importlib.resources import files
from string import Template

_SQL_DIR = files(__name__)


def expand_shared_steps(statement: str) -> str:
    """Recursively replace the `${name}` placeholders in `statement` with their shared SQL steps."""
    template = Template(statement)
    steps = {
        name: expand_shared_steps(
            _SQL_DIR.joinpath("steps", f"{name}.sql").read_text("utf-8").rstrip()
        )
        for name in template.get_identifiers()
    }
    return template.substitute(steps)


def load_query_sql(query_name: str) -> str:
    """Load the fully expanded SQL for the named query."""
    return expand_shared_steps(
        _SQL_DIR.joinpath(f"{query_name}.sql").read_text("utf-8")
    )


def list_sql_queries() -> list[str]:
    names = (file.name for file in _SQL_DIR.iterdir())
    return sorted(name.removesuffix(".sql") for name in names if name.endswith(".sql"))
