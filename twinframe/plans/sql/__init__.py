"""DuckDB reference queries that define each job's expected output over the landing tables.

The jobs never run these queries. Each job module has a directory with one file per job whose result
can be reproduced exactly in SQL. The queries use the CTEs in `documents.sql` and `terms.sql`.
"""

from importlib.resources import files
from string import Template

_SOURCES = ("twin", "link", "reading", "body", "item")


def statements() -> dict[str, str]:
    """Return the reference queries as self-contained SQL statements, keyed by job name."""
    sql_dir = files(__name__)
    documents_template = Template(sql_dir.joinpath("documents.sql").read_text("utf-8"))
    shared_ctes = Template(
        sql_dir.joinpath("terms.sql").read_text("utf-8")
    ).safe_substitute(
        {
            f"{source}_documents": documents_template.safe_substitute(source=source)
            for source in _SOURCES
        }
    )
    return {
        file.name.removesuffix(
            ".sql"
        ): f"{shared_ctes}SELECT * FROM (\n{file.read_text('utf-8')})"
        for module_dir in sql_dir.iterdir()
        if module_dir.is_dir()
        for file in module_dir.iterdir()
        if file.name.endswith(".sql")
    }
