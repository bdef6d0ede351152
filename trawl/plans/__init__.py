"""Jobs: each reads the capture tables under a base folder and returns a DataFrame.

Some jobs have a plain-SQL statement of their result next to them
(``*.sql``), written for DuckDB over the same tables; tests compare the
two.
"""

from __future__ import annotations

import pkgutil


def sql_text(name: str) -> str:
    """The SQL statement stored beside the jobs as ``<name>.sql``."""
    return pkgutil.get_data(__name__, f"{name}.sql").decode()  # also works from a zipped package
