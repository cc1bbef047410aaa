"""Reference implementations of the queries in DuckDB SQL.

Each package stores its query definitions in its ``sql`` folder, one file per query. They are
written for clarity rather than scale, and the tests validate every query against its definition.
A file declares its dependencies in a ``-- uses:`` line and then references them as tables.
"""

import re
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.*)$", re.MULTILINE)


class SqlDefinitions:
    """Registry of the SQL files in this library and any additional folders, keyed by name."""

    def __init__(self, *folders: Path) -> None:
        self._files = {
            file.stem: file
            for folder in (Path(__file__).parent, *folders)
            for file in folder.rglob("*.sql")
        }

    def __contains__(self, name: str) -> bool:
        return name in self._files

    def statement(self, name: str) -> str:
        """Build a self-contained SQL statement over views named after the source tables.

        Dependencies are prepended as CTEs in the order listed. An aliased dependency, such as
        ``current_headers as journal_entry``, shadows that table in everything that follows it.
        """
        sql = self._files[name].read_text(encoding="utf-8")
        ctes = []
        for line in _USES_PATTERN.findall(sql):
            for dependency in line.split(", "):
                dependency_name, _, alias = dependency.partition(" as ")
                ctes.append(
                    f"{alias or dependency_name} AS (\n{self.statement(dependency_name)})"
                )
        return f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{sql})" if ctes else sql
