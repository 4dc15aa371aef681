"""Reference implementations in plain DuckDB SQL that tests compare query results against.

Each ``<name>.sql`` is located next to the code it specifies and uses the simplest approach: all pairs instead
of grid cells, full windows instead of slices. A statement can read the raw tables, reference any other
statement by name, and use the macros defined below.
"""

import re
from dataclasses import dataclass
from pathlib import Path


def _ecef_exprs(lat: str, lon: str) -> tuple[str, str, str]:
    normal_radius = (
        f"6378137 / sqrt(1 - 6.6943799901413165e-3 * sin(radians({lat})) ^ 2)"
    )
    return (
        f"{normal_radius} * cos(radians({lat})) * cos(radians({lon}))",
        f"{normal_radius} * cos(radians({lat})) * sin(radians({lon}))",
        f"{normal_radius} * (1 - 6.6943799901413165e-3) * sin(radians({lat}))",
    )


_SQUARED_CHORD_EXPR = " + ".join(
    f"({a} - {b}) ^ 2"
    for a, b in zip(_ecef_exprs("{0}", "{1}"), _ecef_exprs("{2}", "{3}"))
)
_SQL_MACROS = {
    "valid_position": "coalesce(abs({0}) <= 90 AND abs({1}) <= 180, false)",
    "geodesic_m": f"(12742017.6 * asin(least(sqrt({_SQUARED_CHORD_EXPR}) / 12742017.6, 1)))",
    "beds_needed": "CASE {0} WHEN 2 THEN 3 WHEN 3 THEN 5 WHEN 4 THEN 10 ELSE 1 END",
    "utc": "make_timestamp(epoch_us({0}))",
    "seconds_between": "((epoch_us({1}) - epoch_us({0})) / 1e6)",
    "clock_time": (
        r"CASE WHEN regexp_full_match({0}, '\d{{4}}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?')"
        " THEN try_cast(left({0}, 26) AS TIMESTAMP) END"
    ),
}


@dataclass(frozen=True)
class Specs:
    """A registry of reference SQL statements, keyed by name."""

    statements: dict[str, str]

    @classmethod
    def load(cls, *extra_dirs: Path) -> "Specs":
        """Load the SQL statements from this package and from ``extra_dirs``."""
        sql_files = (
            file
            for directory in (Path(__file__).parent, *extra_dirs)
            for file in sorted(directory.rglob("*.sql"))
        )
        return cls({file.stem: file.read_text(encoding="utf-8") for file in sql_files})

    def __contains__(self, name: str) -> bool:
        return name in self.statements

    def sql(self, name: str) -> str:
        """Build a self-contained query for ``name``, with its dependencies as CTEs and macros expanded."""
        ctes = ",\n".join(
            f"{cte_name} AS MATERIALIZED (\n{self.statements[cte_name]})"
            for cte_name in self._needed(name)
        )
        return re.sub(
            rf"\b({'|'.join(_SQL_MACROS)})\(([^()]*)\)",
            lambda match: _SQL_MACROS[match[1]].format(*match[2].split(", ")),
            f"WITH {ctes}\nSELECT * FROM {name}",
        )

    def _needed(self, name: str) -> list[str]:
        direct_deps = [
            table
            for table in re.findall(r"\b(?:FROM|JOIN) (\w+)", self.statements[name])
            if table in self
        ]
        return list(
            dict.fromkeys(
                [*(dep for table in direct_deps for dep in self._needed(table)), name]
            )
        )
