"""Reference SQL for validating query results against DuckDB.

Each query's SQL is stored in ``<query>.sql`` next to its module and reads views named after the
input tables. Placeholders such as ``$entities`` expand to shared SQL fragments, and calls such as
``$count(price)`` expand to the string-parsing macros defined below.
"""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent

SHARED_SQL = {
    "entities": _PACKAGE_DIR / "model" / "entities.sql",
    "listings": _PACKAGE_DIR / "sources" / "listings.sql",
    "delivery": _PACKAGE_DIR / "sources" / "delivery.sql",
    "model_counts": _PACKAGE_DIR / "plans" / "mart" / "mart_rebuild.sql",
    "studio_web": _PACKAGE_DIR / "plans" / "networks" / "studio_web.sql",
}

SQL_MACROS = {
    "trim": "trim(coalesce({0}, ''), ' ' || chr(9) || chr(10) || chr(13))",
    "is_number": r"regexp_full_match($trim({0}), '[+-]?[0-9]+(\.[0-9]+)?')",
    "integer": """if(regexp_full_match($trim({0}), '[+-]?[0-9]+'),
        try_cast($trim({0}) AS BIGINT), NULL)""",
    "count": "if($integer({0}) >= 0, $integer({0}), NULL)",
    "count0": "coalesce($count({0}), 0)",
    "number": "if($is_number({0}), try_cast($trim({0}) AS DOUBLE), NULL)",
    "decimal": "if($is_number({0}), try_cast($trim({0}) AS DECIMAL({1}, {2})), NULL)",
    "title_key": """trim(regexp_replace(
        regexp_replace(lower(coalesce({0}, '')), '[™®©]', '', 'g'), '[^a-z0-9]+', ' ', 'g'))""",
    "name_key": """translate(
        lower($trim({0})), 'àáâãäåçèéêëìíîïñòóôõöùúûüýÿ', 'aaaaaaceeeeiiiinooooouuuuyy')""",
    "list": "[$trim(part) FOR part IN string_split(coalesce({0}, ''), ',') IF $trim(part) <> '']",
    "unwrap": """trim({0}, ' []''"' || chr(9) || chr(10) || chr(13))""",
    "language_list": """[$unwrap(part)
        FOR part IN string_split(coalesce({0}, ''), ',') IF $unwrap(part) <> '']""",
    "keys": "list_sort(list_distinct([$name_key(spelt) FOR spelt IN $list({0})]))",
    "array_keys": """list_sort(list_distinct(
        [$name_key(spelt) FOR spelt IN {0} IF $trim(spelt) <> '']))""",
    "date": """if(
        regexp_full_match($trim({0}),
            '([A-Za-z]+ [0-9]{{1,2}}|[0-9]{{1,2}} [A-Za-z]{{3}}), [0-9]{{4}}'
            || '|[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND NOT contains({0}, '0000'),
        try_strptime($trim({0}), ['%b %d, %Y', '%d %b, %Y', '%B %d, %Y', '%Y-%m-%d'])::DATE,
        NULL)""",
    "period": """if($integer({0}) BETWEEN 2000 AND 2100 AND $integer({1}) BETWEEN 1 AND 12,
        make_date($integer({0}), $integer({1}), 1), NULL)""",
}

_PLACEHOLDER = re.compile(r"\$([a-z]\w*)(?:\(([\w., ]+)\))?")


def expected_sql(query: Callable) -> str:
    """Return the fully expanded reference SQL for a query."""
    return _expand_placeholders(_sql_path(query))


def has_expected_sql(query: Callable) -> bool:
    """Return whether a query has reference SQL. Approximate queries and ML models have none."""
    return _sql_path(query).exists()


def _sql_path(query: Callable) -> Path:
    return Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql")


def _expand_placeholders(source: Path | str) -> str:
    def expand_match(match: re.Match) -> str:
        name, arguments = match.groups()
        if arguments is None:
            return _expand_placeholders(SHARED_SQL[name])
        return _expand_placeholders(SQL_MACROS[name].format(*arguments.split(", ")))

    template = (
        source.read_text(encoding="utf-8") if isinstance(source, Path) else source
    )
    return _PLACEHOLDER.sub(expand_match, template)
