"""DuckDB SQL reference implementations of the queries, used by tests to verify the Spark plans.

The statements favour clarity over performance, so they join and sort freely. A statement may use
the source tables, the CTEs defined in ``populations.sql`` and the macros below.
"""

import re
from importlib.resources import files

from reviewlens.vocabulary import CATEGORY_RULES, LABELS, LEXICON

_PLANS_PACKAGE = "reviewlens.plans"
_POPULATIONS_SQL_NAME = "populations"
_WHITESPACE_PATTERN = r"[\pZ\t-\r\x1c-\x1f\x85]"
_TIMESTAMP_PATTERN = (
    r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(Z|[+-]\d\d:[0-5]\d)"
)


def _build_match_predicate(*terms: str) -> str:
    patterns = (
        re.sub(
            r"\w+",
            r"(?i:\g<0>)",
            term.lower().replace("dependencies", "dependenc").rstrip("*"),
        )
        .replace("*", r"[\pL\pN_]*")
        .replace(" ", f"{_WHITESPACE_PATTERN}+")
        .replace("cleanup)", r"cleanup)([^\pL\pN_]|$)")
        for term in terms
    )
    return rf"regexp_matches(@, '(^|[^\pL\pN_])({'|'.join(patterns)})')"


# Single-argument macros; ``@`` is the placeholder for the column.
_SQL_MACROS = {
    "strip": f"regexp_replace(coalesce(@, ''), '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')",
    "one_line": f"trim(regexp_replace(@, '{_WHITESPACE_PATTERN}+', ' ', 'g'), ' ')",
    "instant": (
        f"if(regexp_full_match(@, '{_TIMESTAMP_PATTERN}') AND @ NOT LIKE '0000%', "
        "timezone('UTC', try_cast(@ AS TIMESTAMPTZ)), NULL)"
    ),
    "matching_labels": "concat_ws(';', {})".format(
        ", ".join(
            f"if({_build_match_predicate(label)}, '{label}', NULL)" for label in LABELS
        )
    ),
    "first_category": "CASE {} ELSE 'Autre' END".format(
        " ".join(
            f"WHEN {_build_match_predicate(*terms)} THEN '{name}'"
            for name, terms in CATEGORY_RULES.items()
        )
    ),
}


def list_statement_names() -> list[str]:
    """Return the sorted names of the queries that have a SQL statement."""
    names = (
        entry.name for entry in files(__name__).iterdir() if entry.name.endswith(".sql")
    )
    return sorted(
        {name.removesuffix(".sql") for name in names} - {_POPULATIONS_SQL_NAME}
    )


def load_statement(name: str, package: str = _PLANS_PACKAGE) -> str:
    """Load the named statement from a package's ``sql`` folder and expand it."""
    return expand_statement(_read_sql_file(name, package))


def expand_statement(query: str) -> str:
    """Prepend the lexicon and shared population CTEs to a query and expand the macros."""
    lexicon = ", ".join(repr(tuple(keyword)) for keyword in LEXICON)
    statement = (
        f"WITH lexicon(label, category, type) AS (VALUES {lexicon}),\n"
        f"{_read_sql_file(_POPULATIONS_SQL_NAME)}SELECT * FROM (\n{query})"
    )
    macro_pattern = rf"\b({'|'.join(_SQL_MACROS)})\(([\w.]+)\)"
    return re.sub(
        macro_pattern,
        lambda match: _SQL_MACROS[match[1]].replace("@", match[2]),
        statement,
    )


def _read_sql_file(name: str, package: str = _PLANS_PACKAGE) -> str:
    return (files(package) / "sql" / f"{name}.sql").read_text(encoding="utf-8")
