"""Build the DuckDB statements in the ``*_sql`` modules, which tests use as reference implementations."""

# Regex character class contents for Unicode whitespace, substituted for the placeholder in ``[<space>]``.
_WHITESPACE_CHARS = r"\t-\r\x85\p{Z}"


def statement(select: str, **ctes: str) -> str:
    """Prepend ``ctes`` to ``select`` as named common table expressions and expand ``<space>`` placeholders."""
    cte_sql = ",\n".join(f"{name} AS ({query})" for name, query in ctes.items())
    return (f"WITH {cte_sql}\n{select}" if ctes else select).replace(
        "<space>", _WHITESPACE_CHARS
    )
