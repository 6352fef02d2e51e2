"""Quoting and escaping for SQL identifiers and string literals."""


def identifier(*parts: str) -> str:
    """Build an optionally qualified SQL identifier, quoting each part with backticks."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def literal(text: str) -> str:
    """Escape and quote `text` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
