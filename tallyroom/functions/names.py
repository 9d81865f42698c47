"""Helpers for user-supplied column names."""


def quoted(name: str) -> str:
    """Quote a name as a SQL identifier so that dots, spaces and backticks are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def make_unique_column_name(candidate: str, *existing_names: str) -> str:
    """Return a temporary column name that does not collide with any existing name, ignoring case."""
    lowercase_names = {name.lower() for name in existing_names}
    while candidate.lower() in lowercase_names:
        candidate += "_"
    return candidate
