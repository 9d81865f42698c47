"""CSV parsing expressions in DuckDB SQL, for the reference queries that define the CSV jobs' expected output."""

_FIELD_PATTERN = '"(?:[^"]|"")*"|[^",][^,]*|'


def split_fields_sql(record: str) -> str:
    """Build SQL that splits a record into a list of unquoted fields, or returns null if its quoting is invalid."""
    return f"""CASE WHEN regexp_full_match({record} || ',', '(?:(?:{_FIELD_PATTERN}),)+') THEN list_transform(
        regexp_extract_all({record} || ',', '({_FIELD_PATTERN}),', 1),
        lambda f: CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END) END"""


def cast_field_sql(text: str, data_type: str) -> str:
    """Build SQL that casts a field's text to the given type, or returns null if it cannot be parsed."""
    if data_type == "string":
        return text
    if data_type == "date":
        return f"""CASE WHEN regexp_full_match({text}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}')
            AND {text} NOT LIKE '%/0000' THEN try_strptime({text}, '%m/%d/%Y')::DATE END"""
    if data_type == "double":
        return f"""CASE WHEN regexp_full_match({text}, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
            AND isfinite(TRY_CAST({text} AS DOUBLE)) THEN TRY_CAST({text} AS DOUBLE) END"""
    return f"CASE WHEN regexp_full_match({text}, '[+-]?[0-9]+') THEN TRY_CAST({text} AS {data_type}) END"
