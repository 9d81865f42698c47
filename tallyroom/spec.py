"""Table definitions: typed columns and the constraints that new rows must satisfy.

Parquet does not enforce key or check constraints, so a definition is only metadata. Readers derive their schemas
from it, the catalog its DDL, and ``operators.rules`` the validation checks that it runs as Spark jobs.
"""

import re
from dataclasses import dataclass
from decimal import Decimal


@dataclass(frozen=True)
class Field:
    """A column definition. Nulls satisfy every constraint except ``required``."""

    name: str
    type: str
    required: bool = False
    max_length: int | None = None
    default: bool | int | str | Decimal | None = None
    check: str | None = None
    allowed: tuple[str, ...] = ()
    unique_ignoring_case: bool = False
    parent: "Table | None" = None

    @property
    def declared_type(self) -> str:
        return f"varchar({self.max_length})" if self.max_length else self.type

    @property
    def max_whole_digits(self) -> int | None:
        """The maximum number of integer digits in a decimal (precision minus scale); None for other types."""
        match = re.fullmatch(r"decimal\((\d+), *(\d+)\)", self.type)
        return int(match[1]) - int(match[2]) if match else None


@dataclass(frozen=True)
class Table:
    """A table definition. ``indexed`` lists the commonly filtered columns, lowest cardinality first."""

    name: str
    fields: tuple[Field, ...]
    key: str | None = None
    indexed: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def schema(self) -> str:
        return ", ".join(f"`{field.name}` {field.type}" for field in self.fields)

    @property
    def foreign_keys(self) -> list[Field]:
        return [field for field in self.fields if field.parent]
