"""Types for declaring table schemas and their constraints."""

from collections.abc import Callable
from copy import copy
from dataclasses import dataclass
from enum import Enum

from pyspark.sql import Column, DataFrame
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ID = LongType()
COUNT = LongType()
INT = IntegerType()
TEXT = StringType()
FLAG = BooleanType()
DATE = DateType()
TIME = TimestampNTZType()
MONEY = DecimalType(12, 2)
RAW_AMOUNT = DecimalType(16, 4)
RAW_COUNT = DecimalType(8, 2)
STAGED_AMOUNT = DecimalType(18, 2)
LEDGER_AMOUNT = DecimalType(10, 2)
TOTAL = DecimalType(38, 2)
UNROUNDED_TOTAL = DecimalType(38, 4)

Rule = Callable[[Column], Column]


class LoadTimeDefault(Enum):
    """Defaults that depend on when a load runs."""

    NOW = "now"
    TODAY = "today"


@dataclass(frozen=True)
class Field:
    """A column and its constraints.

    Attributes:
        required: Whether values must be non-null.
        unique: Whether non-null values must be unique.
        max_length: Maximum string length, in code points.
        stored_as: Narrower decimal type that a raw amount must fit when stored.
        parent: Table whose `id` this column references.
        key_name: Name of the foreign key, if it was added to an existing table.
        cascades: Whether the row belongs to its parent row and is deleted with it.
        rule: Check constraint on the value. As in SQL, nulls pass.
        default: Value used for batches that omit the column.
        optional: Whether input files may omit the column.
        aliases: Alternative column names accepted in input files.
    """

    name: str
    type: DataType
    required: bool = False
    unique: bool = False
    max_length: int | None = None
    stored_as: DecimalType | None = None
    parent: str | None = None
    key_name: str | None = None
    cascades: bool = False
    rule: Rule | None = None
    default: str | int | LoadTimeDefault | None = None
    optional: bool = False
    aliases: tuple[str, ...] = ()


class Table:
    """A table definition with a name and ordered fields. The first field identifies rows in reports.

    Attributes:
        dated_by: Column used to partition by month. Line tables specify their header's column.
        bucketed_by: Business key used to hash a dimension's rows into buckets.
        snapshot_name: Name of the table in a snapshot.
        merge: Merge-on-read function for tables that are appended to with partial rows.
    """

    def __init__(
        self,
        name: str,
        *fields: Field,
        dated_by: str | None = None,
        bucketed_by: str | None = None,
        snapshot_name: str | None = None,
        merge: Callable[[DataFrame], DataFrame] | None = None,
    ):
        self.name = name
        self.fields = fields
        self.dated_by = dated_by
        self.bucketed_by = bucketed_by
        self.snapshot_name = snapshot_name or name
        self.merge = merge

    def __repr__(self) -> str:
        return f"Table({self.name})"

    def __getitem__(self, name: str) -> Field:
        return {field.name: field for field in self.fields}[name]

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def id_columns(self) -> list[str]:
        """The `id` column and any cascading foreign key columns."""
        return [
            field.name for field in self.fields if field.name == "id" or field.cascades
        ]

    @property
    def parents(self) -> list[str]:
        return [field.parent for field in self.fields if field.parent]

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(field.name, field.type) for field in self.fields]
        )

    @property
    def header_link(self) -> Field:
        """The foreign key field from a line table to its header table."""
        return next(field for field in self.fields if field.cascades)

    def with_fields(self, *fields: Field) -> "Table":
        new_table = copy(self)
        new_table.fields = fields
        return new_table

    def without(self, *names: str) -> "Table":
        return self.with_fields(
            *(field for field in self.fields if field.name not in names)
        )
