"""Shared helpers for raw file formats: column resolution, type casting and row numbering."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trastienda.errors import InputError
from trastienda.functions.casts import cast_text
from trastienda.functions.rules import first_matching_label
from trastienda.operators.lookups import lookup
from trastienda.operators.ordered import accumulate, running_sum
from trastienda.schemas.model import TEXT, Table
from trastienda.sources.scratch import materialize

# Array column listing the optional columns missing from a row's source file. It distinguishes a
# missing column (e.g. a point of sale that exports no channel) from a null value in a single row.
ABSENT = "absent_columns"


@dataclass(frozen=True)
class RawInput:
    """A raw input split into parsed and malformed rows.

    Attributes:
        rows: Parsed rows, with the declared columns cast to their types, plus `ABSENT`.
        unreadable: Malformed rows, with `file`, `cells`, `reason` and, if declared, `seq`. None
            for typed formats.
    """

    rows: DataFrame
    unreadable: DataFrame | None = None

    def whole(self, input_name: str) -> DataFrame:
        """Return all rows, raising `InputError` if any are malformed to avoid partial results."""
        if self.unreadable is not None and (count := self.unreadable.count()):
            raise InputError(
                f"{count} rows of {input_name} are unreadable; mend or ingest it first"
            )
        return self.rows

    def with_unreadable(self, findings_df: DataFrame, *exprs: str) -> DataFrame:
        """Append one finding per malformed row to `findings_df`, built from SQL `exprs`."""
        if self.unreadable is None:
            return findings_df
        return findings_df.unionByName(
            self.unreadable.selectExpr(*exprs), allowMissingColumns=True
        )


def is_column_absent(df: DataFrame, column: str) -> Column:
    """Return a condition that is true if the row's source lacked the column, not just a value."""
    if ABSENT in df.columns:
        return F.array_contains(ABSENT, column)
    return F.lit(column not in df.columns)


def with_optional_columns(df: DataFrame, table: Table) -> DataFrame:
    """Add missing optional columns as nulls and list them in `ABSENT`."""
    if ABSENT in df.columns:
        return df
    missing_fields = [
        field
        for field in table.fields
        if field.optional and field.name not in df.columns
    ]
    null_columns = {
        field.name: F.lit(None).cast(field.type) for field in missing_fields
    }
    return df.withColumns(
        {**null_columns, ABSENT: F.lit(list(null_columns)).cast("array<string>")}
    )


def get_header_aliases(table: Table) -> dict[str, str]:
    """Map each accepted header to its canonical column name. Headers are matched in lowercase."""
    return {
        name: field.name
        for field in table.fields
        for name in (field.name, *field.aliases)
    }


def locate_columns(header: Sequence[str], table: Table, source: str) -> dict[str, int]:
    """Map declared columns to header positions. Raise `InputError` if a required one is missing."""
    aliases = get_header_aliases(table)
    positions: dict[str, int] = {}
    for position, header_name in enumerate(header):
        if name := aliases.get(header_name.strip().lower()):
            positions.setdefault(name, position)
    missing_columns = [
        f.name for f in table.fields if not f.optional and f.name not in positions
    ]
    if missing_columns:
        raise InputError(
            f"{source} lacks the required columns {', '.join(missing_columns)}"
        )
    return positions


def build_column_expressions(
    df: DataFrame, table: Table, source: str
) -> dict[str, str]:
    """Build SQL expressions that cast and rename each declared column present in a typed input."""
    source_columns = df.columns
    positions = locate_columns(source_columns, table, source)
    return {
        name: f"CAST(`{source_columns[positions[name]]}` AS {table[name].type.simpleString()}) AS {name}"
        for name in table.columns
        if name in positions
    }


def cast_cells(raw_df: DataFrame, table: Table) -> RawInput:
    """Cast string columns to their declared types and separate out malformed rows.

    `raw_df` must have the declared columns, `ABSENT`, the columns `add_row_numbers_by_file`
    requires, and `_ragged`, which holds the raw text of records with the wrong number of fields.
    """
    casts = {
        field.name: cast_text(F.col(field.name), field.type)
        for field in table.fields
        if field.type != TEXT
    }
    error_conditions = {"ragged_row": F.isnotnull("_ragged")}
    error_conditions.update(
        {f"unreadable:{n}": F.isnotnull(n) & F.isnull(f"_typed_{n}") for n in casts}
    )
    if "seq" in casts:
        error_conditions["missing:seq"] = F.isnull("seq") & ~is_column_absent(
            raw_df, "seq"
        )
    raw_record = F.coalesce("_ragged", F.to_json(F.struct(*table.columns)))
    parsed_df = materialize(
        raw_df.withColumns({f"_typed_{name}": value for name, value in casts.items()})
        .withColumn("reason", first_matching_label(error_conditions))
        .withColumn("cells", F.when(F.isnotnull("reason"), raw_record))
        .drop("_ragged", *casts)
        .withColumnsRenamed({f"_typed_{name}": name for name in casts})
    )
    needs_seq = (
        "seq" in casts
        and not parsed_df.filter(is_column_absent(parsed_df, "seq")).isEmpty()
    )
    parsed_df = parsed_df.withColumn("file", F.col("_file"))
    numbered_df = add_row_numbers_by_file(parsed_df, "seq") if needs_seq else parsed_df
    error_columns = ["file", "cells", "reason", *(["seq"] if "seq" in casts else [])]
    return RawInput(
        rows=numbered_df.filter("reason IS NULL").select(*table.columns, ABSENT),
        unreadable=numbered_df.filter("reason IS NOT NULL").select(error_columns),
    )


def get_scan_position_columns() -> list[Column]:
    """Return the position columns required by `add_row_numbers_by_file`.

    Select them directly on the file scan, then materialize the result.
    """
    return [
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_row"),
    ]


def add_row_numbers_by_file(df: DataFrame, output_column: str) -> DataFrame:
    """Number materialized rows from 1, ordered by file path and position within the file.

    `_row` is consecutive within each `_file` and `_block`, so only one summary row per block
    needs ordering, which avoids a global sort.
    """
    blocks_df = materialize(
        df.groupBy("_file", "_block").agg(
            F.count("*").alias("size"), F.max("_row").alias("last")
        )
    )
    offsets_df = accumulate(
        blocks_df, [], ["_file", "_block"], end=running_sum("size")
    ).selectExpr("_file", "_block", "`end` - `last` AS _shift")
    joined_df = lookup(df, offsets_df, ["_file", "_block"], "inner")
    numbered_df = joined_df.withColumn(output_column, F.col("_row") + F.col("_shift"))
    return numbered_df.drop("_file", "_block", "_row", "_shift")
