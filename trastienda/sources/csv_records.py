"""Split CSV files with multiline quoted values into records in parallel.

A task that starts mid-file can't tell whether it is inside a quoted value. It is if and only if an
odd number of quotes precede it, which a running sum over the file's lines determines.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trastienda.operators.ordered import OrderedGroups, running_sum
from trastienda.sources import files
from trastienda.sources.cells import get_scan_position_columns
from trastienda.sources.scratch import materialize

# RFC 4180 syntax: quotes either enclose a whole field or are escaped by doubling inside one.
_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",\r]*+)'
_RECORD_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\r?\z"


def count_quotes(column: str) -> Column:
    return F.octet_length(column) - F.octet_length(F.replace(column, F.lit('"')))


def split_records(
    spark: SparkSession, uris: Sequence[str]
) -> tuple[DataFrame, list[str]]:
    """Return each data record's normalized text (`record`), raw text (`as_given`) and position.

    Counting quotes requires valid RFC 4180 quoting. Files that violate it are excluded, and their
    URIs are returned separately to be parsed sequentially.
    """
    scan_df = spark.read.text([files.literal_path(uri) for uri in uris], lineSep="\n")
    quote_count = count_quotes("value").alias("quotes")
    lines_df = materialize(
        scan_df.select("value", quote_count, *get_scan_position_columns())
    )
    file_groups = OrderedGroups(lines_df, ["_file"], ["_block", "_row"])

    starts_in_quotes = F.expr("(so_far - quotes) % 2 = 1")
    ends_in_quotes = F.expr("so_far % 2 = 1")
    balanced_line = F.concat_ws(
        "", F.when(starts_in_quotes, '"'), "value", F.when(ends_in_quotes, '"')
    )
    flagged_df = materialize(
        file_groups.accumulate(lines_df, so_far=running_sum("quotes")).withColumns(
            {
                "is_first": ~starts_in_quotes,
                "is_regular": balanced_line.rlike(_RECORD_PATTERN),
            }
        )
    )
    has_valid_quoting = F.bool_and("is_regular") & (F.sum("quotes") % 2 == 0)
    file_validity_df = flagged_df.groupBy("_file").agg(
        has_valid_quoting.alias("is_sound")
    )
    malformed_uris = [
        uri for uri, _ in file_validity_df.filter("NOT is_sound").collect()
    ]

    is_blank = F.col("is_first") & F.col("value").rlike(r"\A\r?\z")
    valid_df = flagged_df.filter(~is_blank & ~F.col("_file").isin(malformed_uris))
    numbered_df = file_groups.accumulate(
        valid_df, number=running_sum(F.col("is_first").cast("long"))
    )
    record_lines = F.sort_array(F.collect_list(F.struct("_block", "_row", "value")))[
        "value"
    ]
    records_df = numbered_df.groupBy("_file", "number").agg(
        F.array_join(record_lines, "\n").alias("text")
    )
    # Match Spark's reader: in CRLF-terminated records, it also converts embedded CRLF to LF.
    text = F.col("text")
    record = F.when(
        text.endswith("\r"), F.regexp_replace(text, r"\r(?=\n|\z)", "")
    ).otherwise(text)
    position_columns = (
        "_file",
        F.lit(0).cast("long").alias("_block"),
        F.col("number").alias("_row"),
    )
    text_columns = record.alias("record"), F.regexp_replace(text, r"\r\z", "").alias(
        "as_given"
    )
    return (
        records_df.filter("number > 1").select(*text_columns, *position_columns),
        malformed_uris,
    )
