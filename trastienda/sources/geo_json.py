"""Extract place names from the saved JSON responses of a geography service."""

from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trastienda.functions.rules import first_failed_label
from trastienda.schemas.stored import LOCALITIES, PROVINCES
from trastienda.session import set_defaults

# A response's `recurso` is both the key of the array in its body and the target table name.
_RESOURCES = (PROVINCES, LOCALITIES)


def with_place_names(responses_df: DataFrame) -> DataFrame:
    """Add each response's valid place `names`, and a rejection `reason` for invalid responses.

    A valid name is a non-empty JSON string within the target column's maximum length. If an
    object has duplicate keys, the last value is used.
    """
    set_defaults(
        responses_df.sparkSession, {"spark.sql.variant.allowDuplicateKeys": "true"}
    )
    # The parser ignores trailing content after a JSON document. To detect it, wrap the body in an
    # array, followed by a random sentinel that the body can't contain.
    sentinel = uuid4().hex
    wrapped_json = F.try_parse_json(
        F.concat(F.lit("["), "cuerpo", F.lit(f',"{sentinel}"]'))
    )
    is_fully_parsed = F.get("_enclosed", 1).cast("string") == sentinel
    resource = F.col("recurso")
    document = F.col("_document")
    name_arrays = [
        F.when(
            resource == table.name,
            _extract_names(document, table.name, table["nombre"].max_length),
        )
        for table in _RESOURCES
    ]
    reason = first_failed_label(
        {
            "unknown_resource": resource.isin([table.name for table in _RESOURCES]),
            "invalid_json": document.isNotNull(),
            "no_list": F.isnotnull("names"),
        }
    )
    return (
        responses_df.withColumn("_enclosed", wrapped_json.cast("array<variant>"))
        .withColumn("_document", F.when(is_fully_parsed, F.get("_enclosed", 0)))
        .withColumn("names", F.coalesce(*name_arrays))
        .withColumn("reason", reason)
        .drop("_enclosed", "_document")
    )


def _extract_names(document: Column, array_key: str, max_length: int) -> Column:
    entries = F.try_variant_get(document, f"$.{array_key}", "array<variant>")
    values = F.transform(
        entries, lambda entry: F.try_variant_get(entry, "$.nombre", "variant")
    )
    strings = F.filter(values, lambda value: F.schema_of_variant(value) == "STRING")
    return F.filter(
        strings.cast("array<string>"),
        lambda name: F.length(name).between(1, max_length),
    )
