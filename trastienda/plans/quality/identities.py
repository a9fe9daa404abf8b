"""Entity resolution: link customer records that belong to the same person or household."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trastienda.functions.rules import all_not_null
from trastienda.functions.text import normalize_name, normalize_dni, normalize_email
from trastienda.operators.components import connected_components, build_star_edges
from trastienda.operators.frames import union_all
from trastienda.operators.lookups import lookup
from trastienda.operators.spelling import remove_character_at
from trastienda.schemas.raw import CUSTOMER_SHEET
from trastienda.schemas.stored import CUSTOMERS
from trastienda.sources.scratch import materialize
from trastienda.sources.tables import Tables

# An email shared by more DNIs (national ids) than this is treated as a placeholder.
MAX_DNIS_PER_EMAIL = 10

# Records match if they agree on every field of a rule, or have equal names and near-equal DNIs.
# A single field is never enough: a mistyped DNI can be someone else's, families share an email
# address, and different people can have the same name.
_MATCH_RULES = (
    ("names", "birth_date"),
    ("names", "email"),
    ("dni", "birth_date"),
    ("dni", "email"),
    ("dni", "first"),
    ("dni", "names"),
    ("email", "birth_date", "first"),
)


def _email_usage(records: DataFrame) -> DataFrame:
    """Return the distinct DNI count (`dnis`) and minimum DNI (`lowest`) for each email."""
    email_dni_pairs = records.select("email", "dni").dropna().distinct()
    return email_dni_pairs.groupBy("email").agg(
        F.count("*").alias("dnis"), F.min("dni").alias("lowest")
    )


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group DNIs that are linked by shared email addresses.

    Links are transitive. Returns each DNI with its group's size and minimum DNI. An unlinked DNI
    forms a group of one.
    """
    tables = Tables(spark, data_dir)
    email = normalize_email("email").alias("email")
    stored_customers = tables.read(CUSTOMERS).select("dni", email)
    incoming_customers = tables.read(CUSTOMER_SHEET).select(
        normalize_dni("dni").alias("dni"), email
    )
    records = stored_customers.unionByName(incoming_customers).filter("dni IS NOT NULL")

    shared_emails = _email_usage(records).filter(
        F.col("dnis").between(2, MAX_DNIS_PER_EMAIL)
    )
    edges = lookup(records, shared_emails, "email", "inner").selectExpr(
        "dni AS a", "lowest AS b"
    )
    groups = connected_components(edges).withColumnRenamed("node", "dni")
    return (
        records.select("dni")
        .distinct()
        .join(groups, "dni", "left")
        .selectExpr(
            "dni",
            "coalesce(lowest, dni) AS group_dni",
            "coalesce(size, 1) AS group_size",
        )
    )


def _normalize_identity_fields(records: DataFrame) -> DataFrame:
    """Normalize DNIs, emails and names for matching, nulling invalid and placeholder emails."""
    normalized_dni = F.coalesce(
        normalize_dni("dni"), normalize_dni(F.translate("dni", ".- ", ""))
    )
    normalized = records.withColumns(
        {
            "given_dni": F.col("dni"),
            "dni": normalized_dni,
            "email": normalize_email("email"),
            "first": normalize_name("first_name"),
            "last": normalize_name("last_name"),
        }
    )
    placeholders = (
        _email_usage(normalized)
        .filter(F.col("dnis") > MAX_DNIS_PER_EMAIL)
        .drop("lowest")
    )
    valid_email = F.when(
        F.isnull("dnis") & F.col("email").contains("@"), F.col("email")
    )
    # Sort the names, because first and last names are sometimes swapped on entry.
    names = F.when(
        all_not_null("first", "last"), F.sort_array(F.array("first", "last"))
    )
    return lookup(normalized, placeholders, "email").withColumns(
        {"email": valid_email, "names": names}
    )


def _build_match_keys(normalized: DataFrame) -> DataFrame:
    """Pair each record's `node` with its match keys. Records sharing a key are the same person."""

    def build_key(rule: str, *columns: Column | str) -> Column:
        # Use two hashes, because 64 bits alone would collide among billions of keys.
        hash_inputs = [F.lit(rule), *columns]
        hashes = F.struct(
            F.xxhash64(*hash_inputs).alias("key"), F.hash(*hash_inputs).alias("check")
        )
        return F.when(all_not_null(*columns), hashes)

    exact_keys = F.array(
        *(build_key(" ".join(fields), *fields) for fields in _MATCH_RULES)
    )
    name_groups = normalized.groupBy("names").agg(
        (F.min("dni") != F.max("dni")).alias("ids_differ")
    )
    fuzzy_candidates = lookup(
        normalized, name_groups.filter("ids_differ"), "names", "left_semi"
    )
    # DNIs that differ by a wrong or missing digit, or an adjacent swap, share a deletion variant.
    positions = F.explode(F.sequence(F.lit(1), F.length("dni") + 1))
    fuzzy_key = build_key(
        "near dni", "names", remove_character_at(F.col("dni"), F.col("place"))
    )
    keys = normalized.select("node", F.explode(exact_keys).alias("hashes")).unionByName(
        fuzzy_candidates.withColumn("place", positions).select(
            "node", fuzzy_key.alias("hashes")
        )
    )
    return keys.filter("hashes IS NOT NULL").select("node", "hashes.*")


def find_duplicate_people(records: DataFrame) -> DataFrame:
    """Return the records of people who appear under multiple DNIs or name spellings.

    `records` needs a unique numeric `node`, plus source, record_id, dni, first_name, last_name,
    birth_date and email. `person_source` and `person_id` identify a person by their first record,
    ordered by source and id. Records are linked by shared match keys, not pairwise comparison.
    """
    normalized = materialize(_normalize_identity_fields(records))
    components = connected_components(
        build_star_edges(_build_match_keys(normalized), ["key", "check"], "node")
    )
    linked_records = normalized.join(components, "node")
    people = linked_records.groupBy("lowest").agg(
        F.min(F.struct("source", "record_id")).alias("leader"),
        F.count_distinct(F.coalesce("dni", "given_dni", F.lit(""))).alias(
            "dni_variants"
        ),
        F.count_distinct(F.struct("first_name", "last_name")).alias("name_variants"),
    )
    duplicates = people.filter("dni_variants > 1 OR name_variants > 1")
    return lookup(linked_records, duplicates, "lowest", "inner").selectExpr(
        "leader.source AS person_source",
        "leader.record_id AS person_id",
        "source",
        "record_id",
        "given_dni AS dni",
        "first_name",
        "last_name",
        "birth_date",
        "size AS records",
        "dni_variants",
        "name_variants",
    )


def match_duplicate_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicates among stored and incoming customers that differ by a mistyped DNI or name."""
    tables = Tables(spark, data_dir)
    sources = (CUSTOMERS, CUSTOMER_SHEET)
    records = union_all(
        tables.read(table).selectExpr(
            f"{table.key} * {len(sources)} + {source_index} AS node",
            f"'{table.name}' AS source",
            f"{table.key} AS record_id",
            "dni",
            "nombre AS first_name",
            "apellido AS last_name",
            "fecha_nacimiento AS birth_date",
            "email",
        )
        for source_index, table in enumerate(sources)
    )
    return find_duplicate_people(records)
