"""String normalization and formatting for names, SKUs and national IDs."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# All code points with the Unicode White_Space property. Spark's `trim` only removes spaces.
WHITE_SPACE = (
    " \t\n\x0b\x0c\r\x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009"
    "\u200a\u2028\u2029\u202f\u205f\u3000"
)

# 1 to 18 ASCII digits with an optional `.0` suffix and optional surrounding Unicode whitespace.
_DNI_PATTERN = r"(?U)\A\s*+(?=[0-9]{1,18}+(?:\.0)?\s*+\z)0*([0-9]+)"

# Lowercase accented Latin letters and their ASCII equivalents.
_ACCENTED = "áàâäãçéèêëíìîïñóòôöõúùûü"
_UNACCENTED = "aaaaaceeeeiiiinooooouuuu"


def strip_text(text: Column | str) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def is_filled(text: Column | str) -> Column:
    """Check whether the text contains a non-whitespace character. Null input returns null."""
    return F.rlike(text, F.lit(r"(?U)\S"))


def empty_to_null(text: Column | str) -> Column:
    return F.nullif(text, F.lit(""))


def normalize_sku(sku: Column | str) -> Column:
    """Convert a SKU to warehouse format (trimmed, uppercase, accents kept), or null if blank."""
    return F.upper(empty_to_null(strip_text(sku)))


def normalize_email(email: Column | str) -> Column:
    """Trim and lowercase an email address, returning null if it is blank."""
    return F.lower(empty_to_null(strip_text(email)))


def is_dni(text: Column | str) -> Column:
    """Check whether the text is a national ID. Cheaper than a null check on `normalize_dni`."""
    return F.rlike(text, F.lit(_DNI_PATTERN))


def normalize_dni(dni: Column | str) -> Column:
    """Normalize a national ID (DNI) to digits only, returning null if it is invalid.

    Strips whitespace, leading zeros and a trailing `.0`, because spreadsheets convert IDs to
    numbers and back.
    """
    return empty_to_null(F.regexp_extract(dni, _DNI_PATTERN, 1))


def normalize_name(name: Column | str) -> Column:
    """Lowercase a name and strip accents, spaces and punctuation. An empty result becomes null."""
    unaccented = F.translate(F.lower(name), _ACCENTED, _UNACCENTED)
    return empty_to_null(F.regexp_replace(unaccented, r"[^\p{L}\p{N}]+", ""))


def map_codes(code: Column | str, mapping: Mapping[str, str]) -> Column:
    """Look up a code in `mapping` by exact match, returning null for unmapped codes."""
    pairs = [F.lit(item) for pair in mapping.items() for item in pair]
    return F.try_element_at(F.create_map(*pairs), code)


def build_sku(product: Column | str, color: Column | str, size: Column | str) -> Column:
    """Build the internal SKU from uppercase three-letter product and colour prefixes and the size.

    Returns null if any part is null.
    """
    product_part, color_part = (
        F.upper(F.substring(name, 1, 3)) for name in (product, color)
    )
    return F.concat(product_part, F.lit("-"), color_part, F.lit("-"), size)


def format_text(template: str, *values: Column | str) -> Column:
    """Fill the template's `{}` placeholders in order, returning null if any value is null."""
    prefix, *literals = template.split("{}")
    parts = [F.lit(prefix)]
    for value, literal in zip(values, literals, strict=True):
        parts += [value, F.lit(literal)]
    return F.concat(*parts)
