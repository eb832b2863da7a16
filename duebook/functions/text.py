"""Text normalisation for comparing manually entered values."""

import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from duebook.functions.columns import ColumnOrName, as_column

# No character beyond the first two Unicode planes decomposes into a letter and combining marks.
_COMPOSED_RANGE = range(0x80, 0x20000)


@cache
def _build_accent_mapping() -> tuple[str, str]:
    """Return all precomposed accented characters and their base letters as parallel strings."""
    mapping = {}
    for character in filter(unicodedata.decomposition, map(chr, _COMPOSED_RANGE)):
        decomposed = unicodedata.normalize("NFD", character)
        base_chars = [
            part
            for part in decomposed
            if not unicodedata.category(part).startswith("M")
        ]
        if len(base_chars) == 1 < len(decomposed):
            mapping[character] = base_chars[0]
    return "".join(mapping), "".join(mapping.values())


def strip_accents(text: ColumnOrName) -> Column:
    """Remove combining marks from both precomposed and decomposed characters."""
    is_ascii = F.octet_length(text) == F.length(text)
    unaccented = F.regexp_replace(
        F.translate(text, *_build_accent_mapping()), r"\p{M}", ""
    )
    return F.when(is_ascii, as_column(text)).otherwise(unaccented)


def fold(text: ColumnOrName) -> Column:
    """Normalise a code for matching and sorting: uppercase, no accents, no trailing spaces."""
    return F.upper(F.rtrim(strip_accents(text)))


def is_blank(text: ColumnOrName) -> Column:
    """Return true if the text is null, empty or contains only spaces."""
    return F.coalesce(F.rtrim(text) == "", F.lit(True))


def name_letters(name: ColumnOrName) -> Column:
    """Normalise a name to unaccented lowercase ASCII letters and digits."""
    return F.regexp_replace(F.lower(strip_accents(name)), "[^a-z0-9]", "")


def bare_tax_id(tax_id: ColumnOrName) -> Column:
    """Normalise a tax id to uppercase ASCII alphanumerics; null if that is empty or all zeros."""
    normalized = F.upper(F.regexp_replace(tax_id, "[^A-Za-z0-9]", ""))
    return F.when(as_column(tax_id).rlike("[A-Za-z1-9]"), normalized)
