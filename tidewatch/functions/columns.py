"""Column expressions shared by the jobs.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and are pushed down where the optimizer can.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.strip() sees it: ASCII white space, the
# information separators U+001C..U+001F and the Unicode space characters
# (next line, no-break space, ogham space, en quad .. hair space, line and
# paragraph separators, narrow no-break space, medium mathematical space,
# ideographic space).
WHITE_SPACE_CLASS = (
    r"[\s\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)

# Hash kind by the length of an all-hex value.
HASH_LENGTHS = {32: "md5", 40: "sha1", 64: "sha256"}

REJECT_REASON = "not a hex md5/sha1/sha256"


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def present(c: Column | str) -> Column:
    """A field is present when it is neither null nor blank ('')."""
    c = col(c)
    return c.isNotNull() & (c != F.lit(""))


def blank_key(c: Column | str) -> Column:
    """Grouping and join key where null and blank are the same value, ''."""
    return F.coalesce(col(c), F.lit(""))


def not_equal_or_null(c: Column | str, value: str) -> Column:
    """True when the field differs from ``value``; a null field counts as different.

    Plain ``<>`` yields null for a null field and would drop the row.
    """
    return ~col(c).eqNullSafe(F.lit(value))


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing white space, Unicode spaces included."""
    return F.regexp_replace(col(c), f"^{WHITE_SPACE_CLASS}+|{WHITE_SPACE_CLASS}+$", "")


def norm_hash(c: Column | str) -> Column:
    """Stripped, lower-cased hash text, or null when nothing is left."""
    s = F.lower(strip_ws(c))
    return F.when(s != F.lit(""), s)


def hash_kind(c: Column | str) -> Column:
    """'md5', 'sha1' or 'sha256' for an all-ASCII-hex value of length 32/40/64, else null."""
    c = col(c)
    kind = F.lit(None).cast("string")
    for length, name in HASH_LENGTHS.items():
        kind = F.when(F.length(c) == length, F.lit(name)).otherwise(kind)
    return F.when(c.rlike("^[0-9A-Fa-f]+$"), kind)


def scope_label(path: Column | str, name: Column | str) -> Column:
    """scope_path, else scope_name, else ''; null and blank are skipped."""
    path, name = col(path), col(name)
    return F.coalesce(F.when(present(path), path), F.when(present(name), name), F.lit(""))


def joined_distinct(values: Column, sep: str = ",") -> Column:
    """Sorted (by code point), distinct, non-blank values joined with ``sep``.

    ``values`` is an array column, typically from ``collect_set``.
    """
    kept = F.filter(values, lambda v: v.isNotNull() & (v != F.lit("")))
    return F.array_join(F.array_sort(F.array_distinct(kept)), sep)


def yes_no(c: Column | str) -> Column:
    """Boolean rendered as 'yes' / 'no' for reports."""
    return F.when(col(c), F.lit("yes")).otherwise(F.lit("no"))
