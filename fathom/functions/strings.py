"""String cleansing and formatting columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(c: ColumnOrName) -> Column:
    """True when the value is NULL, empty, or only spaces (U+0020)."""
    c = _col(c)
    return c.isNull() | (F.rtrim(c) == F.lit(""))


def blank_to_null(c: ColumnOrName) -> Column:
    """NULL for NULL, empty or all-space strings, the value otherwise."""
    c = _col(c)
    return F.when(is_blank(c), F.lit(None).cast("string")).otherwise(c)


def default_blank(c: ColumnOrName, default: str = "Unknown") -> Column:
    """A placeholder for NULL, empty or all-space strings; other values unchanged."""
    c = _col(c)
    return F.when(is_blank(c), F.lit(default)).otherwise(c)


def digits_only(c: ColumnOrName, default: str = "Unknown") -> Column:
    """Keep only ASCII digits; a placeholder when the value is NULL or no digit remains."""
    stripped = F.regexp_replace(_col(c), r"[^0-9]", "")
    return F.when(stripped.isNull() | (stripped == F.lit("")), F.lit(default)).otherwise(stripped)


def valid_identifier(c: ColumnOrName, digits: int = 10, prefix: str | None = None) -> Column:
    """True when the value is exactly ``digits`` ASCII digits (optionally starting with ``prefix``)."""
    c = _col(c)
    ok = c.rlike(rf"^[0-9]{{{digits}}}\z")
    if prefix is not None:
        ok = ok & c.startswith(prefix)
    return F.coalesce(ok, F.lit(False))


def split_fields(c: ColumnOrName, pattern: str, names: Sequence[str]) -> list[Column]:
    """Positional parts of a split; parts beyond the end are NULL (never an index error)."""
    parts = F.split(_col(c), pattern)
    return [F.get(parts, i).alias(name) for i, name in enumerate(names)]


def fallback_code(type_col: ColumnOrName, details: ColumnOrName, key: str = "reason") -> Column:
    """The type, or when it is NULL the word after the last ``code=`` in ``details[key]``.

    The word is the run of ASCII letters, digits and underscores directly after the last
    ``code=``; without such a run the result stays NULL.
    """
    reason = F.try_element_at(_col(details), F.lit(key))
    tail = F.substring_index(reason, "code=", -1)
    word = F.regexp_extract(tail, r"^([A-Za-z0-9_]+)", 1)
    code = F.when(reason.contains("code=") & (word != F.lit("")), word)
    return F.coalesce(_col(type_col), code)


#: Three-digit postal prefixes of sparsely populated areas that are coarsened to ``<prefix>XX``.
SPARSE_POSTAL_PREFIXES = (
    "036", "059", "063", "102", "203", "556", "692", "790", "821",
    "823", "830", "831", "878", "879", "884", "890", "893",
)


def mask_postal(c: ColumnOrName, prefixes: Sequence[str] = SPARSE_POSTAL_PREFIXES) -> Column:
    """Replace codes in the listed three-digit areas by the prefix followed by ``XX``."""
    c = _col(c)
    head = F.substring(c, 1, 3)
    return F.when(head.isin(list(prefixes)), F.concat(head, F.lit("XX"))).otherwise(c)


def leading_key(c: ColumnOrName, n: int) -> Column:
    """The first ``n`` characters, as a grouping key."""
    return F.substring(_col(c), 1, n)


def format_elapsed(seconds: ColumnOrName) -> Column:
    """Whole seconds as ``H:MM:SS``; hours are neither padded nor bounded."""
    s = _col(seconds).cast("bigint")
    hours = F.floor(s / 3600).cast("bigint")
    minutes = F.pmod(F.floor(s / 60), F.lit(60)).cast("int")
    secs = F.pmod(s, F.lit(60)).cast("int")
    return F.concat_ws(
        ":",
        hours.cast("string"),
        F.lpad(minutes.cast("string"), 2, "0"),
        F.lpad(secs.cast("string"), 2, "0"),
    )


def format_percent(c: ColumnOrName) -> Column:
    """At most one decimal, rounded half-even, no grouping separators and no trailing ``.0``."""
    rounded = F.bround(_col(c).cast("double"), 1)
    text = F.call_function("format_number", rounded, F.lit("0.#"))
    return F.regexp_replace(text, r"\.$", "")
