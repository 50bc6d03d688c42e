"""Binary columns: digests, data URIs and content-type detection."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def content_digest(c: Column) -> Column:
    """Lower-case hexadecimal MD5 of a string (as UTF-8) or binary value."""
    return F.md5(c)


def data_uri(c: Column, mime: str = "text/plain") -> Column:
    """A ``data:`` URI with standard base64 (padded, no line breaks) of the bytes of ``c``."""
    b64 = F.regexp_replace(F.base64(c), r"[\r\n]", "")
    return F.concat(F.lit(f"data:{mime};base64,"), b64)


#: Leading-byte signatures (upper-case hex) and the content type they identify, checked in order.
MIME_SIGNATURES = (
    ("89504E47", "image/png"),
    ("FFD8FF", "image/jpeg"),
    ("1F8B", "application/gzip"),
    ("25504446", "application/pdf"),
    ("504B0304", "application/zip"),
)

#: File extensions (lower case) and their content type when no signature matches.
MIME_EXTENSIONS = ((".sql", "application/sql"), (".txt", "text/plain"))


def detect_mime(content: Column, path: Column, default: str = "application/octet-stream") -> tuple[Column, Column]:
    """Content type from leading bytes, else from the path extension; and whether bytes decided."""
    head = F.hex(F.substring(content.cast("binary"), 1, 8))
    by_sig = None
    for sig, mime in MIME_SIGNATURES:
        by_sig = (F.when if by_sig is None else by_sig.when)(head.startswith(sig), F.lit(mime))
    lower = F.lower(path)
    by_ext = None
    for ext, mime in MIME_EXTENSIONS:
        by_ext = (F.when if by_ext is None else by_ext.when)(lower.endswith(ext), F.lit(mime))
    by_ext = by_ext.otherwise(F.lit(default))
    return F.coalesce(by_sig, by_ext), by_sig.isNotNull()
