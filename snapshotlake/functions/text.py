"""Text normalization for titles."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    collate,
    java_method,
    length,
    lit,
    lower,
    octet_length,
    regexp_replace,
    trim,
    when,
)


def normalize_title(title_col: str) -> Column:
    """Normalize a title to Unicode NFC, lowercase it, and collapse and trim whitespace.

    Spark has no built-in NFC function, so this calls its bundled ICU library, which keeps the
    work in the JVM. The ``UNICODE`` collation makes lowercasing independent of the JVM locale.
    Most titles are ASCII and skip both the ICU call and the collation.
    """
    nfc_title = java_method(
        lit("com.ibm.icu.text.Normalizer"), lit("compose"), col(title_col), lit(False)
    )
    is_ascii = octet_length(title_col) == length(title_col)
    lowercased = when(is_ascii, lower(title_col)).when(
        ~is_ascii, collate(lower(collate(nfc_title, "UNICODE")), "UTF8_BINARY")
    )
    return trim(regexp_replace(lowercased, "[ \t\r\n]+", " "))
