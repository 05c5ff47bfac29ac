"""Normalisation and validation of IATA and ICAO codes."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    equal_null,
    isnotnull,
    octet_length,
    translate,
    trim,
    upper,
    when,
)


def ascii_upper(text: Column) -> Column:
    """Uppercase ASCII letters, leaving all other characters unchanged."""
    is_ascii = octet_length(text) == F.length(text)
    return when(is_ascii, upper(text)).otherwise(
        translate(text, ascii_lowercase, ascii_uppercase)
    )


def normalize_code(code: Column | str) -> Column:
    """Trim spaces and uppercase a code for comparison. Empty codes become null."""
    trimmed = trim(code)
    return when(trimmed != "", ascii_upper(trimmed))


def is_malformed_code(code: Column, length: int) -> Column:
    """Flag non-empty codes that are not exactly ``length`` uppercase ASCII letters or digits."""
    return (code != "") & ~code.rlike(rf"\A[A-Z0-9]{{{length}}}\z")


def is_code_mismatch(
    code: Column | str, iata: Column | str, icao: Column | str
) -> Column:
    """Flag non-null codes that match neither ``iata`` nor ``icao``. The result is never null."""
    return isnotnull(code) & ~equal_null(code, iata) & ~equal_null(code, icao)
