"""Fields of uploaded history lines: ``drone id ; status ; address ; violation code``."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_FIELD_BLANKS = " \t\r"
_INTEGER = r"^[+-]?[0-9]+\z"


def trimmed(text: Column) -> Column:
    """``text`` without leading and trailing spaces, tabs and carriage returns."""
    return F.btrim(text, F.lit(_FIELD_BLANKS))


def strict_int(text: Column) -> Column:
    """A trimmed field as a 32-bit integer: sign and ASCII digits only, NULL otherwise or on overflow."""
    t = trimmed(text)
    return F.when(t.rlike(_INTEGER), t.try_cast("int"))


def history_fields(line: Column) -> list[Column]:
    """drone_id, stat_message, address and violation_code of a history line, by position."""
    parts = F.split(line, ";", -1)
    address = trimmed(F.get(parts, 2))
    return [
        strict_int(F.get(parts, 0)).alias("drone_id"),
        strict_int(F.get(parts, 1)).alias("stat_message"),
        F.when(address != F.lit(""), address).alias("address"),
        strict_int(F.get(parts, 3)).alias("violation_code"),
    ]


def is_blank_line(line: Column) -> Column:
    """True for a line that is empty after trimming spaces, tabs and carriage returns."""
    return trimmed(line) == F.lit("")


@F.pandas_udf(T.StringType())
def _nfc(text: pd.Series) -> pd.Series:
    return text.map(lambda s: unicodedata.normalize("NFC", s) if isinstance(s, str) else s)


def address_key(address: Column) -> Column:
    """One key per place: Unicode NFC form, each run of white space made one space, case kept.

    Only non-ASCII addresses go through the (vectorised) normaliser; ASCII
    text is already in NFC.
    """
    non_ascii = address.rlike(r"[^\x00-\x7F]")
    normalised = F.coalesce(_nfc(F.when(non_ascii, address)), address)
    return F.regexp_replace(normalised, r"(?U)\s+", " ")
