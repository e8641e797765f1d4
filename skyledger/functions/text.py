"""Numeric string validation and name normalisation."""

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import lower, pandas_udf, trim

_INTEGER_PATTERN = r"\A[+-]?\d+\z"
_NUMBER_PATTERN = r"\A[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d++)?\z"


def is_integer_sql(text: str) -> str:
    """Build a SQL predicate for 64-bit integer strings. Unlike a cast, it rejects whitespace."""
    in_range = f"(octet_length({text}) < 19 OR try_cast({text} AS bigint) IS NOT NULL)"
    return f"({text} RLIKE r'{_INTEGER_PATTERN}' AND {in_range})"


def is_number_sql(text: str) -> str:
    """Build a SQL predicate for numeric strings. Unlike a cast, it rejects ``NaN`` and ``1d``."""
    return f"({text} RLIKE r'{_NUMBER_PATTERN}')"


def normalise_name(name: Column) -> Column:
    """Normalise a name to Unicode NFC, then trim and lowercase it."""

    @pandas_udf("string")
    def normalise_nfc(names: pd.Series) -> pd.Series:
        return names.str.normalize("NFC")

    return lower(trim(normalise_nfc(name)))
