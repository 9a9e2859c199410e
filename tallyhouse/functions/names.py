"""Name normalization for matching spelling variants."""

import string

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf, translate


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def normalize_name(name: Column) -> Column:
    """Normalize a name to Unicode NFC, trim surrounding spaces and lowercase it.

    Spark has no built-in Unicode normalization, so this uses a pandas UDF. Apply it to distinct
    names to limit the Python overhead.
    """

    @pandas_udf("string")
    def normalize(names: pd.Series) -> pd.Series:
        return names.str.normalize("NFC").str.strip(" ").str.lower()

    return normalize(name)
