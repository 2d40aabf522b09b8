"""Text normalisation for case- and accent-insensitive comparison."""

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def folded(column: str) -> Column:
    """Normalise text to NFD, strip combining marks and convert to lowercase.

    Spark has no Unicode normalisation, so this uses a pandas UDF. Apply it to distinct values rather than every row.
    """

    def fold_text(text: str) -> str:
        decomposed = unicodedata.normalize("NFD", text)
        return "".join(
            char
            for char in decomposed
            if not unicodedata.category(char).startswith("M")
        ).lower()

    @F.pandas_udf("string")
    def fold_batch(texts: pd.Series) -> pd.Series:
        return texts.map(fold_text, na_action="ignore")

    return fold_batch(column)
