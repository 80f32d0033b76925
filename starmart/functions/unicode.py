"""Unicode text folding for fuzzy catalogue matching.

Spark has no Unicode normalisation, so this is a vectorised Pandas UDF.  It is applied to
distinct title and artist names only, never to every log row.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T


@F.pandas_udf(T.StringType())
def fold_text(s: pd.Series) -> pd.Series:
    """NFC-normalise, strip outer white space and lower-case; null stays null."""
    return s.map(lambda v: None if v is None else unicodedata.normalize("NFC", v).strip().lower(),
                 na_action="ignore")
