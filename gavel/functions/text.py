"""Text normalisation helpers (vectorised through Arrow)."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T


@F.pandas_udf(T.StringType())
def normal_city(city: pd.Series) -> pd.Series:
    """Unicode NFC form, surrounding white space removed, lower-cased."""
    return city.map(lambda s: None if s is None else unicodedata.normalize("NFC", s).strip().lower())


@F.pandas_udf(T.StringType())
def clean_spelling(city: pd.Series) -> pd.Series:
    """Unicode NFC form without surrounding white space, case kept."""
    return city.map(lambda s: None if s is None else unicodedata.normalize("NFC", s).strip())
