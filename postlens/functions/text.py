"""Text normalisation for labels.

Spark has no Unicode compatibility normalisation, so folding runs as an Arrow-batched
pandas UDF. Callers apply it to distinct labels after a JVM-side pre-aggregation, so
Python sees each label once per partition rather than once per occurrence.
"""

import unicodedata

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T


def fold_label(s: str | None) -> str | None:
    """NFKC form, then full Unicode lower case, then trimmed; empty becomes None."""
    if s is None:
        return None
    folded = unicodedata.normalize("NFKC", s).lower().strip()
    return folded or None


@F.pandas_udf(T.StringType())
def fold_label_udf(texts: pd.Series) -> pd.Series:
    return texts.map(fold_label, na_action="ignore")
