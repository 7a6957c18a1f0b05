"""Text folding that Spark's built-in functions cannot express.

Unicode NFKC normalization has no JVM-side Spark function, so it runs as an
Arrow-batched pandas UDF. Callers apply it after aggregating, to the distinct
values only, so the Python cost does not grow with the row count.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType


@pandas_udf(StringType())
def fold_label(values: pd.Series) -> pd.Series:
    """NFKC-normalize, strip surrounding white space and upper-case; blank gives null."""
    folded = values.str.normalize("NFKC").str.strip().str.upper()
    return folded.where(folded.str.len() > 0, None)


def folded_label(col: Column) -> Column:
    return fold_label(col)
