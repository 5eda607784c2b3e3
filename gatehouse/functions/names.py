"""Folding name variants: Unicode compatibility forms, spacing and case.

Spark has no NFKC normalization, so this one step runs as a vectorized
(Arrow-batched) pandas UDF. Callers apply it to distinct name values after a
partial aggregate, so Python sees each spelling once per task, not each row.
"""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType


# Ship this module's functions with the UDF itself, so Python workers need
# not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def fold_name_text(value: str | None) -> str | None:
    """NFKC, trim, collapse white-space runs to one space, full upper case; empty is None."""
    if value is None:
        return None
    folded = " ".join(unicodedata.normalize("NFKC", value).split()).upper()
    return folded or None


@pandas_udf(StringType())
def _fold_names(values: pd.Series) -> pd.Series:
    return pd.Series([fold_name_text(v) if isinstance(v, str) else None for v in values], dtype=object)


def fold_name(col: Column) -> Column:
    """The folded form of a name column (see :func:`fold_name_text`)."""
    return _fold_names(col)
