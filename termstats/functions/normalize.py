"""Lenient term normalisation for watch-list matching.

``norm(s)`` is: Unicode NFC, then locale-independent lower case, then drop leading
U+200F (right-to-left mark) characters and trailing characters among
``, . ! ? : ;`` and ASCII whitespace. Spark has no Unicode normalisation function,
so this is an Arrow-batched pandas UDF. Jobs apply it to *distinct* terms after
counting, never to every token occurrence.
"""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Python workers receive this module's code with the task, so executors need no
# copy of the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Characters removed from the end of a term: the punctuation , . ! ? : ; and
# the six ASCII whitespace characters.
TRAILING_STRIP = ",.!?:; \t\n\u000b\u000c\r"
# Invisible mark removed from the start of a term (RIGHT-TO-LEFT MARK).
LEADING_STRIP = "\u200f"


def norm_term(s: str | None) -> str | None:
    """Normalise one term (the Python definition the UDF applies)."""
    if s is None:
        return None
    t = unicodedata.normalize("NFC", s).lower()
    return t.lstrip(LEADING_STRIP).rstrip(TRAILING_STRIP)


def _norm_batch(terms: pd.Series) -> pd.Series:
    return terms.map(norm_term, na_action="ignore")


def lenient_norm(term: Column | str) -> Column:
    """Column expression applying ``norm_term`` (an Arrow-batched pandas UDF)."""
    udf = F.pandas_udf(_norm_batch, StringType())
    return udf(F.col(term) if isinstance(term, str) else term)
