"""Text normalisation used to match keys that arrive with inconsistent case or spacing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerline.functions.numeric import col_


def norm_key(c) -> Column:
    """Trim white space and lower-case: emails, product lines, discount codes."""
    return F.lower(F.regexp_replace(col_(c), r"^\s+|\s+$", ""))


def is_present(c) -> Column:
    """Not null and not blank after trimming."""
    x = col_(c)
    return x.isNotNull() & (F.trim(x) != "")
