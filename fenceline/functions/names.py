"""Quoting for column names read from file headers."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def named(name: str) -> Column:
    """Return the column with this literal name. Unquoted, ``F.col`` would treat a dot as struct field access."""
    return F.col("`" + name.replace("`", "``") + "`")
