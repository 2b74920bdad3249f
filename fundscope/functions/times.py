"""Column expressions over times."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def lenient_timestamp(text: str | Column) -> Column:
    """A text column as time without zone; what can't be read becomes NULL."""
    return (F.col(text) if isinstance(text, str) else text).try_cast("timestamp_ntz")
