"""Names for working columns that no column of the input has."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spare_name(rows: DataFrame, name: str) -> str:
    """``name``, with underscores added while ``rows`` has a column of that name in any letter case."""
    taken = {c.lower() for c in rows.columns}
    while name.lower() in taken:
        name += "_"
    return name
