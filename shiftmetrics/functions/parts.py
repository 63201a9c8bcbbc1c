"""How many parts a table is dealt into when tasks compare or order its rows."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

# Rows that one task holds at a time, whatever the size of the table.
ROWS_PER_PART = 300_000


def parts_for(table: DataFrame) -> int:
    """Parts of about ``ROWS_PER_PART`` rows; a stored table is counted by its files' footers."""
    return max(1, math.ceil(table.count() / ROWS_PER_PART))
