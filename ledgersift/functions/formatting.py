"""Number formatting expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def format_amount(amount: Column) -> Column:
    """Format an amount as its shortest round-trip string, e.g. `60000.0`, or `1.25E7` from ten million up."""
    # Before version 19, Java prints extra digits for some very large numbers: 2E23 as 1.9999999999999998E23.
    candidates = [
        F.format_string(f"%.{precision}E", amount) for precision in (14, 15, 16)
    ]
    shortest = F.coalesce(
        *(F.when(text.try_cast("double") == amount, text) for text in candidates)
    )
    trimmed = F.regexp_replace(shortest, r"(\.\d+?)0*E\+", "$1E")
    return F.when(F.abs(amount) >= 1e15, trimmed).otherwise(amount.cast("string"))
