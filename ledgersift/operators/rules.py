"""Rule-based anomaly flagging with explanations."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Depending on row order, floating-point error can push a score that equals its threshold slightly above it.
ROUNDING_TOLERANCE = 1e-12
# Scores based on prices, counts or population standard deviations often tie with their threshold, so use a wider margin.
TIE_MARGIN = 1e-9


@dataclass(frozen=True, eq=False)
class Rule:
    """A condition (`fires`), with the `label` and explanation (`sentence`) for rows that match it."""

    label: str
    fires: Column
    sentence: Column


def exceeds(
    score: Column, threshold: Column | float, tolerance: float = ROUNDING_TOLERANCE
) -> Column:
    """Return whether `score` exceeds `threshold` by more than `tolerance`; false for null or NaN scores."""
    return F.coalesce(F.nanvl(score, F.lit(None)) > threshold + tolerance, F.lit(False))


def labels(rules: Sequence[Rule]) -> Column:
    """Return an array of the matching rules' labels, in rule order."""
    label_arrays = (
        F.when(rule.fires, F.lit([rule.label])).otherwise(
            F.array().cast("array<string>")
        )
        for rule in rules
    )
    return F.concat(*label_arrays)


def reason(rules: Sequence[Rule]) -> Column:
    """Concatenate the matching rules' explanations, in rule order."""
    return F.concat_ws("; ", *(F.when(rule.fires, rule.sentence) for rule in rules))


def apply_rules(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Keep the rows that match any rule, once each, and add `anomaly_types` and `reason`."""
    flagged_df = df.where(reduce(or_, (rule.fires for rule in rules)))
    return flagged_df.withColumns(
        {"anomaly_types": labels(rules), "reason": reason(rules)}
    )
