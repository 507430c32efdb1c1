"""Mean and standard deviation state that can be persisted, merged and updated incrementally."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

_FIELD_TYPES = {
    "count": "bigint",
    "total": "double",
    "squares": "double",
    "low": "double",
    "high": "double",
}


@dataclass(frozen=True, eq=False)
class Moments:
    """Summary statistics for a set of values, held in five columns. An empty set has a count of 0 or null.

    `squares` is the sum of squared deviations from the mean (M2), which avoids the catastrophic
    cancellation of a raw sum of squares. `low` and `high` are the minimum and maximum. They give an exact
    test for constant values, which a standard deviation subject to rounding error cannot.
    """

    count: Column
    total: Column
    squares: Column
    low: Column
    high: Column

    @classmethod
    def of(cls, value: Column | str, over: WindowSpec | None = None) -> Moments:
        """Build aggregate expressions of `value` for a `groupBy` or over a window frame."""
        aggregates = [
            agg_fn(value) for agg_fn in (F.count, F.sum, F.var_pop, F.min, F.max)
        ]
        if over is not None:
            aggregates = [aggregate.over(over) for aggregate in aggregates]
        count, total, variance, min_value, max_value = aggregates
        return cls(count, total, variance * count, min_value, max_value)

    @classmethod
    def of_copies(cls, value: Column, count: Column) -> Moments:
        """Return the moments of `value` repeated `count` times. `count` may be zero."""
        value_or_null = F.when(count > 0, value)
        return cls(
            count, value_or_null * count, F.lit(0.0), value_or_null, value_or_null
        )

    @classmethod
    def named(cls, prefix: str) -> Moments:
        """Read moments from the columns produced by `aliased(prefix)`."""
        return cls(*map(F.col, cls.names(prefix)))

    @staticmethod
    def names(prefix: str) -> list[str]:
        """Return the five column names."""
        return [f"{prefix}_{field}" for field in _FIELD_TYPES]

    @staticmethod
    def schema(prefix: str) -> str:
        """Return the DDL schema fragment for the five columns."""
        return ", ".join(
            f"{prefix}_{field} {data_type}" for field, data_type in _FIELD_TYPES.items()
        )

    def aliased(self, prefix: str) -> list[Column]:
        """Return the five columns, aliased as `<prefix>_<field>`."""
        return [
            getattr(self, field).alias(f"{prefix}_{field}") for field in _FIELD_TYPES
        ]

    def where(self, condition: Column) -> Moments:
        """Return these moments on rows that meet `condition`, and empty (null) moments elsewhere."""
        return Moments(
            *(F.when(condition, getattr(self, field)) for field in _FIELD_TYPES)
        )

    def separation(self, count: Column, total: Column) -> Column:
        """Return the between-group sum of squares added by merging a set with the given `count` and `total`."""
        delta = F.try_divide(self.total, self.count) - F.try_divide(total, count)
        return _null_to_zero(
            F.try_divide(delta * delta * self.count * count, self.count + count)
        )

    def merge(self, other: Moments) -> Moments:
        """Combine the moments of two sets (Chan, Golub and LeVeque, 1979)."""
        return Moments(
            _null_to_zero(self.count) + _null_to_zero(other.count),
            _null_to_zero(self.total) + _null_to_zero(other.total),
            _null_to_zero(self.squares)
            + _null_to_zero(other.squares)
            + self.separation(other.count, other.total),
            F.least(self.low, other.low),
            F.greatest(self.high, other.high),
        )

    def without(self, value: Column) -> Moments:
        """Return the leave-one-out moments excluding `value`. A null `value` leaves them unchanged.

        The value must lie strictly between `low` and `high`: removing an extreme this way could
        cause catastrophic cancellation in `squares`.
        """
        delta = value - F.try_divide(self.total, self.count)
        return Moments(
            self.count - value.isNotNull().cast("int"),
            self.total - _null_to_zero(value),
            self.squares
            - _null_to_zero(F.try_divide(delta * delta * self.count, self.count - 1)),
            self.low,
            self.high,
        )

    @property
    def varies(self) -> Column:
        """Whether there is more than one distinct value; null for an empty set."""
        return self.low < self.high

    @property
    def mean(self) -> Column:
        """The mean; null for an empty set."""
        return F.when(self.varies, self.total / self.count).otherwise(self.low)

    def deviation(self, population: bool = False) -> Column:
        """Return the sample or population standard deviation. Constant values give exactly 0."""
        m2 = F.when(self.varies, self.squares).otherwise(0.0)
        divisor = self.count if population else self.count - 1
        return F.when(divisor > 0, F.sqrt(m2 / divisor))

    def zscore(self, value: Column, population: bool = False) -> Column:
        """Return the signed z-score of `value`, or null if the variance is zero or undefined."""
        variance = F.try_divide(
            self.squares, self.count if population else self.count - 1
        )
        score = F.try_divide(
            value - F.try_divide(self.total, self.count), F.sqrt(variance)
        )
        # Overflowing sums produce NaN, which Spark would treat as greater than any threshold.
        return F.when(self.varies, F.nanvl(score, F.lit(None)))


def _null_to_zero(value: Column) -> Column:
    return F.coalesce(value, F.lit(0))
