"""Data-skipping filters for looking up a few keys in a sorted table."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maximum number of boxes listed individually in a filter. Beyond this, a single bounding box is used.
MAX_BOXES = 256

Bounds = Mapping[str, tuple[Column | None, Column | None]]


def build_pruning_filter(
    rows: DataFrame, keys: Sequence[str], bounds: Bounds | None = None
) -> Column:
    """Build a literal predicate that selects a superset of the table rows matched by `rows`.

    Each row defines a box: null-safe equality on `keys`, and an inclusive range between two expressions
    for each column in `bounds`. A bound of None is open-ended; the others must not be null. Unlike a
    join, this predicate can be pushed down to Parquet and checked against page statistics.
    """
    constraints = [(key, op, F.col(key)) for key in keys for op in (">=", "<=")]
    constraints += [
        (name, *bound)
        for name, pair in (bounds or {}).items()
        for bound in zip((">=", "<="), pair)
    ]
    constraints = [
        constraint for constraint in constraints if constraint[2] is not None
    ]
    boxes_df = rows.select(
        *(value.alias(f"side_{index}") for index, (*_, value) in enumerate(constraints))
    )

    def build_predicates(box: Sequence[str | None]) -> list[str]:
        """Build SQL predicates for a box. Values are strings to avoid time zone shifts, in hex to avoid escaping."""
        return [
            (
                f"{name} IS NULL"
                if hex_value is None
                else f"{name} {op} CAST(STRING(X'{hex_value}') AS {dtype})"
            )
            for (name, op, _), (_, dtype), hex_value in zip(
                constraints, boxes_df.dtypes, box
            )
        ]

    boxes = (
        boxes_df.distinct()
        .select(*(_to_hex(F.col(name)) for name in boxes_df.columns))
        .take(MAX_BOXES + 1)
    )
    if len(boxes) <= MAX_BOXES:
        return F.expr(
            " OR ".join(" AND ".join(build_predicates(box)) for box in boxes) or "false"
        )
    extremes = [
        (F.min if op == ">=" else F.max)(name)
        for (_, op, _), name in zip(constraints, boxes_df.columns)
    ]
    bounding_box, has_nulls = boxes_df.agg(
        F.array(*map(_to_hex, extremes)),
        F.array(*(F.bool_or(F.isnull(name)) for name in boxes_df.columns)),
    ).first()
    predicates = [
        f"({predicate} OR {name} IS NULL)" if has_null else predicate
        for predicate, (name, *_), has_null in zip(
            build_predicates(bounding_box), constraints, has_nulls
        )
    ]
    return F.expr(" AND ".join(predicates))


def _to_hex(value: Column) -> Column:
    return F.hex(value.cast("string"))
