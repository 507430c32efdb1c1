"""Z-score anomaly detection for bars, used to generate chart marks."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgersift.bars.cleaning import SYMBOL_KEY
from ledgersift.functions.moments import Moments
from ledgersift.operators.columns import with_columns_no_pushdown
from ledgersift.operators.joins import join_groups
from ledgersift.operators.rules import TIE_MARGIN, Rule, apply_rules, exceeds
from ledgersift.sources.tables import BAR_FIELDS
from ledgersift.transactions.detector import Z_THRESHOLD

# A standard deviation below this is floating-point noise between nominally equal price differences.
MIN_STDDEV = 1e-9


class _Metric(NamedTuple):
    name: str
    label: str
    wording: str
    value: Column


def detect_anomalous_bars(
    bars: DataFrame, z_threshold: float = Z_THRESHOLD
) -> DataFrame:
    """Return the complete bars whose move, range or volume is an outlier for their symbol, with labels and reasons."""
    metrics = [
        _Metric(
            "move",
            "Price Move",
            "Price move %.5f",
            F.col("close_price") - F.col("open_price"),
        ),
        _Metric(
            "range",
            "Price Range",
            "Price range %.5f",
            F.col("high_price") - F.col("low_price"),
        ),
        _Metric("volume", "Volume", "Volume %.0f", F.col("volume").cast("double")),
    ]
    baselines = bars.groupBy("symbol").agg(
        *(
            agg_expr
            for metric in metrics
            for agg_expr in Moments.of(metric.value).aliased(metric.name)
        )
    )
    scores = {f"{metric.name}_score": _score(metric) for metric in metrics}
    scored = with_columns_no_pushdown(
        join_groups(bars, baselines, SYMBOL_KEY, "volume_count"), scores
    )
    return apply_rules(
        scored, [_build_z_score_rule(metric, z_threshold) for metric in metrics]
    ).select(
        "bar_id",
        "symbol",
        F.struct(*BAR_FIELDS).alias("data"),
        "anomaly_types",
        "reason",
    )


def _score(metric: _Metric) -> Column:
    baseline = Moments.named(metric.name)
    return F.when(baseline.deviation() >= MIN_STDDEV, baseline.zscore(metric.value))


def _build_z_score_rule(metric: _Metric, z_threshold: float) -> Rule:
    score = F.col(f"{metric.name}_score")
    reason = F.format_string(
        f"{metric.wording} (z-score: %.2f) is unusual.", metric.value, score
    )
    return Rule(metric.label, exceeds(F.abs(score), z_threshold, TIE_MARGIN), reason)
