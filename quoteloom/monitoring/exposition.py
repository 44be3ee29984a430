"""Render metric samples in the Prometheus text exposition format."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_position,
    bround,
    coalesce,
    col,
    concat,
    format_string,
    lit,
    row_number,
    struct,
    when,
)

from quoteloom.functions.numbers import divide_half_even
from quoteloom.monitoring import metrics


@dataclass(frozen=True)
class MetricGroup:
    """Metrics rendered together under a HELP/TYPE header that describes the first metric."""

    kind: str
    help: str
    metrics: tuple[str, ...]

    def header(self) -> list[str]:
        return [
            f"# HELP {self.metrics[0]} {self.help}",
            f"# TYPE {self.metrics[0]} {self.kind}",
        ]


# Metric groups in output order, followed by the number of decimal places for non-integer metrics.
METRIC_GROUPS = (
    MetricGroup(
        "counter",
        "Total number of ETL runs by source and status",
        (
            metrics.RUNS_TOTAL,
            metrics.RECORDS_PROCESSED,
            metrics.MEAN_DURATION,
            metrics.LAST_RUN,
            metrics.RECENT_FAILURES,
        ),
    ),
    MetricGroup(
        "gauge",
        "Total number of cryptocurrency records by source",
        (metrics.COINS_TOTAL, metrics.MARKET_CAP),
    ),
    MetricGroup(
        "counter",
        "Total schema drift events detected",
        (
            metrics.DRIFT_EVENTS,
            metrics.MEAN_DRIFT_CONFIDENCE,
            metrics.RECENT_DRIFT_EVENTS,
        ),
    ),
)
DECIMALS = {metrics.MEAN_DURATION: 2, metrics.MEAN_DRIFT_CONFIDENCE: 3}


def render(samples: DataFrame) -> DataFrame:
    """Render the metrics document as ordered ``line_no`` and ``line`` rows in a single partition.

    The output has only a few lines per source and status, regardless of how many rows were aggregated.
    """
    template = _build_document_template()
    static_rows = [
        struct(lit(position).cast("long").alias("place"), lit(text).alias("line"))
        for position, (text, is_metric) in enumerate(template, start=1)
        if not is_metric
    ]
    static_lines = samples.sparkSession.tvf.inline(array(*static_rows))

    status_label = coalesce(concat(lit(',status="'), "status", lit('"')), lit(""))
    sample_lines = samples.select(
        array_position(lit([text for text, _ in template]), col("metric")).alias(
            "place"
        ),
        format_string(
            '%s{source="%s"%s} %s',
            "metric",
            "source",
            status_label,
            _format_sample_value(),
        ).alias("line"),
        "source",
        "status",
    )
    line_no = (
        row_number().over(Window.orderBy("place", "source", "status")).cast("long")
    )
    return sample_lines.unionByName(static_lines, allowMissingColumns=True).select(
        line_no.alias("line_no"), "line"
    )


def _build_document_template() -> list[tuple[str, bool]]:
    """Return ordered ``(text, is_metric)`` pairs: static lines, and metric names as placeholders for their samples."""
    template = []
    for group in METRIC_GROUPS:
        separator = [""] if template else []
        template += [(line, False) for line in separator + group.header()]
        template += [(metric, True) for metric in group.metrics]
    return template


def _format_sample_value() -> Column:
    total = col("total")
    formatted = bround(total).cast("string")
    for metric, scale in DECIMALS.items():
        mean = divide_half_even(total, col("count"), scale)
        formatted = when(col("metric") == metric, mean.cast("string")).otherwise(
            formatted
        )
    return formatted
