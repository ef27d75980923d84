"""Lightweight models for sync planning: retry success, download duration and archive size."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    cos,
    count,
    count_if,
    desc,
    exp,
    greatest,
    least,
    lit,
    log,
    log1p,
    pmod,
    row_number,
    sin,
    struct,
    when,
)

from mirrorline.execution import materialize, materialize_table
from mirrorline.functions.times import DAY, to_micros
from mirrorline.operators.catalog import filter_dated_archives


def build_retry_examples(requests: DataFrame) -> DataFrame:
    """Return failed requests that were retried, labeled ``recovered`` if the retry succeeded."""
    retries = requests.groupBy(
        "run_id", "url", (col("attempt").cast("bigint") - 1).alias("attempt")
    ).agg(bool_or(col("error").isNull()).alias("recovered"))
    return (
        requests.filter(col("error").isNotNull())
        .join(retries, ["run_id", "url", "attempt"])
        .select("request_id", "started_at", "error", "recovered")
    )


@dataclass(frozen=True)
class RetryModel:
    """Probability that a retry succeeds, given the error of the failed request.

    Each error's observed rate is smoothed toward the base rate, using ``prior_weight`` as a pseudo-count.
    Unseen errors fall back to the base rate rather than to errors with the same HTTP status, because
    new errors mostly appear during outages and behave differently from routine ones.
    """

    counts: DataFrame
    base_rate: float
    prior_weight: float = 5.0

    @classmethod
    def fit(cls, examples: DataFrame) -> RetryModel:
        """Fit the model on the output of :func:`build_retry_examples`."""
        counts = materialize_table(
            examples.groupBy("error").agg(
                count("*").alias("n_seen"), count_if("recovered").alias("n_recovered")
            )
        )
        n_seen, n_recovered = (
            counts.agg(F.sum("n_seen"), F.sum("n_recovered")).fillna(0).first()
        )
        return cls(counts, (n_recovered + 1) / (n_seen + 2))

    def predict(self, failed_requests: DataFrame) -> DataFrame:
        """Add the predicted ``probability`` that a retry succeeds."""
        smoothed_rate = (col("n_recovered") + self.prior_weight * self.base_rate) / (
            col("n_seen") + self.prior_weight
        )
        probability = coalesce(smoothed_rate, lit(self.base_rate)).alias("probability")
        return failed_requests.join(self.counts, "error", "left").select(
            *failed_requests.columns, probability
        )


def filter_timed_downloads(requests: DataFrame) -> DataFrame:
    """Return successful requests with a known duration and size."""
    is_timed = col("error").isNull() & (col("elapsed_ms") > 0) & (col("size") >= 0)
    return requests.filter(is_timed).select(
        "request_id", "started_at", "size", "elapsed_ms"
    )


def _time_features() -> list[Column]:
    """Return the regression features: a quadratic in log size and Fourier terms for time of day."""
    log_size = log1p("size")
    angle = pmod(to_micros(col("started_at")), lit(DAY)) * (2 * math.pi / DAY)
    return [
        lit(1.0),
        log_size,
        log_size * log_size,
        sin(angle),
        cos(angle),
        sin(2 * angle),
        cos(2 * angle),
    ]


@dataclass(frozen=True)
class DownloadTimeModel:
    """Ridge regression of log download duration on size and time of day."""

    weights: tuple[float, ...]

    @classmethod
    def fit(cls, downloads: DataFrame, reg_param: float = 0.1) -> DownloadTimeModel:
        """Fit on the output of :func:`filter_timed_downloads`, computing the 7x7 normal equations in one aggregation."""
        terms = [*_time_features(), log("elapsed_ms")]
        names = [f"x{index}" for index in range(len(terms))]
        products = [
            f"coalesce(sum({left} * {right}), 0D)"
            for left in names[:-1]
            for right in names
        ]
        sums = (
            downloads.select(*map(Column.alias, terms, names))
            .selectExpr(*products)
            .first()
        )
        moments = np.reshape(sums, (len(names) - 1, len(names)))
        penalty = reg_param * np.diag([1e-6] + [1.0] * (len(names) - 2))
        return cls(
            tuple(np.linalg.solve(moments[:, :-1] + penalty, moments[:, -1]).tolist())
        )

    def predict(self, requests: DataFrame) -> DataFrame:
        """Add ``predicted_ms``, computed from the ``size`` and ``started_at`` columns."""
        log_ms = sum(
            weight * feature for weight, feature in zip(self.weights, _time_features())
        )
        # Clamp to between about a microsecond and a year so predictions stay finite far outside the training range.
        return requests.withColumn(
            "predicted_ms", exp(greatest(lit(-7.0), least(lit(24.0), log_ms)))
        )


def forecast_sizes(archives: DataFrame, decay_periods: float = 10.0) -> DataFrame:
    """Return ``directory, predicted_size``, the recency-weighted median size over all of a directory's periods.

    A period's weight drops to a quarter after ``decay_periods`` periods. The median tracks level shifts but
    is robust to occasional empty or oversized uploads. The windows run over one row per period, so
    partition size is bounded by the date range.
    """
    window = Window.partitionBy("directory")
    age = row_number().over(window.orderBy(desc("period_start"))) - 1
    reaches_half = 2 * F.sum("weight").over(window.orderBy("size")) >= F.sum(
        "weight"
    ).over(window)
    return (
        archives.groupBy("directory", "period_start")
        .agg(avg("size").alias("size"))
        .withColumn("weight", (1 + age / decay_periods) ** -2)
        .withColumn("reaches_half", reaches_half)
        .groupBy("directory")
        .agg(F.min(when(col("reaches_half"), col("size"))).alias("predicted_size"))
    )


def backtest_size_forecast(catalog: DataFrame, min_archives: int = 4) -> DataFrame:
    """Hold out each directory's latest archive and return its actual size with the forecast from the rest."""
    archives = materialize(
        filter_dated_archives(catalog)
        .filter("size IS NOT NULL")
        .select("directory", "period_start", "object_key", "size")
    )
    held_out = materialize(
        archives.groupBy("directory")
        .agg(
            F.max(struct("period_start", "object_key", "size")).alias("newest"),
            count("*").alias("n_archives"),
        )
        .filter(col("n_archives") >= min_archives)
        .select("directory", "newest.object_key", "newest.size")
    )
    return held_out.join(
        forecast_sizes(archives.join(held_out, "object_key", "left_anti")), "directory"
    )
