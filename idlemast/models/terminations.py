"""Monthly lease termination forecasts per tenant."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from idlemast.functions.text import or_none
from idlemast.operators.keyed import deduplicate_by_key

_MONTHS_PER_YEAR = 12
# Monthly decay of the trend weights, giving a half-life of one year.
_DECAY = 0.5 ** (1 / _MONTHS_PER_YEAR)
# Fraction of the previous month's growth retained at each forecast step.
_DAMPING = 0.9


def forecast_terminations(leases: DataFrame, since: date, as_of: date) -> DataFrame:
    """Forecast each tenant's terminations for twelve months from the ``as_of`` month, and backtest the prior twelve.

    The backtest is fitted only on earlier months and is returned alongside the ``actual`` counts. Each ``forecast``
    averages a damped trend with the trailing twelve-month mean, to avoid overreacting to a one-off level shift.
    Both are weighted sums of the monthly counts, so a single aggregation fits each tenant.
    """
    num_months = (
        (as_of.year - since.year) * _MONTHS_PER_YEAR + as_of.month - since.month
    )
    if num_months < 2 * _MONTHS_PER_YEAR:
        raise ValueError("A forecast with a backtest needs two years of history.")
    month_index = F.expr(
        f"(year(termination_date) - {since.year}) * {_MONTHS_PER_YEAR} + month(termination_date) - {since.month}"
    )
    monthly_counts = (
        deduplicate_by_key(leases, "lease_id")
        .filter(month_index.between(0, num_months - 1))
        .groupBy(or_none("tenant"), month_index.alias("month"))
        .agg(F.count("*").alias("ended"))
    )
    fitted = monthly_counts.groupBy("tenant").agg(
        F.expr("map_from_entries(collect_list(struct(month, ended))) AS history"),
        F.array(
            _fit_trend(num_months - _MONTHS_PER_YEAR), _fit_trend(num_months)
        ).alias("fits"),
    )
    damped_growth = (
        f"slope * {_DAMPING} * (1 - pow({_DAMPING}, ahead)) / (1 - {_DAMPING})"
    )
    return (
        fitted.selectExpr("tenant", "history", "inline(fits)")
        .selectExpr("*", f"explode(sequence(1, {_MONTHS_PER_YEAR})) AS ahead")
        .selectExpr("*", "known + ahead - 1 AS month")
        .selectExpr(
            "tenant",
            f"add_months(DATE '{since.replace(day=1)}', month) AS month_start",
            f"if(month < {num_months}, coalesce(try_element_at(history, month), 0), NULL) AS actual",
            f"(greatest(level + {damped_growth}, 0) + last_year) / 2 AS forecast",
        )
    )


def _fit_trend(train_months: int) -> Column:
    """Fit a weighted least squares trend to the first ``train_months`` months. Missing months count as zero."""
    # Sums for the normal equations: w is the decay weight, x the age in months and y the termination count.
    sum_w, sum_wx, sum_wxx = (
        sum(_DECAY**age * age**power for age in range(train_months))
        for power in range(3)
    )
    determinant = sum_w * sum_wxx - sum_wx**2
    age = f"({train_months - 1} - month)"
    sum_wy = F.expr(f"sum(if({age} >= 0, pow({_DECAY}, {age}) * ended, 0))")
    sum_wxy = F.expr(f"sum(if({age} >= 0, pow({_DECAY}, {age}) * ended * {age}, 0))")
    return F.struct(
        F.lit(train_months).alias("known"),
        ((sum_wxx * sum_wy - sum_wx * sum_wxy) / determinant).alias("level"),
        ((sum_wx * sum_wy - sum_w * sum_wxy) / determinant).alias("slope"),
        F.expr(
            f"sum(if({age} BETWEEN 0 AND {_MONTHS_PER_YEAR - 1}, ended, 0)) / {_MONTHS_PER_YEAR} AS last_year"
        ),
    )
