"""Predict session no-shows from each person's attendance history.

The only feature is a smoothed residual: the person's historical miss rate minus the overall rate,
shrunk toward zero for small samples. Its coefficient is fitted by least squares on leave-one-out
residuals, so each training case is predicted only from that person's other cases.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
)

from crewledger.plans.insights.sessions import enrolments
from crewledger.plans.warehouse.views import (
    Views,
    expand_to_employees,
    add_employee_count,
)
from crewledger.session import checkpoint

# Smoothing prior: the number of pseudo-observations at the overall rate added to each history.
_PRIOR_CASES = 4
_RATE_WITHOUT_DATA = 0.5


def attendance_cases(views: Views) -> DataFrame:
    """Return each session after a person's first in that discipline, with a ``missed`` label."""
    session_id = col("session_id")
    return (
        enrolments(views)
        .withColumn("session_id", explode("held"))
        .withColumn("missed", ~array_contains("attended", session_id))
        .join(views.sessions.select(session_id, "session_date"), "session_id")
        .filter(col("session_date") > col("first_attended"))
        .select(views.person, session_id, "session_date", "missed")
    )


def _smoothed_residual(misses: Column, cases: Column, base_rate: float) -> Column:
    return (misses - cases * base_rate) / (cases + _PRIOR_CASES)


def _fit(history: DataFrame) -> tuple[float, float]:
    """Return the overall miss rate and the fitted coefficient of the smoothed residual."""
    misses = col("misses")
    cases = col("cases")
    weight = col("employees")
    base_rate = history.agg(F.sum(weight * misses) / F.sum(weight * cases)).first()[0]
    if base_rate is None:
        return _RATE_WITHOUT_DATA, 0.0

    def weighted_sum(if_missed: Column, if_attended: Column) -> Column:
        # Decimal sums do not depend on row order, which keeps the fit deterministic.
        total = weight * (misses * if_missed + (cases - misses) * if_attended)
        return F.sum(total.cast("decimal(28,9)")).cast("double")

    x_missed, x_attended = (
        _smoothed_residual(other_misses, cases - 1, base_rate)
        for other_misses in (misses - 1, misses)
    )
    sum_xy, sum_xx = history.agg(
        weighted_sum(x_missed * (1 - base_rate), x_attended * -base_rate),
        weighted_sum(x_missed**2, x_attended**2),
    ).first()
    # Adding 1 to both sums regularizes the coefficient toward 1 when there is little data.
    return base_rate, max((sum_xy + 1) / (sum_xx + 1), 0.0)


def predict_no_shows(views: Views, cut_off: date) -> DataFrame:
    """Predict a no-show ``probability`` for cases from ``cut_off`` on, training on earlier ones."""
    cases = checkpoint(attendance_cases(views))
    is_train = col("session_date") < lit(cut_off.isoformat()).cast("date")
    history = checkpoint(
        add_employee_count(
            views,
            cases.filter(is_train)
            .groupBy(views.person)
            .agg(count_if("missed").alias("misses"), count("*").alias("cases")),
        )
    )
    base_rate, coefficient = _fit(history)
    residual = coalesce(
        _smoothed_residual(col("misses"), col("cases"), base_rate), lit(0.0)
    )
    probability = least(
        greatest(base_rate + coefficient * residual, lit(0.0)), lit(1.0)
    )
    test_cases = cases.filter(~is_train).join(history, views.person, "left")
    return expand_to_employees(views, test_cases).select(
        "employee_id", "session_id", "missed", probability.alias("probability")
    )
