"""Column expressions for outcomes and simple scores."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from churnlift.functions.timeparse import days_before


def retained(churn: str | Column = "churn") -> Column:
    """Outcome ``y = 1 - churn``: staying is the good outcome, so a positive
    treatment effect means outreach helps keep the member."""
    c = F.col(churn) if isinstance(churn, str) else churn
    return (F.lit(1) - c).cast("int")


def perfect_uplift_score(churn: str = "churn", outreach: str = "outreach") -> Column:
    """The ideal ranking score ``y * (2T - 1)``: retained treated first,
    retained controls last. Its Qini curve is the upper reference curve."""
    return (retained(churn) * (F.lit(2) * F.col(outreach) - 1)).cast("double")


def tenure_baseline_score(
    signup: str | Column = "signup_date", cutoff: str = "2025-07-16 00:00:00", horizon_days: int = 365
) -> Column:
    """Baseline outreach priority from tenure alone: members who joined within
    the last ``horizon_days`` score ``(horizon - tenure) / horizon``, the newest
    highest; older members score 0.

    A model-free ranking to compare uplift models against, and a score the
    ranking and Qini jobs can run on before any model is fitted.
    """
    t = days_before(signup, cutoff)
    return (F.greatest(F.lit(0), F.lit(horizon_days) - t) / F.lit(float(horizon_days))).cast("double")
