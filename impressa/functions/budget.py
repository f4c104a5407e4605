"""Budget, goal and score expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# KPI types whose campaigns carry click-through or interaction goals.
KPI_TYPES = ("CTR", "Interaction")


def remaining_budget(skip_daily_goal: Column, quota: Column, today: Column, units: Column,
                     lifetime: Column, headroom: float = 1.0) -> Column:
    """``floor(max(0, gap) * headroom)``; the gap is the daily quota left, or the
    lifetime units left when the campaign skips its daily goal."""
    gap = F.when(skip_daily_goal.eqNullSafe(False), quota - today).otherwise(units - lifetime)
    return F.floor(F.greatest(F.lit(0).cast("double"), gap.cast("double")) * F.lit(float(headroom))).cast("bigint")


def pacing_kpi_type(kpi_type: Column) -> Column:
    """Current planner: types ``-1`` and ``0`` (and a missing type) mean plain pacing."""
    return F.when(kpi_type.isNull() | kpi_type.isin("-1", "0"), F.lit("Pacing")).otherwise(kpi_type)


def zero_goal_kpi_type(kpi_type: Column, kpi_goal: Column) -> Column:
    """Older planners: a campaign with no KPI goal paces."""
    return F.when(kpi_goal == 0, F.lit("PACING")).otherwise(kpi_type)


def published_kpi_score(kpi_type: Column, kpi_score: Column) -> Column:
    """Score as the ad server reads it: CTR capped at 0.99; interaction rates are
    per cent, so divided by 0.01 and capped at 0.99; other types unchanged."""
    return (F.when(kpi_type == "CTR", F.least(F.lit(0.99), kpi_score))
             .when(kpi_type == "Interaction", F.least(F.lit(0.99), kpi_score / F.lit(0.01)))
             .otherwise(kpi_score))


def is_kpi_type(kpi_type: Column) -> Column:
    """True for click-through and interaction campaigns, matched with case."""
    return F.coalesce(kpi_type.isin(*KPI_TYPES), F.lit(False))
