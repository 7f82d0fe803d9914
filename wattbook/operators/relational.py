"""Relational building blocks: approved plans, greatest-per-group, lookups and bounded broadcasts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

APPROVED_STATUSES = (5, 10)


def phase(df: DataFrame, name: str) -> DataFrame:
    """Rows of one extract family (``general`` plan, ``asa`` annual, ``fsa`` final)."""
    return df.where(F.col("phase") == name)


def is_approved_plan() -> Column:
    """General submission with status 5 or 10 whose ``aaasubmissionid`` is NULL or exactly ''."""
    return (
        (F.col("phase") == "general")
        & F.col("statusid").isin(*APPROVED_STATUSES)
        & (F.col("aaasubmissionid").isNull() | (F.col("aaasubmissionid") == ""))
    )


def approved_plans(submissions: DataFrame) -> DataFrame:
    """General submissions with status 5 or 10 whose ``aaasubmissionid`` is NULL or exactly ''.

    Used by the money and site marts. An amendment id of ``''`` still counts as approved here.
    """
    return submissions.where(is_approved_plan())


def approved_plans_strict(submissions: DataFrame) -> DataFrame:
    """General submissions with status 5 or 10 and a NULL ``aaasubmissionid`` ('' fails).

    The energy marts use this stricter rule.
    """
    s = phase(submissions, "general")
    return s.where(F.col("statusid").isin(*APPROVED_STATUSES) & F.col("aaasubmissionid").isNull())


def latest_per_group(df: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Every row at its group's maximum ``order`` value; ties all stay.

    Rows with a NULL key or NULL order value are dropped first. The maxima come from a
    partially aggregated ``groupBy`` and are joined back on (keys, maximum), so even a group
    holding a large share of the rows is never sorted or buffered by one task.
    """
    clean = df.where(F.col(order).isNotNull())
    for k in keys:
        clean = clean.where(F.col(k).isNotNull())
    top = clean.groupBy(*keys).agg(F.max(order).alias(order))
    return clean.join(top, [*keys, order], "left_semi")


def lookup(df: DataFrame) -> DataFrame:
    """Mark a fixed-size lookup table (selection types, technology categories) for broadcast.

    Only tables whose row count does not grow with the data go through here; everything
    else is left to the optimizer's size estimate and adaptive execution.
    """
    return F.broadcast(df)
