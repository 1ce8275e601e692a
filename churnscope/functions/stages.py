"""Lifecycle stages and tenure bins as ``CASE`` expressions.

The label texts are the business's own and must stay exactly as written.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Lifecycle stage labels, stage 1 to 5: new user (tenure 0), 0-6 months,
# 7-12 months, 13-24 months, over 24 months.
STAGE_LABELS = ["新用户", "0-6个月", "7-12个月", "13-24个月", "24个月以上"]

# Ten-month tenure bin labels for the right-closed bins (0,10], (10,20],
# (20,30], (30,60], (60,100].
TENURE_BIN_LABELS = ["0-10月", "10-20月", "20-30月", "30-60月", "60月以上"]
TENURE_BIN_EDGES = [0.0, 10.0, 20.0, 30.0, 60.0, 100.0]


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def stage_order(tenure) -> Column:
    """Stage number 1-5 from tenure months; null or negative tenure gives null."""
    t = _col(tenure)
    return (F.when(t == 0, F.lit(1))
            .when((t > 0) & (t <= 6), F.lit(2))
            .when((t > 6) & (t <= 12), F.lit(3))
            .when((t > 12) & (t <= 24), F.lit(4))
            .when(t > 24, F.lit(5))
            .cast("bigint"))


def stage_label_of(order) -> Column:
    """Stage label for a stage number."""
    o = _col(order)
    expr = F.when(o == 1, F.lit(STAGE_LABELS[0]))
    for i, label in enumerate(STAGE_LABELS[1:], start=2):
        expr = expr.when(o == i, F.lit(label))
    return expr


def stage_label(tenure) -> Column:
    """Lifecycle stage label from tenure months."""
    return stage_label_of(stage_order(tenure))


def stage_order_of_label(label) -> Column:
    """Stage number for a stage label; unknown labels give null."""
    lab = _col(label)
    expr = F.when(lab == STAGE_LABELS[0], F.lit(1))
    for i, name in enumerate(STAGE_LABELS[1:], start=2):
        expr = expr.when(lab == name, F.lit(i))
    return expr.cast("bigint")


def tenure_bin(tenure) -> Column:
    """Right-closed ten-month bin label; 0, negative, above 100 or null give null."""
    t = _col(tenure)
    edges = TENURE_BIN_EDGES
    expr = None
    for lo, hi, label in zip(edges[:-1], edges[1:], TENURE_BIN_LABELS):
        cond = (t > lo) & (t <= hi)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def mobile_login_flag(device) -> Column:
    """1 when the login device is exactly ``Mobile Phone``, else 0 (null gives 0)."""
    return F.when(_col(device) == "Mobile Phone", F.lit(1)).otherwise(F.lit(0)).cast("bigint")
