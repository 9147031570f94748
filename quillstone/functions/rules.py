"""Business rule presets as Column expressions.

Each preset is a named band table; the first matching condition wins. Scores are
added as integer hundredths and divided once, so a threshold such as 0.7 is met
exactly when the terms say so (no floating-point drift), in Spark and in SQL alike.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .parsing import clean_text, col_of

# Band presets: (upper bound exclusive, label) in order; the last label is the fallback.
SALARY_RANGE = [(30000, "Low"), (70000, "Medium")], "High"
SALARY_CATEGORY = [(30000, "low"), (70000, "medium")], "high"
SALARY_BRACKET = [(50000, "low"), (100000, "medium")], "high"
VISIT_FREQUENCY = [(5, "low"), (20, "medium")], "high"
AGE_GROUP = [(30, "young"), (50, "middle")], "senior"
AGE_BAND = [(25, "18-24"), (35, "25-34"), (50, "35-49")], "50+"

# Lead score, stream preset, in hundredths: salary above 80000 / 50000, visits above 25 / 10,
# and the last action.
LEAD_SCORE_STREAM = {
    "salary": [(80000, 30), (50000, 20)], "salary_else": 10,
    "visits": [(25, 30), (10, 20)], "visits_else": 5,
    "actions": {"form_submit": 35, "email_click": 20, "web_view": 10}, "action_else": 0,
    "cap": None,
}
# Lead score, serving preset, in hundredths, capped at 0.95.
LEAD_SCORE_SERVING = {
    "salary": [(80000, 30), (50000, 20)], "salary_else": 0,
    "visits": [(20, 30), (10, 20)], "visits_else": 0,
    "actions": {"form_submit": 40, "email_click": 20}, "action_else": 0,
    "cap": 95,
}
# Lead bands on the probability: converts at 0.5; hot from 0.7, warm from 0.4.
CONVERT_AT = 0.5
HOT_AT = 0.7
WARM_AT = 0.4


def bucketize(c, preset, null_label: str | None = None) -> Column:
    """Ordered bands of a numeric column; NULL falls to ``null_label`` or the last band."""
    bounds, last = preset
    x = col_of(c)
    expr = None
    for bound, label in bounds:
        expr = F.when(x < bound, label) if expr is None else expr.when(x < bound, label)
    expr = expr.otherwise(last)
    if null_label is not None:
        expr = F.when(x.isNull(), null_label).otherwise(expr)
    return expr


def _above_terms(x: Column, steps, otherwise: int) -> Column:
    expr = None
    for bound, points in steps:
        expr = F.when(x > bound, points) if expr is None else expr.when(x > bound, points)
    return expr.otherwise(otherwise)


def lead_score_hundredths(salary, visits, action, preset=LEAD_SCORE_STREAM) -> Column:
    """Additive lead score in integer hundredths (NULL or NaN inputs take the lowest term)."""
    s = col_of(salary)
    s = F.when(F.isnan(s), None).otherwise(s)
    a = clean_text(action)
    action_expr = None
    for name, points in preset["actions"].items():
        action_expr = (F.when(a == name, points) if action_expr is None
                       else action_expr.when(a == name, points))
    total = (_above_terms(s, preset["salary"], preset["salary_else"])
             + _above_terms(col_of(visits), preset["visits"], preset["visits_else"])
             + action_expr.otherwise(preset["action_else"]))
    if preset.get("cap") is not None:
        total = F.least(total, F.lit(preset["cap"]))
    return total


def lead_band(p) -> Column:
    x = col_of(p)
    return F.when(x >= HOT_AT, "hot").when(x >= WARM_AT, "warm").otherwise("cold")


def score_leads(df, salary="salary", visits="web_visits", action="last_action",
                preset=LEAD_SCORE_STREAM):
    """Add ``score``, ``predicted_conversion`` and ``band`` from the additive rule."""
    h = lead_score_hundredths(salary, visits, action, preset)
    return (df.withColumn("_score_h", h)
            .withColumn("score", F.col("_score_h") / F.lit(100.0))
            .withColumn("predicted_conversion", (F.col("_score_h") >= 50).cast("int"))
            .withColumn("band", F.when(F.col("_score_h") >= 70, "hot")
                        .when(F.col("_score_h") >= 40, "warm").otherwise("cold"))
            .drop("_score_h"))


def churn_risk_hundredths(avg_time_spent, web_visits, total_purchases, salary) -> Column:
    """Churn risk in hundredths: short visits 30, few web visits 20, no purchases 30, low salary 20."""
    return (F.when(col_of(avg_time_spent) < 5, 30).otherwise(0)
            + F.when(col_of(web_visits) < 3, 20).otherwise(0)
            + F.when(col_of(total_purchases) == 0, 30).otherwise(0)
            + F.when(col_of(salary) < 50000, 20).otherwise(0))


def value_tier(c) -> Column:
    """Customer value tier: above 10000 VIP, above 5000 Premium, above 1000 Regular, else New."""
    x = col_of(c)
    return (F.when(x > 10000, "VIP").when(x > 5000, "Premium")
            .when(x > 1000, "Regular").otherwise("New"))


def cluster_label(mean_salary, mean_visits, mean_age) -> Column:
    """Business label of a cluster from its unscaled means."""
    return (F.when(col_of(mean_salary) > 80000, "premium")
            .when(col_of(mean_visits) > 30, "high_engagement")
            .when(col_of(mean_age) < 30, "young")
            .otherwise("regular"))


def surge_multiplier(ratio) -> Column:
    """Demand over supply to a price multiplier; no supply gives the top step."""
    r = col_of(ratio)
    return (F.when(r.isNull(), 2.5).when(r < 1, 1.0).when(r < 2, 1.2)
            .when(r < 3, 1.5).when(r < 5, 2.0).otherwise(2.5))
