"""Experiment jobs over the exposure log (``ab_exposures``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.parsing import clean_text
from ..operators import experiments as ex
from ..operators.joins import range_totals
from ..sources.tables import read_table
from .events import UNIQUE_EVENTS_SQL, unique_events


def _exposures(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "ab_exposures")


def _two_sided_p_sql(x: str) -> str:
    """P(|Z| > |x|) in SQL: the mean of exp(-x^2 / (2 sin^2 t)) over t in the first quadrant."""
    return f"list_avg(list_transform(range(2000), lambda i: exp(-({x}) * ({x}) / (2.0 * pow(sin((i + 0.5) * pi() / 4000), 2)))))"


EXPERIMENT_ASSIGNMENT_SQL = """WITH p AS (SELECT experiment, user_id, list(DISTINCT variant) AS logged FROM ab_exposures GROUP BY 1, 2),
a AS (SELECT *, CASE WHEN (CAST(('0x' || substr(md5(experiment || ':' || CAST(user_id AS VARCHAR)), 1, 8)) AS BIGINT) % 100) < 50
                     THEN 'B' ELSE 'A' END AS assigned FROM p)
SELECT experiment, user_id, assigned, CAST(len(logged) AS INTEGER) AS logged_variants,
       len(list_filter(logged, lambda v: v <> assigned)) > 0 AS mismatch FROM a"""


def experiment_assignment(spark: SparkSession, root: str, split: float = 0.5) -> DataFrame:
    """Deterministic hashed A/B assignment per user and experiment, audited against the log."""
    return ex.assignment_audit(_exposures(spark, root), split)


UNITS_CTE_SQL = """units AS (SELECT experiment, user_id, min(variant) AS variant, max(converted) AS converted,
       coalesce(sum(revenue), 0) AS value FROM ab_exposures GROUP BY 1, 2 HAVING count(DISTINCT variant) = 1),
arms AS (SELECT experiment,
  count(*) FILTER (WHERE variant = 'A') AS n_a, count(*) FILTER (WHERE variant = 'B') AS n_b,
  CAST(sum(converted) FILTER (WHERE variant = 'A') AS BIGINT) AS conv_a,
  CAST(sum(converted) FILTER (WHERE variant = 'B') AS BIGINT) AS conv_b,
  avg(value) FILTER (WHERE variant = 'A') AS mean_a, avg(value) FILTER (WHERE variant = 'B') AS mean_b,
  var_samp(value) FILTER (WHERE variant = 'A') AS var_a, var_samp(value) FILTER (WHERE variant = 'B') AS var_b
  FROM units GROUP BY 1)"""

EXPERIMENT_PROPORTION_TEST_SQL = f"""WITH {UNITS_CTE_SQL},
z AS (SELECT experiment, n_a, n_b, conv_a, conv_b, conv_a / n_a AS rate_a, conv_b / n_b AS rate_b,
  (conv_b / n_b - conv_a / n_a) / sqrt(((conv_a + conv_b) / (n_a + n_b)) * (1 - (conv_a + conv_b) / (n_a + n_b))
        * (1.0 / n_a + 1.0 / n_b)) AS z FROM arms)
SELECT *, {_two_sided_p_sql('z')} AS p_value, {_two_sided_p_sql('z')} < 0.05 AS significant,
  0.05 / ln(n_a) AS sequential_threshold,
  {_two_sided_p_sql('z')} < 0.05 AND rate_b > rate_a AS promote_b
FROM z"""


def experiment_proportion_test(spark: SparkSession, root: str) -> DataFrame:
    """Two-proportion z test of conversion between variants per experiment."""
    return ex.proportion_test(ex.arm_statistics(ex.experiment_units(_exposures(spark, root))))


def experiment_t_test(spark: SparkSession, root: str) -> DataFrame:
    """Pooled-variance t test and effect size of revenue per user between variants."""
    return ex.t_test(ex.arm_statistics(ex.experiment_units(_exposures(spark, root))))


EXPERIMENT_CHI_SQUARE_CTE_SQL = """cells AS (SELECT experiment, segment,
  count(*) FILTER (WHERE variant = 'A' AND converted = 0) AS a0, count(*) FILTER (WHERE variant = 'A' AND converted = 1) AS a1,
  count(*) FILTER (WHERE variant = 'B' AND converted = 0) AS b0, count(*) FILTER (WHERE variant = 'B' AND converted = 1) AS b1
  FROM ab_exposures GROUP BY 1, 2),
e AS (SELECT *, a0 + a1 + b0 + b1 AS n, (a0 + a1) * (a0 + b0) / (a0 + a1 + b0 + b1) AS ea0,
  (a0 + a1) * (a1 + b1) / (a0 + a1 + b0 + b1) AS ea1, (b0 + b1) * (a0 + b0) / (a0 + a1 + b0 + b1) AS eb0,
  (b0 + b1) * (a1 + b1) / (a0 + a1 + b0 + b1) AS eb1 FROM cells),
c AS (SELECT experiment, segment, CASE WHEN ea0 = 0 OR ea1 = 0 OR eb0 = 0 OR eb1 = 0 THEN NULL ELSE
  pow(greatest(abs(a0 - ea0) - 0.5, 0), 2) / ea0 + pow(greatest(abs(a1 - ea1) - 0.5, 0), 2) / ea1
  + pow(greatest(abs(b0 - eb0) - 0.5, 0), 2) / eb0 + pow(greatest(abs(b1 - eb1) - 0.5, 0), 2) / eb1 END AS chi2 FROM e),
chi AS (SELECT experiment, segment, chi2, """ + _two_sided_p_sql("sqrt(chi2)") + """ AS p_value FROM c)"""

EXPERIMENT_CHI_SQUARE_SQL = f"WITH {EXPERIMENT_CHI_SQUARE_CTE_SQL}\nSELECT * FROM chi"


def experiment_chi_square(spark: SparkSession, root: str) -> DataFrame:
    """Chi-square test of independence between variant and conversion per experiment and segment."""
    return ex.chi_square(_exposures(spark, root), ["experiment", "segment"])


EXPERIMENT_BAYESIAN_SQL = f"""WITH {UNITS_CTE_SQL},
p AS (SELECT experiment, conv_a + 1.0 AS aa, n_a - conv_a + 1.0 AS ba, conv_b + 1.0 AS ab, n_b - conv_b + 1.0 AS bb FROM arms),
s AS (SELECT experiment, sum(exp(lgamma(aa + i) + lgamma(ba + bb) - lgamma(aa + i + ba + bb) - ln(bb + i)
         - (lgamma(1 + i) + lgamma(bb) - lgamma(1 + i + bb)) - (lgamma(aa) + lgamma(ba) - lgamma(aa + ba)))) AS pr
      FROM p, LATERAL (SELECT unnest(range(0, CAST(ab AS BIGINT))) AS i) GROUP BY experiment)
SELECT p.experiment, least(greatest(s.pr, 0), 1) AS prob_b_better,
  (ab / (ab + bb)) / (aa / (aa + ba)) - 1 AS expected_lift FROM p JOIN s USING (experiment)"""


def experiment_bayesian(spark: SparkSession, root: str) -> DataFrame:
    """Probability that B beats A and expected lift under Beta posteriors."""
    return ex.bayesian_test(ex.arm_statistics(ex.experiment_units(_exposures(spark, root))))


EXPERIMENT_SAMPLE_SIZE_SQL = """WITH s AS (SELECT segment, avg(coalesce(revenue, 0)) AS mean,
  var_samp(coalesce(revenue, 0)) AS variance FROM ab_exposures GROUP BY 1)
SELECT segment, mean, variance, CASE WHEN mean = 0 THEN NULL ELSE
  CAST(ceil(2 * pow(1.959964 + 0.841621, 2) * variance / pow(0.05 * mean, 2)) AS BIGINT) END AS n_per_arm FROM s"""


def experiment_sample_size(spark: SparkSession, root: str, lift: float = 0.05) -> DataFrame:
    """Users per arm needed to detect the relative lift in each segment's revenue per exposure."""
    return ex.sample_size(_exposures(spark, root), ["segment"], F.coalesce("revenue", F.lit(0.0)), lift)


EXPERIMENT_P_ADJUST_SQL = f"""WITH {EXPERIMENT_CHI_SQUARE_CTE_SQL},
t AS (SELECT experiment, segment, p_value, count(*) OVER () AS m,
        row_number() OVER (ORDER BY p_value, experiment, segment) AS i FROM chi WHERE p_value IS NOT NULL),
r AS (SELECT *, least(1.0, min(p_value * m / i) OVER (ORDER BY i DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) AS bh FROM t)
SELECT experiment, segment, p_value, least(1.0, p_value * m) AS bonferroni, bh, bh < 0.05 AS reject_bh FROM r"""


def experiment_p_adjust(spark: SparkSession, root: str) -> DataFrame:
    """Bonferroni and Benjamini-Hochberg adjustment of the chi-square p-values (one family)."""
    tests = experiment_chi_square(spark, root).filter(F.col("p_value").isNotNull()).select(
        "experiment", "segment", "p_value")
    return ex.adjust_p_values(tests, "p_value", ["experiment", "segment"]).select(
        "experiment", "segment", "p_value", "bonferroni", "bh", "reject_bh")


EXPOSURE_FOLLOWUP_SQL = f"""WITH {UNIQUE_EVENTS_SQL},
e AS (SELECT user_id, event_ts, lower(trim(event_type)) = 'purchase' AS bought, amount FROM ue),
x AS (SELECT *, row_number() OVER () AS n FROM ab_exposures)
SELECT any_value(x.exposure_id) AS exposure_id, any_value(x.experiment) AS experiment, any_value(x.variant) AS variant,
  any_value(x.user_id) AS user_id, any_value(x.exposed_at) AS exposed_at, count(e.user_id) AS events,
  count(*) FILTER (WHERE e.bought) AS purchases, coalesce(sum(e.amount) FILTER (WHERE e.bought), 0) AS revenue,
  min(e.event_ts) FILTER (WHERE e.bought) AS first_purchase_ts
FROM x LEFT JOIN e ON e.user_id = x.user_id AND e.event_ts >= x.exposed_at AND e.event_ts < x.exposed_at + INTERVAL 7 DAY
GROUP BY x.n"""


def exposure_followup(spark: SparkSession, root: str, span: str = "7 days") -> DataFrame:
    """What each exposed user did in the ``span`` after the exposure: events, purchases, their
    revenue and the first of them. Overlapping periods of a user count an event each."""
    exposures = _exposures(spark, root).select("exposure_id", "experiment", "variant", "user_id", "exposed_at")
    bought = F.coalesce(clean_text("event_type") == "purchase", F.lit(False))
    found = range_totals(
        exposures.withColumn("until", F.col("exposed_at") + F.expr(f"INTERVAL '{span}'")),
        unique_events(spark, root, ["user_id", "event_ts", "event_type", "amount"]), "user_id", "exposed_at", "until", "event_ts",
        {"events": F.lit(1).cast("long"), "purchases": bought.cast("long"),
         "revenue": F.when(bought, F.col("amount")).otherwise(0.0)}, first="purchases")
    return found.select(*exposures.columns, "events", "purchases", "revenue", F.col("first_purchases").alias("first_purchase_ts"))
