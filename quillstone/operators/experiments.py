"""A/B experiment analysis.

Spark reduces raw exposure rows to sufficient statistics per experiment (counts,
sums, sums of squares); tests run on those reduced rows. Normal and chi-square tails
are Column expressions; Student's t and the exact Beta comparison need special
functions and run as vectorised pandas code on the reduced rows only.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.parsing import hex_prefix_int
from ..functions.stats import (Z_80, Z_975, chi2_1df_p, prob_beta_greater, t_two_sided_p,
                               two_sided_normal_p)


def assign_variant(experiment: Column, user: Column, split: float = 0.5) -> Column:
    """Deterministic assignment: B when the MD5 bucket of 'experiment:user' is below split * 100."""
    bucket = F.pmod(hex_prefix_int(F.concat_ws(":", experiment, user.cast("string"))), F.lit(100))
    return F.when(bucket < F.lit(split * 100), "B").otherwise("A")


def assignment_audit(exposures: DataFrame, split: float = 0.5) -> DataFrame:
    """Per (experiment, user): the hashed assignment, the distinct logged variants and
    whether any logged variant disagrees with it."""
    assigned = assign_variant(F.col("experiment"), F.col("user_id"), split)
    per_pair = exposures.groupBy("experiment", "user_id").agg(
        F.collect_set("variant").alias("_logged"))
    return per_pair.select(
        "experiment", "user_id", assigned.alias("assigned"),
        F.size("_logged").cast("int").alias("logged_variants"),
        F.exists("_logged", lambda v: v != assigned).alias("mismatch"))


def experiment_units(exposures: DataFrame) -> DataFrame:
    """One unit per (experiment, user) whose exposures all carry one variant; converted if
    any exposure converted; value = summed non-null revenue (0 if none)."""
    per_user = exposures.groupBy("experiment", "user_id").agg(
        F.countDistinct("variant").alias("_nv"), F.first("variant").alias("variant"),
        F.max("converted").alias("converted"),
        F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("value"))
    return per_user.filter(F.col("_nv") == 1).drop("_nv")


def arm_statistics(units: DataFrame, by: Sequence[str] = ("experiment",)) -> DataFrame:
    """Counts, conversions, value sums and sample variances per arm, one row per group."""
    def arm(v: str) -> list[Column]:
        is_v = F.col("variant") == v
        x = F.when(is_v, F.col("value"))
        return [F.count_if(is_v).alias(f"n_{v.lower()}"),
                F.sum(F.when(is_v, F.col("converted"))).cast("bigint").alias(f"conv_{v.lower()}"),
                F.avg(x).alias(f"mean_{v.lower()}"), F.var_samp(x).alias(f"var_{v.lower()}")]
    return units.groupBy(*by).agg(*arm("A"), *arm("B"))


def proportion_test(stats: DataFrame, alpha: float = 0.05) -> DataFrame:
    """Pooled two-proportion z test of B against A, with a sequential threshold and a
    promotion decision."""
    ra = F.col("conv_a") / F.col("n_a")
    rb = F.col("conv_b") / F.col("n_b")
    pooled = (F.col("conv_a") + F.col("conv_b")) / (F.col("n_a") + F.col("n_b"))
    se = F.sqrt(pooled * (1 - pooled) * (1 / F.col("n_a") + 1 / F.col("n_b")))
    z = F.try_divide(rb - ra, se)
    out = stats.select("experiment", "n_a", "n_b", "conv_a", "conv_b", ra.alias("rate_a"),
                       rb.alias("rate_b"), z.alias("z"))
    out = out.withColumn("p_value", two_sided_normal_p("z"))
    return out.select(
        "*", (F.col("p_value") < alpha).alias("significant"),
        (F.lit(alpha) / F.log(F.col("n_a"))).alias("sequential_threshold")
    ).withColumn("promote_b", F.col("significant") & (F.col("rate_b") > F.col("rate_a")))


def _t_p_values(batches):
    for pdf in batches:
        pdf = pdf.copy()
        pdf["p_value"] = [t_two_sided_p(t, df) if pd.notna(t) else None
                          for t, df in zip(pdf["t"], pdf["df"])]
        yield pdf


def t_test(stats: DataFrame) -> DataFrame:
    """Pooled-variance t test of mean value B minus A, with Cohen's d."""
    na, nb = F.col("n_a"), F.col("n_b")
    pooled_var = ((na - 1) * F.col("var_a") + (nb - 1) * F.col("var_b")) / (na + nb - 2)
    sp = F.sqrt(pooled_var)
    diff = F.col("mean_b") - F.col("mean_a")
    reduced = stats.select(
        "experiment", "mean_a", "mean_b",
        F.try_divide(diff, sp * F.sqrt(1 / na + 1 / nb)).alias("t"),
        (na + nb - 2).cast("bigint").alias("df"), F.try_divide(diff, sp).alias("cohens_d"))
    schema = "experiment string, mean_a double, mean_b double, t double, df bigint, cohens_d double, p_value double"
    return reduced.mapInPandas(_t_p_values, schema).select(
        "experiment", "mean_a", "mean_b", "t", "df", "p_value", "cohens_d")


def chi_square(exposures: DataFrame, by: Sequence[str]) -> DataFrame:
    """Chi-square test of independence of variant and conversion on each 2 x 2 table, with
    Yates continuity correction; NULL when an expected count is zero."""
    cells = exposures.groupBy(*by).agg(
        *[F.count_if((F.col("variant") == v) & (F.col("converted") == c)).alias(f"o_{v}{c}")
          for v in ("A", "B") for c in (0, 1)])
    n = sum(F.col(f"o_{v}{c}") for v in ("A", "B") for c in (0, 1))
    row = {v: F.col(f"o_{v}0") + F.col(f"o_{v}1") for v in ("A", "B")}
    col = {c: F.col(f"o_A{c}") + F.col(f"o_B{c}") for c in (0, 1)}
    terms = []
    any_zero = F.lit(False)
    for v in ("A", "B"):
        for c in (0, 1):
            e = row[v] * col[c] / n
            any_zero = any_zero | (e == 0)
            terms.append(F.pow(F.greatest(F.abs(F.col(f"o_{v}{c}") - e) - 0.5, F.lit(0.0)), 2) / e)
    chi2 = F.when(any_zero | (n == 0), None).otherwise(sum(terms))
    return cells.select(*by, chi2.alias("chi2")).withColumn("p_value", chi2_1df_p("chi2"))


def _bayes(batches):
    for pdf in batches:
        out = []
        for aa, ba, ab, bb in zip(pdf["alpha_a"], pdf["beta_a"], pdf["alpha_b"], pdf["beta_b"]):
            out.append(prob_beta_greater(ab, bb, aa, ba))
        pdf = pdf.copy()
        pdf["prob_b_better"] = out
        yield pdf


def bayesian_test(stats: DataFrame) -> DataFrame:
    """Beta(successes + 1, failures + 1) posteriors per arm: exact P(B > A) and the lift of
    the posterior means."""
    reduced = stats.select(
        "experiment", (F.col("conv_a") + 1).cast("double").alias("alpha_a"),
        (F.col("n_a") - F.col("conv_a") + 1).cast("double").alias("beta_a"),
        (F.col("conv_b") + 1).cast("double").alias("alpha_b"),
        (F.col("n_b") - F.col("conv_b") + 1).cast("double").alias("beta_b"))
    schema = ("experiment string, alpha_a double, beta_a double, alpha_b double, beta_b double, "
              "prob_b_better double")
    mean_a = F.col("alpha_a") / (F.col("alpha_a") + F.col("beta_a"))
    mean_b = F.col("alpha_b") / (F.col("alpha_b") + F.col("beta_b"))
    return reduced.mapInPandas(_bayes, schema).select(
        "experiment", "prob_b_better", (mean_b / mean_a - 1).alias("expected_lift"))


def sample_size(df: DataFrame, by: Sequence[str], value: Column, lift: float = 0.05) -> DataFrame:
    """Units per arm to detect a relative ``lift`` of the mean at alpha 0.05 and power 0.8."""
    stats = df.groupBy(*by).agg(F.avg(value).alias("mean"), F.var_samp(value).alias("variance"))
    n = F.ceil(F.lit(2 * (Z_975 + Z_80) ** 2) * F.col("variance") / F.pow(F.lit(lift) * F.col("mean"), 2))
    return stats.withColumn("n_per_arm", F.when(F.col("mean") != 0, n).cast("bigint"))


def adjust_p_values(tests: DataFrame, p: str, order: Sequence[str], family: Sequence[str] = ()) -> DataFrame:
    """Bonferroni and Benjamini-Hochberg adjusted p-values within each family of tests
    (the reduced table of tests, one row per test)."""
    fam = list(family)
    m = F.count("*").over(Window.partitionBy(*fam)) if fam else F.count("*").over(Window.partitionBy())
    ranked = tests.withColumn("_m", m).withColumn(
        "_i", F.row_number().over(Window.partitionBy(*fam).orderBy(p, *order)))
    raw = F.col(p) * F.col("_m") / F.col("_i")
    rev = Window.partitionBy(*fam).orderBy(F.desc("_i")).rowsBetween(Window.unboundedPreceding, 0)
    return (ranked.withColumn("bonferroni", F.least(F.lit(1.0), F.col(p) * F.col("_m")))
            .withColumn("bh", F.least(F.lit(1.0), F.min(raw).over(rev)))
            .withColumn("reject_bh", F.col("bh") < 0.05).drop("_m", "_i"))
