"""Hypothesis tests: chi-square independence, Mann-Whitney U, Spearman.

Statistics are sums over small aggregated tables (cells, distinct values), so
only one row per test reaches the driver; p-values are evaluated on that row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelab.functions.missing import col, nan_to_null
from tablelab.functions.pvalues import chi2_upper_tail, normal_upper_tail, student_t_two_sided
from tablelab.operators.ranking import _join_on, broadcast_few, cumulative_ranks
from tablelab.sources.storage import write_new_table


def contingency_cells(df: DataFrame, rows: str, cols: str, groups: Sequence[str] = ()) -> DataFrame:
    """Observed and expected count of every (row, col) pair of present values, in every group.

    Every row class is paired with every column class of its group, so cells without
    rows are there too. E = row total x column total / n.
    """
    counts = (df.where(col(rows).isNotNull() & col(cols).isNotNull())
              .groupBy(*map(col, groups), col(rows).alias("_r"), col(cols).alias("_c")).agg(F.count(F.lit(1)).alias("observed")))
    row_totals = counts.groupBy(*groups, "_r").agg(F.sum("observed").alias("_rt"))
    column_totals = counts.groupBy(*groups, "_c").agg(F.sum("observed").alias("_ct"))
    sizes = counts.groupBy(*groups).agg(F.sum("observed").alias("_n"))
    pairs = _join_on(_join_on(row_totals, column_totals, groups), sizes, groups)
    return _join_on(pairs, counts, [*groups, "_r", "_c"], "left").select(
        *groups, F.col("_r").alias(rows), F.col("_c").alias(cols), F.coalesce("observed", F.lit(0)).cast("long").alias("observed"),
        (F.col("_rt").cast("double") * F.col("_ct") / F.col("_n")).alias("expected"), "_n")


def chi2_from_cells(cells: DataFrame, rows: str, cols: str, groups: Sequence[str] = ()) -> DataFrame:
    """chi2 with Yates' correction at one degree of freedom, p-value, dof, n, for every group."""
    diff = F.abs(F.col("observed") - F.col("expected"))
    total = lambda less: F.sum(F.pow(diff - less, 2) / F.col("expected"))
    stats = cells.groupBy(*groups).agg(F.count_distinct(col(rows)).alias("_nr"), F.count_distinct(col(cols)).alias("_nc"),
                                       F.first("_n").alias("n"), total(F.lit(0.0)).alias("_plain"),
                                       total(F.least(F.lit(0.5), diff)).alias("_corrected"))
    dof = (F.col("_nr") - 1) * (F.col("_nc") - 1)
    chi2 = F.when(dof == 1, F.col("_corrected")).otherwise(F.col("_plain"))
    out = stats.select(*groups, dof.cast("int").alias("dof"), F.col("n").cast("long").alias("n"), chi2.alias("_chi2"))
    return out.select(
        *groups, F.when(F.col("dof") == 0, F.lit(0.0)).otherwise(F.col("_chi2")).alias("chi2"),
        F.when(F.col("dof") == 0, F.lit(1.0)).otherwise(chi2_upper_tail(F.col("_chi2"), F.col("dof"))).alias("p_value"),
        "dof", "n")


def chi2_test(df: DataFrame, rows: str, cols: str) -> DataFrame:
    return chi2_from_cells(contingency_cells(df, rows, cols), rows, cols)


def u_tests(df: DataFrame, value: str, flag: str, groups: Sequence[str] = ()) -> DataFrame:
    """U test of ``value`` between flag 0 (x) and flag 1 (y) in every group, all in one pass.

    Returns the groups with u, n_x, n_y, z and the p-values of all three alternatives:
    p_value (the two differ), p_greater (x tends to be larger) and p_less (smaller).
    z and the p-values are null where a side is empty or all values are equal.

    Values are reduced to distinct values with counts, ranked with distributed
    mid-ranks, and the rank sum, tie term and z follow from sums.
    """
    base = nan_to_null(df.select(*map(col, groups), col(value).cast("double").alias("value"), col(flag).alias("_f")))
    base = base.where(F.col("value").isNotNull() & F.col("_f").isin(0, 1))
    counts = base.groupBy(*groups, "value").agg(F.count(F.lit(1)).alias("cnt"), F.count_if(F.col("_f") == 0).alias("nx"))
    s = cumulative_ranks(counts, groups).groupBy(*groups).agg(
        F.sum(F.col("nx") * F.col("midrank")).alias("rx"), F.sum("nx").alias("n1"), (F.sum("cnt") - F.sum("nx")).alias("n2"),
        F.sum(F.pow(F.col("cnt").cast("double"), 3) - F.col("cnt")).alias("ties"), F.count(F.lit(1)).alias("values"))
    n1, n2, n = F.col("n1").cast("double"), F.col("n2").cast("double"), (F.col("n1") + F.col("n2")).cast("double")
    u, mean = F.col("rx") - n1 * (n1 + 1) / 2, n1 * n2 / 2
    var = n1 * n2 / 12 * (n + 1 - F.try_divide(F.col("ties"), n * (n - 1)))
    sigma = F.when((F.col("values") > 1) & (n1 > 0) & (n2 > 0), F.sqrt(var))
    tail = lambda side: normal_upper_tail((side - mean - F.lit(0.5)) / sigma)
    larger = F.greatest(u, n1 * n2 - u)
    return s.select(*groups, u.alias("u"), F.col("n1").cast("long").alias("n_x"), F.col("n2").cast("long").alias("n_y"),
                    ((larger - mean - F.lit(0.5)) / sigma).alias("z"),
                    F.when(sigma.isNotNull(), F.least(F.lit(1.0), F.lit(2.0) * tail(larger))).alias("p_value"),
                    tail(u).alias("p_greater"), tail(n1 * n2 - u).alias("p_less"))


def mann_whitney(df: DataFrame, value: str, flag: str, alternative: str = "two-sided") -> DataFrame:
    """U test of ``value`` between flag 0 (x) and flag 1 (y), as one row; z is that of the two-sided test.

    The alternative is ``two-sided``, or that x tends to be ``greater`` or ``less`` than y.
    """
    p_value = {"two-sided": "p_value", "greater": "p_greater", "less": "p_less"}[alternative]
    return u_tests(df, value, flag).select("u", "n_x", "n_y", "z", F.col(p_value).alias("p_value"))


def spearman(df: DataFrame, x: str, y: str, groups: Sequence[str] = ()) -> DataFrame:
    """Rank correlation (Pearson on mid-ranks) with its two-sided t p-value, in every group.

    Rows missing either value are left out; rho and p_value are null where a column
    is constant or fewer than three rows are used. Equal pairs are counted first, so
    a frequent value is a few rows in the join, not all of its rows. That join gives
    each x the ranks of its y added up, and with them x is ranked.
    """
    base = nan_to_null(df.select(*map(col, groups), col(x).cast("double").alias("_x"), col(y).cast("double").alias("_y")))
    pairs = (base.where(F.col("_x").isNotNull() & F.col("_y").isNotNull())
             .groupBy(*groups, "_x", "_y").agg(F.count(F.lit(1)).alias("_n")))
    pairs = write_new_table(pairs, "value_pairs")
    sizes = broadcast_few(pairs.groupBy(*groups).agg(F.sum("_n").alias("_all")))

    def ranks(counts: DataFrame) -> DataFrame:
        # Ranks around their mean (n + 1) / 2 keep the sums of products small.
        return _join_on(cumulative_ranks(counts, groups), sizes, groups).withColumn("_rank", F.col("midrank") - (F.col("_all") + 1) / 2)

    of_y = ranks(pairs.groupBy(*groups, F.col("_y").alias("value")).agg(F.sum("_n").alias("cnt"))).select(*groups, "value", "_rank")
    summed = F.col("_n") * F.col("_rank")
    by_x = (_join_on(pairs, of_y, groups, extra=F.col("_y") == F.col("value"))
            .groupBy(*groups, F.col("_x").alias("value"))
            .agg(F.sum("_n").alias("cnt"), F.sum(summed).alias("_ranks_y"), F.sum(summed * F.col("_rank")).alias("_squares_y")))
    m = ranks(by_x).groupBy(*groups).agg(
        F.max("_all").alias("n"), F.sum(F.col("cnt") * F.col("_rank") * F.col("_rank")).alias("vx"),
        F.sum("_squares_y").alias("vy"), F.sum(F.col("_rank") * F.col("_ranks_y")).alias("cov"))
    valid = (F.col("n") >= 3) & (F.col("vx") > 0) & (F.col("vy") > 0)
    rho = F.when(valid, F.least(F.lit(1.0), F.greatest(F.lit(-1.0), F.col("cov") / F.sqrt(F.col("vx") * F.col("vy")))))
    out = m.select(*groups, rho.alias("rho"), F.coalesce("n", F.lit(0)).cast("long").alias("n"))
    dof = (F.col("n") - 2).cast("double")
    t = F.col("rho") * F.sqrt(F.try_divide(dof, F.lit(1.0) - F.col("rho") * F.col("rho")))
    p = F.when(F.abs(F.col("rho")) >= 1.0, F.lit(0.0)).otherwise(student_t_two_sided(t, dof))
    return out.select(*groups, "rho", p.alias("p_value"), "n")
