"""Mobile-loan cohort analytics over ``loan_book``: vintage curves and matrices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pesaflow.functions.columns import money, pct

KEY = ("product", "cohort_month", "month_offset")
MATRIX_OFFSETS = (0, 3, 6, 12, 18, 23)


def observations(loan_book: DataFrame) -> DataFrame:
    """One row per product, cohort and month offset (repeated rows are copies)."""
    return loan_book.dropDuplicates(list(KEY))


def vintage_curves(loan_book: DataFrame) -> DataFrame:
    """Repayment and default rates per observation, unclamped (reversals go negative)."""
    d = "amount_disbursed_m_kes"
    return observations(loan_book).select(
        "product", "cohort_month", "month_offset", "observation_month",
        pct("amount_repaid_m_kes", d).alias("repayment_pct"),
        pct("npl_amount_m_kes", d).alias("default_pct"))


def vintage_matrix(loan_book: DataFrame, offsets=MATRIX_OFFSETS) -> DataFrame:
    """Cohort rows, one default-rate column per chosen month offset."""
    curves = vintage_curves(loan_book).where(F.col("month_offset").isin(*offsets))
    wide = (curves.groupBy("product", "cohort_month")
            .pivot("month_offset", list(offsets)).agg(F.max("default_pct")))
    # cohorts observed only at other offsets still get a row of nulls
    cohorts = observations(loan_book).select("product", "cohort_month").distinct()
    out = cohorts.join(wide, ["product", "cohort_month"], "left")
    return out.select("product", "cohort_month",
                      *[F.col(str(o)).cast("double").alias(f"m{o}") for o in offsets])


def collection_efficiency(loan_book: DataFrame) -> DataFrame:
    per = observations(loan_book).groupBy("product", "cohort_month", "observation_month").agg(
        money(F.sum("amount_disbursed_m_kes")).alias("disbursed"),
        money(F.sum("amount_repaid_m_kes")).alias("repaid"))
    return per.withColumn("efficiency_pct", pct("repaid", "disbursed"))


def vintage_performance(loan_book: DataFrame) -> DataFrame:
    """Per cohort: last offset seen, disbursement, peak default rate and summed figures."""
    per = observations(loan_book).groupBy("product", "cohort_month").agg(
        F.max("month_offset").alias("max_offset"),
        F.max("amount_disbursed_m_kes").alias("disbursed"),
        F.max("npl_amount_m_kes").alias("_peak_npl"),
        money(F.sum("amount_disbursed_m_kes")).alias("disbursed_sum"),
        F.sum("active_loans_count").cast("bigint").alias("active_loans_sum"))
    return per.select("product", "cohort_month", "max_offset", "disbursed",
                      pct("_peak_npl", "disbursed").alias("peak_default_pct"),
                      "disbursed_sum", "active_loans_sum")


def overdraft_performance(loan_book: DataFrame) -> DataFrame:
    """Per product and observation month: money disbursed to the cohorts observed that
    month, their cumulative repayment, and the unrepaid share
    ``100 - repaid / disbursed * 100`` to 2 places (null when nothing was disbursed)."""
    per = observations(loan_book).groupBy("product", "observation_month").agg(
        F.count(F.lit(1)).alias("cohorts"),
        money(F.sum("amount_disbursed_m_kes")).alias("disbursed"),
        money(F.sum("amount_repaid_m_kes")).alias("repaid"))
    return per.withColumn("npl_pct", F.round(F.lit(100.0) - pct("repaid", "disbursed"), 2))


# Reference SQL (DuckDB, tables as views by name) stating what the jobs above return.
_OBSERVATIONS_SQL = """
WITH o AS (SELECT DISTINCT ON (product, cohort_month, month_offset) * FROM loan_book)
"""

VINTAGE_CURVES_SQL = _OBSERVATIONS_SQL + """
SELECT product, cohort_month, month_offset, observation_month,
  CASE WHEN amount_disbursed_m_kes <> 0 THEN amount_repaid_m_kes::DOUBLE / amount_disbursed_m_kes::DOUBLE * 100 END
    AS repayment_pct,
  CASE WHEN amount_disbursed_m_kes <> 0 THEN npl_amount_m_kes::DOUBLE / amount_disbursed_m_kes::DOUBLE * 100 END
    AS default_pct
FROM o
"""

COLLECTION_EFFICIENCY_SQL = _OBSERVATIONS_SQL + """
SELECT product, cohort_month, observation_month, sum(amount_disbursed_m_kes) AS disbursed,
  sum(amount_repaid_m_kes) AS repaid,
  CASE WHEN sum(amount_disbursed_m_kes) <> 0
    THEN sum(amount_repaid_m_kes)::DOUBLE / sum(amount_disbursed_m_kes)::DOUBLE * 100 END AS efficiency_pct
FROM o GROUP BY product, cohort_month, observation_month
"""

VINTAGE_PERFORMANCE_SQL = _OBSERVATIONS_SQL + """
SELECT product, cohort_month, max(month_offset) AS max_offset, max(amount_disbursed_m_kes) AS disbursed,
  CASE WHEN max(amount_disbursed_m_kes) <> 0
    THEN max(npl_amount_m_kes)::DOUBLE / max(amount_disbursed_m_kes)::DOUBLE * 100 END AS peak_default_pct,
  sum(amount_disbursed_m_kes) AS disbursed_sum, sum(active_loans_count) AS active_loans_sum
FROM o GROUP BY product, cohort_month
"""

VINTAGE_MATRIX_SQL = _OBSERVATIONS_SQL + """
, c AS (SELECT product, cohort_month, month_offset,
          CASE WHEN amount_disbursed_m_kes <> 0
               THEN CAST(npl_amount_m_kes AS DOUBLE) / CAST(amount_disbursed_m_kes AS DOUBLE) * 100 END AS d
        FROM o)
SELECT product, cohort_month,
  max(d) FILTER (WHERE month_offset = 0) AS m0, max(d) FILTER (WHERE month_offset = 3) AS m3,
  max(d) FILTER (WHERE month_offset = 6) AS m6, max(d) FILTER (WHERE month_offset = 12) AS m12,
  max(d) FILTER (WHERE month_offset = 18) AS m18, max(d) FILTER (WHERE month_offset = 23) AS m23
FROM c GROUP BY product, cohort_month
"""
