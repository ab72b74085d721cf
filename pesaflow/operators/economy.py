"""National-accounts views: GDP, tax-to-GDP, VAT gaps and taxpayer registrations.

Inputs are long tables of the economic survey (industry, year, measure), VAT
collections per sector and year, and the taxpayer register. Revenue comes from
``tax_collections`` (see ``fiscal.latest_collections``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pesaflow.functions.allocation import share_out
from pesaflow.functions.columns import pct


def tax_to_gdp(gdp: DataFrame, revenue: DataFrame) -> DataFrame:
    """Per GDP year: total GDP, total revenue (null for years without revenue) and revenue
    as a percentage of GDP. ``gdp`` has (year, gdp_current_prices_m_kes) per industry,
    ``revenue`` (year, actual_m_kes) per month and tax head."""
    g = gdp.groupBy("year").agg(F.sum("gdp_current_prices_m_kes").alias("total_gdp_m_kes"))
    r = revenue.groupBy("year").agg(F.sum("actual_m_kes").alias("total_revenue_m_kes"))
    return g.join(r, "year", "left").withColumn(
        "tax_to_gdp_ratio_percent", pct("total_revenue_m_kes", "total_gdp_m_kes"))


def merge_economic_survey(gdp_long: DataFrame, growth_long: DataFrame) -> DataFrame:
    """GDP and growth by (industry, year) from two long tables, outer-joined; rows with
    both measures missing, a blank industry or a 'Current Prices' caption are dropped."""
    j = gdp_long.join(growth_long, ["industry", "year"], "full")
    industry = F.trim(F.col("industry"))
    return (j.dropna(how="all", subset=["gdp_current_prices_m_kes", "growth_rate_percent"])
            .where(industry.isNotNull() & (industry != "")
                   & ~F.lower(industry).contains("current prices"))
            .select("industry", "year", "gdp_current_prices_m_kes", "growth_rate_percent"))


def gdp_ranking(survey: DataFrame, since: int = 2021) -> DataFrame:
    """Industries from ``since`` on, newest year first and largest GDP first (missing GDP
    first, as the survey tables list them)."""
    return (survey.where(F.col("year") >= since)
            .select("year", "industry", "gdp_current_prices_m_kes", "growth_rate_percent")
            .orderBy(F.col("year").desc(), F.col("gdp_current_prices_m_kes").desc_nulls_first(), "industry"))


def vat_gap(sectors: DataFrame, rate: float = 0.16) -> DataFrame:
    """Per sector and year: theoretical VAT = sector GDP x ``rate``, the gap to actual VAT
    and C-efficiency = actual / theoretical to 4 places (null at zero theoretical VAT)."""
    theoretical = F.col("sector_gdp_m_kes") * F.lit(rate)
    return sectors.select(
        "sector", "year", "sector_gdp_m_kes", theoretical.alias("theoretical_vat_m_kes"), "actual_vat_m_kes",
        (theoretical - F.col("actual_vat_m_kes")).alias("vat_gap_m_kes"),
        F.round(F.when(theoretical != 0, F.col("actual_vat_m_kes") / theoretical), 4).alias("c_efficiency_ratio"))


def vat_efficiency_trend(vat: DataFrame) -> DataFrame:
    """The VAT gap rows with each sector's previous year's C-efficiency."""
    w = Window.partitionBy("sector").orderBy("year")
    return vat.withColumn("prev_year_efficiency", F.lag("c_efficiency_ratio").over(w))


def industry_vat(taxpayers: DataFrame, vat: DataFrame, value_added: DataFrame) -> DataFrame:
    """What each industry's registered taxpayers paid of a year's VAT, beside its value added: the input of ``vat_gap``.

    ``taxpayers`` is the register (sector, pin, registered_on, is_active), ``vat`` has the VAT
    collected by year, ``value_added`` the value added by sector and year. VAT is booked by tax
    head, not by payer. So it is shared out over the sectors by value added times the share of
    their customers that were registered by the end of the year and are active. The parts add up
    to the VAT collected, but for sectors without value added or without customers, which have no row.
    """
    sector = F.initcap(F.trim("sector"))
    # One row per sector and year of registration, before any join.
    joined = taxpayers.where(sector.isNotNull()).groupBy(sector.alias("sector"), F.year("registered_on").alias("since")).agg(
        F.count(F.lit(1)).alias("customers"), F.count_if(F.col("pin").isNotNull() & F.col("is_active")).alias("paying"))
    years = value_added.join(vat, "year").join(joined, "sector")
    rows = years.groupBy("sector", "year", "sector_gdp_m_kes", "collected").agg(
        F.sum("customers").alias("customers"), F.coalesce(F.sum(F.when(F.col("since") <= F.col("year"), F.col("paying"))), F.lit(0)).alias("paying"))
    weight = F.col("sector_gdp_m_kes").cast("double") * F.col("paying") / F.col("customers")
    return share_out(rows, ["year"], "collected", weight, ["sector"], "actual_vat_m_kes").select(
        "sector", "year", "sector_gdp_m_kes", "actual_vat_m_kes", F.col("paying").alias("taxpayers"))


def registrations_summary(taxpayers: DataFrame) -> DataFrame:
    """Per county, sector and registration month: registrations with a PIN and how many
    of them are active."""
    return (taxpayers.groupBy("county", "sector", F.trunc("registration_date", "month").alias("registration_month"))
            .agg(F.count("pin").alias("new_registrations"),
                 F.count_if(F.coalesce(F.col("is_active"), F.lit(False))).alias("active_registrations")))


TAXPAYER_REGISTRATIONS_SQL = """
SELECT county, sector, CAST(date_trunc('month', registered_on) AS DATE) AS registration_month,
  count(pin) AS new_registrations, count(*) FILTER (WHERE is_active) AS active_registrations
FROM customer_records GROUP BY ALL
"""
