"""Extraction jobs over the landed report texts (``documents``) and web pages (``pages``)."""

from __future__ import annotations

from pesaflow.operators import reports as R
from pesaflow.sources.tables import read_table


def extract_revenue_statements(spark, base):
    return R.extract_revenue_statements(read_table(spark, base, "documents"))


def extract_report_links(spark, base):
    return R.extract_report_links(read_table(spark, base, "pages"))


def extract_html_table(spark, base):
    return R.extract_html_table(read_table(spark, base, "pages"))
