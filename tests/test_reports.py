"""Report text extraction on small texts written for the test (made-up figures)."""

from __future__ import annotations

import datetime as dt

from pesaflow.operators import reports as R


def test_revenue_statements(spark):
    text = ("Revenue performance, March 2024. Income Tax: KES 1,234.5 billion; VAT: Kes 80 million; "
            "Stamp duty: 12 thousand")
    docs = spark.createDataFrame([(1, text), (2, "Quarter 2023 had Excise: KES 5 billion")],
                                 "doc_id bigint, text string")
    got = {(r.doc_id, r.tax_head): r for r in R.extract_revenue_statements(docs).collect()}
    assert got[(1, "income_tax")].amount_kes == 1234.5e9
    assert got[(1, "vat")].amount_kes == 80e6
    assert got[(1, "stamp_duty")].amount_kes == 12.0
    assert got[(1, "income_tax")].report_date == dt.date(2024, 3, 1)
    assert got[(2, "excise")].amount_kes == 5e9 and got[(2, "excise")].report_date is None


def test_report_links(spark):
    html = ('<a href="/files/annual-report-2023.PDF">x</a> <a href="/files/menu.pdf">menu</a>'
            '<a class="l" href="/ir/q3">Interim <b>Results</b></a> <a href="https://cdn.example.org/f.html">Annual</a>'
            '<a href="/ir/q3">interim results again</a>')
    pages = spark.createDataFrame([(7, "https://bank.example.com/investors?x=1", html)],
                                  "page_id bigint, url string, html string")
    got = {(r.link, r.kind) for r in R.extract_report_links(pages).collect()}
    assert got == {("/files/annual-report-2023.PDF", "pdf"), ("https://bank.example.com/ir/q3", "anchor"),
                   ("https://cdn.example.org/f.html", "anchor")}


def test_html_table(spark):
    html = ("<table id='t'><tr><th>HS</th></tr>"
            "<tr><td>0303.89</td><td>Fish</td><td>1,250</td><td>4.5%</td><td>x</td></tr>"
            "<tr><td>1</td><td>short</td></tr></table><table><tr><td>ignored</td></tr></table>")
    pages = spark.createDataFrame([(1, html)], "page_id bigint, html string")
    rows = R.extract_html_table(pages).collect()
    assert [(r.hs_code, r.commodity, r.value, r.growth_rate) for r in rows] == [("0303.89", "Fish", "1250", "4.5%")]


def test_revenue_statements_match_python_regex_on_random_texts(spark):
    import random
    import re
    pattern = re.compile(r"([A-Za-z\s]+):\s*(?:KES|Kes|kes)?\s*([\d,]+\.?\d*)\s*(?:billion|million|thousand|bn|m|k)?",
                         re.IGNORECASE)
    rng = random.Random(7)
    pieces = ["Income Tax", " VAT", "kes", "KES ", "1,234.5", " billion", " million", " mn ", "k", ":", ": ", "2024",
              ".", ",", " and ", "Stamp", "\n", "(", "5", " thousand", "x:", "::", " bn"]
    texts = ["".join(rng.choice(pieces) for _ in range(rng.randint(0, 40))) for _ in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = {}
    for r in R.extract_revenue_statements(docs).collect():
        got.setdefault(r.doc_id, []).append((r.statement, r.name, r.amount_kes))
    for i, t in enumerate(texts):
        want = []
        for m in pattern.finditer(t):
            try:
                v = float(m.group(2).replace(",", ""))
            except ValueError:
                continue
            low = m.group(0).lower()
            v *= 1e9 if "billion" in low else 1e6 if "million" in low else 1.0
            want.append((m.group(1).strip(), v))
        mine = [(n, v) for _, n, v in sorted(got.get(i, []))]
        assert mine == want, (t, mine, want)


def test_results_figures(spark):
    text = ("Results for the Year ended 31 March 2024.\nTotal revenue grew to KES 335,420 million. EBITDA of 160,1 "
            "billion\nNet income 52,000. Earnings per share 1.3; no payout")
    docs = spark.createDataFrame([(1, text), (2, "nothing here")], "doc_id bigint, text string")
    got = {r.doc_id: r for r in R.extract_results(docs).collect()}
    assert got[1].reporting_period == "Year ended 31 March 2024"
    assert got[1].revenue == 335420e6 and got[1].ebitda == 1601e9 and got[1].net_profit == 52000.0
    assert got[1].earnings_per_share == 1.3 and got[1].dividend_per_share == 0.0
    assert got[2].reporting_period == "unknown" and got[2].revenue == 0.0


def test_filing_labels(spark):
    from pesaflow.operators.statements import map_filing_labels
    rows = [("Profit After Tax", "FY2023", 10.0), ("profit after tax", "FY2023", 1.0), ("Notes", "FY2023", 2.0),
            ("Total Assets", "FY2023", 90.0)]
    df = spark.createDataFrame(rows, "label string, period string, value double")
    got = sorted(tuple(r) for r in map_filing_labels(df).collect())
    assert got == [("Average Earning Assets", "FY2023", 90.0), ("Net Income", "FY2023", 10.0)]


def test_contraband_and_unpivot(spark):
    import datetime as dt
    from decimal import Decimal

    from pesaflow.operators.fiscal import contraband_score, unpivot_years
    from pesaflow.sources.tables import SCHEMAS
    # made-up declarations and country scores for the test
    d = dt.date(2024, 1, 1)
    one = Decimal(1)
    rows = [(1, d, "0303.89", "Fish", "CN", "P1", 10.0, one, one, 90.0),
            (2, d, "030389", "Fish", "ZZ", "P2", 10.0, one, one, 50.0)]
    customs = spark.createDataFrame(rows, SCHEMAS["customs_declarations"])
    risk = spark.createDataFrame([("CN", 200.0)], "origin_country string, risk_score double")
    got = {r.declaration_id: r.contraband_score for r in contraband_score(customs, risk).collect()}
    assert got == {1: 100.0, 2: 20.0}
    wide = spark.createDataFrame([("Agri-\nculture", "1,200", "–5", "n/a")],
                                 "industry string, `2021` string, `2022` string, `2023` string")
    out = sorted(tuple(r) for r in unpivot_years(wide, "industry").collect())
    assert out == [("Agri- culture", 2021, 1200.0), ("Agri- culture", 2022, -5.0), ("Agri- culture", 2023, None)]
