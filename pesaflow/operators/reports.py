"""Figures and links pulled out of report text and web pages.

Each operator takes a table of documents or pages and works on every text in
full with Spark's regular-expression functions: all matches of a pattern come
out as an array per text and are exploded into rows, so texts of any length
and number are handled by the executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MONTHS = ("January", "February", "March", "April", "May", "June", "July", "August", "September", "October", "November", "December")
# Money as reports write it: perhaps a currency, digits with commas, perhaps a unit.
CURRENCIES = ("KES", "KSh", "Sh")
NUMBER = r"[0-9][0-9,]*(?:[.][0-9]+)?"
UNITS = {"thousand": 1e3, "million": 1e6, "billion": 1e9}
SHORT_UNITS = ("bn", "m", "k")
# What follows the colon of a "name: figure" statement (group 1 all of it, group 2 the number).
FIGURE = rf"(?i)^(\s*(?:{CURRENCIES[0]}\s*)?([0-9,]+[.]?[0-9]*)\s*(?:{'|'.join([*UNITS, *SHORT_UNITS])})?)"
# The first month and year of a text date the report.
REPORT_DATE = rf"(?i)\b({'|'.join(MONTHS)})\s+([0-9]{{4}})\b"

# Tax heads by the first of these fragments found in the lower-cased name.
TAX_HEAD_FRAGMENTS = (
    ("income", "income_tax"), ("vat", "vat"), ("excise", "excise"), ("custom", "customs_duty"),
    ("corporation", "corporation_tax"), ("withholding", "withholding_tax"), ("stamp", "stamp_duty"),
)


def tax_head_of(name: F.Column) -> F.Column:
    low = F.lower(name)
    out = F.lit("other")
    for fragment, head in reversed(TAX_HEAD_FRAGMENTS):
        out = F.when(low.contains(fragment), F.lit(head)).otherwise(out)
    return out


def revenue_statements(text: F.Column) -> F.Column:
    """All statements of a text, left to right without overlap, as an array of
    (name, number, matched text).

    A name is the run of letters and spaces just before a colon. Searching for that
    run with an unanchored pattern retries from every letter of long prose, so
    instead the text is split at its colons and folded over once: the name is the
    letters-and-spaces tail of the piece before a colon (matched on the reversed
    piece, anchored), the figure the start of the piece after it, and a figure taken
    by the previous statement is not available to the next name.
    """
    segs = F.split(text, ":")
    item = "struct<name:string,number:string,matched:string>"
    start = F.struct(F.lit(False).alias("prev"), F.array().cast(f"array<{item}>").alias("out"))

    def step(acc, k):
        left, right = F.element_at(segs, k + 1), F.element_at(segs, k + 2)
        taken = F.when(acc["prev"], F.length(F.regexp_extract(left, FIGURE, 1))).otherwise(F.lit(0))
        rest = F.substring(left, taken + 1, 1 << 30)
        name = F.reverse(F.regexp_extract(F.reverse(rest), r"^([A-Za-z\s]+)", 1))
        number = F.regexp_extract(right, FIGURE, 2)
        hit = (name != "") & (number != "")
        found = F.struct(name.alias("name"), number.alias("number"),
                         F.concat(name, F.lit(":"), F.regexp_extract(right, FIGURE, 1)).alias("matched"))
        return F.struct(hit.alias("prev"),
                        F.when(hit, F.concat(acc["out"], F.array(found))).otherwise(acc["out"]).alias("out"))

    colons = F.sequence(F.lit(0), F.size(segs) - 2)
    return F.when(F.size(segs) > 1, F.aggregate(colons, start, step)["out"]) \
        .otherwise(F.array().cast(f"array<{item}>"))


def extract_revenue_statements(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per ``name: KES figure [billion|million]`` statement in each text: the
    tax head named, the amount in shillings (billions and millions scaled, other units
    taken as written) and the report date, the first ``<Month> <year>`` of the text
    (null when that is not a month name)."""
    text = F.col(text_col)
    month = F.regexp_extract(text, REPORT_DATE, 1)
    year = F.regexp_extract(text, REPORT_DATE, 2)
    report_date = F.to_date(F.try_to_timestamp(F.concat_ws(" ", month, year), F.lit("MMMM yyyy")))
    rows = docs.select(F.col(id_col), report_date.alias("report_date"),
                       F.posexplode(revenue_statements(text)).alias("statement", "s"))
    low = F.lower(F.col("s.matched"))
    scale = F.when(low.contains("billion"), F.lit(1e9)).when(low.contains("million"), F.lit(1e6)).otherwise(F.lit(1.0))
    amount = F.regexp_replace(F.col("s.number"), ",", "").try_cast("double")
    name = F.regexp_replace(F.col("s.name"), r"^\s+|\s+$", "")
    return (rows.select(id_col, "statement", "report_date", name.alias("name"), tax_head_of(name).alias("tax_head"),
                        (amount * scale).alias("amount_kes"))
            .where(F.col("amount_kes").isNotNull()))


ANCHOR = r"(?is)<a\s[^>]*href\s*=\s*[\"']([^\"']*)[\"'][^>]*>(.*?)</a>"
REPORT_WORDS = ("results", "earnings", "financial", "annual", "interim")


def extract_report_links(pages: DataFrame, id_col: str = "page_id", url_col: str = "url",
                         html_col: str = "html") -> DataFrame:
    """Links to reports on each page, once per page: hrefs to ``.pdf`` files whose path
    mentions report or financial, and anchors whose text mentions results, earnings,
    financial, annual or interim, made absolute against the page's own site."""
    html = F.col(html_col)
    anchors = pages.select(
        F.col(id_col), F.col(url_col),
        F.explode(F.arrays_zip(F.regexp_extract_all(html, F.lit(ANCHOR), 1).alias("href"),
                               F.regexp_extract_all(html, F.lit(ANCHOR), 2).alias("label"))).alias("a"))
    href, label = F.col("a.href"), F.lower(F.regexp_replace(F.col("a.label"), "<[^>]*>", ""))
    low_href = F.lower(href)
    pdf = low_href.contains(".pdf") & (low_href.contains("report") | low_href.contains("financial"))
    worded = F.lit(False)
    for w in REPORT_WORDS:
        worded = worded | label.contains(w)
    site = F.concat(F.expr(f"parse_url({url_col}, 'PROTOCOL')"), F.lit("://"), F.expr(f"parse_url({url_col}, 'HOST')"))
    folder = F.concat(site, F.regexp_replace(F.coalesce(F.expr(f"parse_url({url_col}, 'PATH')"), F.lit("")), "[^/]*$", ""))
    absolute = (F.when(href.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), href)
                .when(href.startswith("//"), F.concat(F.expr(f"parse_url({url_col}, 'PROTOCOL')"), F.lit(":"), href))
                .when(href.startswith("/"), F.concat(site, href))
                .otherwise(F.concat(F.when(folder.endswith("/"), folder).otherwise(F.concat(folder, F.lit("/"))), href)))
    return (anchors.where(pdf | worded)
            .select(id_col, F.when(pdf, href).otherwise(absolute).alias("link"),
                    F.when(pdf, F.lit("pdf")).otherwise(F.lit("anchor")).alias("kind"))
            .dropDuplicates([id_col, "link"]))


ROW = r"(?is)<tr[^>]*>(.*?)</tr>"
CELL = r"(?is)<td[^>]*>(.*?)</td>"


def extract_html_table(pages: DataFrame, id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """Trade rows of the first table on each page: the header row is skipped, and rows
    with at least five cells give hs_code, commodity, value (commas removed) and
    growth_rate, as text with tags stripped and spaces trimmed."""
    first_table = F.regexp_extract(F.col(html_col), r"(?is)<table[^>]*>(.*?)</table>", 1)
    rows = pages.select(F.col(id_col), F.posexplode(F.regexp_extract_all(first_table, F.lit(ROW), 1))
                        .alias("row_idx", "tr"))
    cells = rows.where(F.col("row_idx") > 0).withColumn(
        "td", F.transform(F.regexp_extract_all(F.col("tr"), F.lit(CELL), 1),
                          lambda c: F.trim(F.regexp_replace(c, "<[^>]*>", ""))))
    return cells.where(F.size("td") >= 5).select(
        id_col, "row_idx", F.col("td")[0].alias("hs_code"), F.col("td")[1].alias("commodity"),
        F.regexp_replace(F.col("td")[2], ",", "").alias("value"), F.col("td")[3].alias("growth_rate"))


# Periods to be read: a numbered quarter or half ("Q3 2024", "H1 FY2024"), and a span that ends
# on a date ("year ended 31 March 2024", "nine months to 30 September 2024").
SPANS = ("quarter", "half year", "financial year", "year", "three months", "six months", "nine months", "twelve months")
REPORTING_PERIOD = (rf"(?i)\b(?:[QH][1-4],? +(?:FY ?)?|(?:{'|'.join(SPANS)}) +(?:ended|ending|to) +(?:[0-9]{{1,2}} +)?"
                    rf"(?:(?:{'|'.join(MONTHS)}),? +)?)[0-9]{{4}}\b")
# Names that announcements give each figure, the most telling first.
RESULT_NAMES = {
    "revenue": ("total revenue", "revenue", "turnover"),
    "ebitda": ("ebitda",),
    "net_profit": ("profit after tax", "net profit", "net income", "profit"),
    "earnings_per_share": ("earnings per share", "eps"),
    "dividend_per_share": ("dividend per share", "dps", "dividend")}


def figure_after(text: F.Column, name: str) -> F.Column:
    """The first number behind a name on its line, times its unit; null if there is none. A loss is negative."""
    pattern = rf"(?i)\b{name}\b([^0-9\n]*)({NUMBER})(?:\s*({'|'.join(UNITS)}))?"
    part = lambda group: F.regexp_extract(text, pattern, group)
    unit = F.create_map(*(F.lit(x) for pair in UNITS.items() for x in pair))
    value = F.replace(part(2), F.lit(","), F.lit("")).try_cast("double") * F.coalesce(F.try_element_at(unit, F.lower(part(3))), F.lit(1.0))
    return F.when(part(1).rlike(r"(?i)\bloss\b|[-(]$"), -value).otherwise(value)


def extract_results(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per results announcement: the reporting period ('Q3 2024', 'Year ended 31 March
    2024', ...; 'unknown' when absent) and each figure, by the first of its names that has a
    number, 0 when none has."""
    text = F.col(text_col)
    period = F.regexp_extract(text, REPORTING_PERIOD, 0)
    figures = [F.coalesce(*(figure_after(text, name) for name in names), F.lit(0.0)).alias(figure) for figure, names in RESULT_NAMES.items()]
    return docs.select(F.col(id_col), F.when(period != "", period).otherwise(F.lit("unknown")).alias("reporting_period"), *figures)


def extract_macro_indicators(pages: DataFrame, id_col: str = "doc_id", page_col: str = "page_no",
                             text_col: str = "text", trade_page: int = 5, inflation_page: int = 9,
                             fx_page: int = 10) -> DataFrame:
    """Indicators from the pages of an economic bulletin, one row per document and
    indicator found: total exports and imports ('KSh <n> billion' after the phrase, in
    million KES), the inflation rate (the last decimal on its page) and the KES per US
    dollar rate (the last decimal on the '1 US Dollar' line)."""
    text, page = F.col(text_col), F.col(page_col)
    decimals = lambda t: F.regexp_extract_all(t, F.lit(r"([0-9]+[.][0-9]+)"), F.lit(1))

    def billions(phrase: str) -> F.Column:
        found = F.regexp_extract(text, rf"(?i){phrase}[^0-9]*?(?:{'|'.join(CURRENCIES)})\s*({NUMBER})\s*billion", 1)
        return F.when(page == trade_page, F.replace(found, F.lit(","), F.lit("")).try_cast("double") * 1000)

    dollar = F.filter(F.split(text, "\n"), lambda line: line.contains("1 US Dollar"))
    usd = F.try_element_at(decimals(F.get(dollar, F.lit(0))), F.lit(-1))
    per_page = pages.select(
        F.col(id_col),
        billions("total exports").alias("exports"), billions("value of imports").alias("imports"),
        F.when(page == inflation_page, F.try_element_at(decimals(text), F.lit(-1)).cast("double")).alias("inflation"),
        F.when(page == fx_page, usd.cast("double")).alias("usd"))
    per_doc = per_page.groupBy(id_col).agg(*[F.max(c).alias(c) for c in ("exports", "imports", "inflation", "usd")])
    stacked = per_doc.selectExpr(
        id_col, "stack(4, 'Total Exports', exports, 'M KES', 'Total Imports', imports, 'M KES', "
                "'Inflation Rate', inflation, '%', 'USD/KES Rate', usd, 'KES') as (indicator, value, unit)")
    return stacked.where(F.col("value").isNotNull())
