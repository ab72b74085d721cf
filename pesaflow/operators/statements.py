"""Financial statements scanned into tables of cells.

A table extractor turns each published statement into cells. Here every cell
is one row ``(table_id, row_idx, col_idx, text)``, so statements of any width
live in one DataFrame and every step below is a grouped or joined operation
over it: the work spreads over all statements, and no statement is handled on
the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CELL_COLUMNS = ("table_id", "row_idx", "col_idx", "text")

# Label keywords, tried in this order on the lower-cased first cell of a row;
# the first that occurs names the row's metric.
METRIC_KEYWORDS = (
    ("total_assets", ("total assets",)),
    ("net_profit", ("profit after tax", "profit for the period")),
    ("interest_income", ("total interest income",)),
    ("interest_expense", ("total interest expense",)),
    ("operating_expenses", ("operating expenses",)),
    ("shareholders_equity", ("total shareholders' equity",)),
)

# Statement kinds by the phrases their first column mentions, in order of precedence.
STATEMENT_PHRASES = (
    ("income_statement", ("interest income", "profit before tax")),
    ("balance_sheet", ("total assets", "shareholders' equity")),
)


def _blank(c: F.Column) -> F.Column:
    return c.isNull() | (F.trim(c) == "")


def accounting_number(text: F.Column) -> F.Column:
    """Number in accounting notation: thousands commas, ``(200)`` for -200, and ``-``
    or an empty cell for 0. Null for any other text."""
    t = F.trim(text)
    negative = t.startswith("(") & t.endswith(")")
    digits = F.regexp_replace(F.regexp_replace(t, "^[(]|[)]$", ""), ",", "")
    value = F.when(digits.rlike(r"^-?[0-9]+(\.[0-9]+)?$"), digits.cast("double"))
    return (F.when(_blank(text) | (t == "-"), F.lit(0.0))
            .when(negative, -value).otherwise(value))


def promote_table_headers(cells: DataFrame, min_filled: int = 3) -> DataFrame:
    """Make the first row with at least ``min_filled`` non-blank cells the header of its
    table and return the cells below it with a ``column`` name.

    Names are the header texts trimmed and lower-cased; a blank header cell is
    named ``col_<index>``, and a name seen again in the same header gets
    ``_1``, ``_2``, ... in column order. Rows above the header, and tables
    without one, are dropped.
    """
    filled = (cells.where(~_blank(F.col("text"))).groupBy("table_id", "row_idx")
              .agg(F.count(F.lit(1)).alias("_n")))
    header_row = (filled.where(F.col("_n") >= min_filled).groupBy("table_id")
                  .agg(F.min("row_idx").alias("_header")))
    header = cells.join(header_row, "table_id").where(F.col("row_idx") == F.col("_header"))
    base = F.when(_blank(F.col("text")), F.concat(F.lit("col_"), F.col("col_idx").cast("string"))) \
        .otherwise(F.lower(F.trim(F.col("text"))))
    seen = F.row_number().over(Window.partitionBy("table_id", "_base").orderBy("col_idx")) - 1
    names = (header.withColumn("_base", base).withColumn("_seen", seen)
             .select("table_id", "col_idx",
                     F.when(F.col("_seen") == 0, F.col("_base"))
                     .otherwise(F.concat_ws("_", F.col("_base"), F.col("_seen").cast("string"))).alias("column")))
    body = cells.join(header_row, "table_id").where(F.col("row_idx") > F.col("_header"))
    return body.join(names, ["table_id", "col_idx"], "left").select(
        "table_id", "row_idx", "col_idx", "column", "text")


def clean_accounting_cells(cells: DataFrame) -> DataFrame:
    """Drop rows and columns whose cells are all blank, and read each remaining cell as
    an accounting number: ``value`` beside the original ``raw`` text (``value`` is null
    for text that is not a number)."""
    blank = _blank(F.col("text"))
    rows = (cells.groupBy("table_id", "row_idx").agg(F.bool_and(blank).alias("_empty"))
            .where(~F.col("_empty")).drop("_empty"))
    cols = (cells.groupBy("table_id", "col_idx").agg(F.bool_and(blank).alias("_empty"))
            .where(~F.col("_empty")).drop("_empty"))
    kept = cells.join(rows, ["table_id", "row_idx"], "left_semi").join(cols, ["table_id", "col_idx"], "left_semi")
    return kept.select("table_id", "row_idx", "col_idx", F.col("text").alias("raw"),
                       accounting_number(F.col("text")).alias("value"))


def _labels(cells: DataFrame) -> DataFrame:
    """The lower-cased first cell of every row."""
    first = cells.groupBy("table_id").agg(F.min("col_idx").alias("_first"))
    return (cells.join(first, "table_id").where(F.col("col_idx") == F.col("_first"))
            .select("table_id", "row_idx", F.lower(F.trim(F.col("text"))).alias("label")))


def classify_statements(cells: DataFrame) -> DataFrame:
    """Per table: ``income_statement`` when any first-column label mentions interest
    income or profit before tax, else ``balance_sheet`` when one mentions total assets
    or shareholders' equity, else null."""
    labels = _labels(cells)
    flags = [F.bool_or(F.coalesce(F.exists(F.array(*[F.lit(p) for p in phrases]),
                                           lambda p: F.col("label").contains(p)), F.lit(False))).alias(kind)
             for kind, phrases in STATEMENT_PHRASES]
    per = labels.groupBy("table_id").agg(*flags)
    kind = F.lit(None).cast("string")
    for k, _ in reversed(STATEMENT_PHRASES):
        kind = F.when(F.col(k), F.lit(k)).otherwise(kind)
    return per.select("table_id", kind.alias("statement"))


def metric_of(label: F.Column) -> F.Column:
    """The metric a label names, by the first keyword group that occurs in it."""
    out = F.lit(None).cast("string")
    for metric, words in reversed(METRIC_KEYWORDS):
        hit = F.lit(False)
        for w in words:
            hit = hit | label.contains(w)
        out = F.when(hit, F.lit(metric)).otherwise(out)
    return out


def extract_statement_metrics(cells: DataFrame, value_col: int = 5, scale: float = 1000.0) -> DataFrame:
    """Six metrics per statement table, read from the cell in column ``value_col`` of the
    row whose label names them, divided by ``scale`` (thousands to millions). When
    several rows name a metric, the lowest one wins; an empty or unreadable value cell
    reads as 0. Adds ``net_interest_income`` = interest income - interest expense (missing parts
    count as 0).
    """
    labels = _labels(cells).withColumn("metric", metric_of(F.col("label"))).where(F.col("metric").isNotNull())
    values = cells.where(F.col("col_idx") == value_col).select(
        "table_id", "row_idx", (accounting_number(F.col("text")) / scale).alias("value"))
    hits = labels.join(values, ["table_id", "row_idx"], "left")
    metrics = [m for m, _ in METRIC_KEYWORDS]
    tables = cells.select("table_id").distinct()
    wide = (hits.groupBy("table_id").pivot("metric", metrics)
            .agg(F.max_by(F.coalesce(F.col("value"), F.lit(0.0)), F.col("row_idx"))))
    out = tables.join(wide, "table_id", "left")
    return out.select(
        "table_id", *[F.col(m).cast("double").alias(m) for m in metrics],
        (F.coalesce(F.col("interest_income"), F.lit(0.0))
         - F.coalesce(F.col("interest_expense"), F.lit(0.0))).alias("net_interest_income"))


# Filing labels and the canonical metric each one reports.
FILING_LABELS = {
    "Profit After Tax": "Net Income",
    "Interest Income": "Net Interest Income",
    "Total Assets": "Average Earning Assets",
    "Total Shareholders Equity": "Average Shareholders Equity",
    "Operating Expenses": "Operating Expenses",
    "Total Operating Income": "Total Operating Income",
    "Gross Non-Performing Loans": "Non-Performing Loans",
    "Gross Loans and Advances": "Gross Loans",
    "Total Regulatory Capital": "Total Capital",
    "Total Risk Weighted Assets": "Risk-Weighted Assets",
}


def map_filing_labels(filings: DataFrame, mapping: dict[str, str] = FILING_LABELS) -> DataFrame:
    """Rows of (label, period, value) filings whose label is one of the known filing
    labels, exactly, renamed to the canonical metric; other labels are dropped. The
    mapping is a literal map, so no join is needed."""
    m = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    name = F.try_element_at(m, F.col("label"))
    return filings.where(name.isNotNull()).select(name.alias("metric_name"), "period", "value")


OUTER_SPACE = r"^\s+|\s+$"
PLAIN_NUMBER = r"^-?[0-9]+(\.[0-9]+)?\z"
NEGATIVE_IN_PARENTHESES = r"^\(([0-9]+(?:\.[0-9]+)?)\)\z"


def _mentions(text: F.Column, phrases: tuple[str, ...]) -> F.Column:
    found = F.lit(False)
    for phrase in phrases:
        found = found | F.lower(text).contains(phrase)
    return found


def _line_value(text: F.Column) -> F.Column:
    t = F.regexp_replace(F.regexp_replace(text, ",", ""), OUTER_SPACE, "")
    return (F.when(t.isin("", "-"), 0.0)
            .when(t.rlike(NEGATIVE_IN_PARENTHESES), -F.regexp_extract(t, NEGATIVE_IN_PARENTHESES, 1).try_cast("double"))
            .when(t.rlike(PLAIN_NUMBER), t.try_cast("double")))


def _header_names(cells: F.Column) -> F.Column:
    """Column numbers of a header row to names: its texts trimmed and lower-cased, ``col_<number>``
    for blank ones, and ``_1``, ``_2``, ... after names that stand further left already."""
    text = F.transform(F.array_sort(cells), lambda c: F.struct(
        c["col_no"].alias("col_no"), F.lower(F.regexp_replace(F.coalesce(c["text"], F.lit("")), OUTER_SPACE, "")).alias("t")))
    base = F.transform(text, lambda c: F.struct(
        c["col_no"].alias("col_no"),
        F.when(c["t"] == "", F.concat(F.lit("col_"), c["col_no"])).otherwise(c["t"]).alias("name")))

    def numbered(c: F.Column) -> F.Column:
        before = F.size(F.filter(base, lambda o: (o["col_no"] < c["col_no"]) & (o["name"] == c["name"])))
        return F.struct(c["col_no"], F.when(before == 0, c["name"]).otherwise(F.concat(c["name"], F.lit("_"), before)))

    return F.map_from_entries(F.transform(base, numbered))


def statement_lines(cells: DataFrame) -> DataFrame:
    """Tidy lines of scanned statement tables ``(table_id, bank_id, year, published_on, row_no,
    col_no, text)``: one row per filled cell below a table's header and right of its labels.

    The header is the first row with three or more non-blank texts; a table without one gives
    nothing. ``value`` reads accounting notation and is null for other text. ``statement`` is
    the kind of statement that the labels below the header tell, null where they tell none.

    Cells are gathered per row of a table, never per table: what a table needs to know of itself
    (its header, the last row that mentions each kind) is a small aggregate joined back.
    """
    label = F.max(F.when(F.col("col_no") == 0, F.col("text")))
    filled = F.count_if(F.regexp_replace("text", OUTER_SPACE, "") != "")
    rows = (cells.groupBy("table_id", "row_no", "bank_id", "year", "published_on")
            .agg(F.collect_list(F.struct("col_no", "text")).alias("cells"), label.alias("label"), filled.alias("filled")))
    header = F.min(F.when(F.col("filled") >= 3, F.struct("row_no", "cells")))
    last = [F.max(F.when(_mentions(F.col("label"), phrases), F.col("row_no"))).alias(kind)
            for kind, phrases in STATEMENT_PHRASES]
    kind = F.coalesce(*[F.when(F.col(k) > F.col("header.row_no"), k) for k, _ in STATEMENT_PHRASES])
    tables = (rows.groupBy("table_id").agg(header.alias("header"), *last).where(F.col("header").isNotNull())
              .select("table_id", F.col("header.row_no").alias("header_row"), kind.alias("statement"),
                      _header_names(F.col("header.cells")).alias("names")))
    lines = (rows.join(tables, "table_id").where(F.col("row_no") > F.col("header_row"))
             .withColumn("cell", F.explode("cells"))
             .where((F.col("cell.col_no") > 0) & F.col("cell.text").isNotNull()))
    return lines.select(
        "table_id", "row_no", "cell.col_no", "bank_id", "year", "published_on", "statement",
        F.regexp_replace("label", OUTER_SPACE, "").alias("label"),
        F.coalesce(F.try_element_at("names", F.col("cell.col_no")), F.concat(F.lit("col_"), F.col("cell.col_no")))
        .alias("header"),
        _line_value(F.col("cell.text")).alias("value"))


# Metrics of the warehouse, named as in the supervisory returns.
PUBLISHED_METRICS = (
    "total_assets", "customer_deposits", "gross_loans", "non_performing_loans", "npl_ratio_pct", "shareholders_equity",
    "interest_income", "interest_expense", "net_interest_income", "operating_expenses", "profit_after_tax")


def metric_name(label: F.Column) -> F.Column:
    """A line's label as a metric name: lower case, words joined by '_', '(%)' as 'pct'."""
    return F.regexp_replace(F.replace(F.replace(F.lower(label), F.lit("'"), F.lit("")), F.lit("(%)"), F.lit("pct")), "[ -]", "_")


def published_metrics(lines: DataFrame) -> DataFrame:
    """Per bank, fiscal year and metric: the first and the last published value, the number of
    statements that hold it, and by how much the last one restates the first.

    A line counts for the year in its column's header, often the year before the statement's own.
    """
    order = F.struct("published_on", "table_id", "row_no", "col_no")
    metric = metric_name(F.col("label"))
    known = lines.where(F.col("value").isNotNull() & F.col("header").rlike(r"^[0-9]{4}\z") & metric.isin(*PUBLISHED_METRICS))
    change = (F.col("last_value") - F.col("first_value")) / F.nullif(F.abs("first_value"), F.lit(0.0)) * 100
    return (known.groupBy("bank_id", F.col("header").cast("int").alias("fiscal_year"), metric.alias("metric"))
            .agg(F.min_by("value", order).alias("first_value"), F.max_by("value", order).alias("last_value"),
                 F.countDistinct("table_id").alias("statements"))
            .withColumn("restated_pct", change))


_LINES_SQL = r"""
WITH cells AS (
  SELECT *, regexp_replace(text, '^\s+|\s+$', '', 'g') AS t FROM statement_cells),
head AS (
  SELECT table_id, min(row_no) AS header_row
  FROM (SELECT table_id, row_no FROM cells WHERE t <> '' GROUP BY ALL HAVING count(*) >= 3) GROUP BY table_id),
names AS (
  SELECT table_id, col_no, name || CASE WHEN n > 1 THEN '_' || (n - 1) ELSE '' END AS header
  FROM (SELECT *, row_number() OVER (PARTITION BY table_id, name ORDER BY col_no) AS n
        FROM (SELECT table_id, col_no, coalesce(nullif(lower(t), ''), 'col_' || col_no) AS name
              FROM cells JOIN head USING (table_id) WHERE row_no = header_row))),
labels AS (
  SELECT table_id, row_no, t AS label FROM cells JOIN head USING (table_id) WHERE col_no = 0 AND row_no > header_row),
kinds AS (
  SELECT table_id, CASE
    WHEN bool_or(regexp_matches(lower(label), 'interest income|profit before tax')) THEN 'income_statement'
    WHEN bool_or(regexp_matches(lower(label), 'total assets|shareholders'' equity')) THEN 'balance_sheet' END AS statement
  FROM labels GROUP BY table_id),
plain AS (SELECT *, regexp_replace(replace(text, ',', ''), '^\s+|\s+$', '', 'g') AS v FROM cells),
lines AS (
  SELECT p.table_id, p.row_no, p.col_no, bank_id, year, published_on, statement, label,
    coalesce(n.header, 'col_' || p.col_no) AS header,
    CASE WHEN v IN ('', '-') THEN 0
         WHEN regexp_full_match(v, '\([0-9]+(\.[0-9]+)?\)') THEN -CAST(v[2:-2] AS DOUBLE)
         WHEN regexp_full_match(v, '-?[0-9]+(\.[0-9]+)?') THEN CAST(v AS DOUBLE) END AS value
  FROM plain p JOIN head h ON h.table_id = p.table_id AND p.row_no > h.header_row
  LEFT JOIN names n ON n.table_id = p.table_id AND n.col_no = p.col_no
  LEFT JOIN labels l ON l.table_id = p.table_id AND l.row_no = p.row_no
  LEFT JOIN kinds k ON k.table_id = p.table_id
  WHERE p.col_no > 0 AND text IS NOT NULL)
"""

STATEMENT_LINES_SQL = _LINES_SQL + "SELECT * FROM lines"

NPL_RECONCILIATION_SQL = _LINES_SQL + """
, r AS (
  SELECT bank_id, year, arg_min(value, reported_date) FILTER (WHERE metric = 'non_performing_loans')::DOUBLE AS rn,
    arg_min(value, reported_date) FILTER (WHERE metric = 'npl_ratio_pct')::DOUBLE AS rr
  FROM bank_returns GROUP BY bank_id, year),
f AS (
  SELECT bank_id, year, lower(label) AS what, value FROM lines
  WHERE header = CAST(year AS VARCHAR) AND value IS NOT NULL AND lower(label) IN ('non-performing loans', 'npl ratio (%)')
  QUALIFY row_number() OVER (PARTITION BY bank_id, year, lower(label) ORDER BY published_on, table_id, row_no) = 1),
s AS (
  SELECT bank_id, year, max(value) FILTER (WHERE what = 'non-performing loans') AS sn,
    max(value) FILTER (WHERE what = 'npl ratio (%)') AS sr FROM f GROUP BY bank_id, year),
j AS (
  SELECT *, rn + rr + sn + sr IS NOT NULL AS whole, CASE WHEN rn > 0 THEN (rn - sn) / rn * 100 ELSE 0 END AS gap
  FROM r FULL JOIN s USING (bank_id, year) WHERE rn IS NOT NULL OR sn IS NOT NULL)
SELECT bank_id, year, rn AS returns_npl, sn AS statement_npl, CASE WHEN whole THEN rn - sn END AS difference,
  CASE WHEN whole THEN gap END AS difference_pct, CASE WHEN whole THEN rr - sr END AS ratio_gap,
  CASE WHEN NOT whole THEN 'incomplete' WHEN abs(gap) <= 5 AND abs(rr - sr) <= 1 THEN 'reconciled'
       WHEN abs(gap) <= 7.5 THEN 'minor_variance' ELSE 'unreconciled' END AS status,
  CASE WHEN whole THEN CASE WHEN abs(gap) <= 5 THEN (rn + sn) / 2 ELSE rn END END AS agreed_npl
FROM j
"""

PUBLISHED_METRICS_SQL = _LINES_SQL + """
, m AS (SELECT *, CAST(header AS INT) AS fiscal_year, replace(replace(replace(replace(lower(label), '''', ''), '(%)', 'pct'), ' ', '_'), '-', '_') AS metric
        FROM lines WHERE value IS NOT NULL AND regexp_full_match(header, '[0-9]{4}')),
v AS (SELECT bank_id, fiscal_year, metric, arg_min(value, (published_on, table_id, row_no, col_no)) AS first_value,
        arg_max(value, (published_on, table_id, row_no, col_no)) AS last_value, count(DISTINCT table_id) AS statements
      FROM m WHERE metric IN ('total_assets', 'customer_deposits', 'gross_loans', 'non_performing_loans', 'npl_ratio_pct', 'shareholders_equity',
        'interest_income', 'interest_expense', 'net_interest_income', 'operating_expenses', 'profit_after_tax') GROUP BY ALL)
SELECT *, CASE WHEN first_value <> 0 THEN (last_value - first_value) / abs(first_value) * 100 END AS restated_pct FROM v
"""
