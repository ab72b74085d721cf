"""Statement cells: header promotion, accounting numbers, classification and metrics,
on small tables built here (made-up figures for the test)."""

from __future__ import annotations

from pesaflow.operators import statements as S


def _cells(spark, tables):
    rows = [(t, r, c, v) for t, grid in tables.items() for r, line in enumerate(grid) for c, v in enumerate(line)]
    return spark.createDataFrame(rows, "table_id string, row_idx int, col_idx int, text string")


def test_header_is_first_row_with_three_filled_cells(spark):
    cells = _cells(spark, {"t": [["Title", "", "", ""],
                                 ["", "Amount", "amount", " AMOUNT "],
                                 ["Fees", "1", "2", "3"]],
                           "none": [["a", "", "", ""], ["b", "c", "", ""]]})
    got = {(r.row_idx, r.col_idx): r.column for r in S.promote_table_headers(cells).collect()}
    assert got == {(2, 0): "col_0", (2, 1): "amount", (2, 2): "amount_1", (2, 3): "amount_2"}


def test_accounting_cells(spark):
    cells = _cells(spark, {"t": [["Item", "1,000", "(200)", "-", "", "n/a", None],
                                 ["", "", "", "", "", "", None],
                                 ["Other", "12.5", " 7 ", "x", "", "", None]]})
    got = {(r.row_idx, r.col_idx): (r.raw, r.value) for r in S.clean_accounting_cells(cells).collect()}
    assert {k[0] for k in got} == {0, 2}
    assert {k[1] for k in got} == {0, 1, 2, 3, 5}  # column 4 holds only blanks
    assert got[(0, 1)][1] == 1000.0 and got[(0, 2)][1] == -200.0
    assert got[(0, 3)][1] == 0.0 and got[(2, 5)][1] == 0.0
    assert got[(0, 5)][1] is None and got[(2, 3)][1] is None
    assert got[(2, 1)][1] == 12.5 and got[(2, 2)][1] == 7.0


def test_classification_precedence(spark):
    cells = _cells(spark, {"inc": [["Total assets", "1"], ["Interest income", "2"]],
                           "bal": [["Total shareholders' equity", "1"]],
                           "other": [["Notes", "1"]]})
    got = {r.table_id: r.statement for r in S.classify_statements(cells).collect()}
    assert got == {"inc": "income_statement", "bal": "balance_sheet", "other": None}


def test_metrics_last_row_wins_and_net_interest(spark):
    line = ["", "", "", ""]
    cells = _cells(spark, {"s": [
        ["Total interest income", *line, "10,000"],
        ["Total interest expense", *line, "4,000"],
        ["Profit for the period", *line, "(1,500)"],
        ["Total assets", *line, "90,000"],
        ["Total assets restated", *line, "95,000"],
        ["Operating expenses", *line, ""],
    ], "empty": [["Notes", *line, "1"]]})
    got = {r.table_id: r for r in S.extract_statement_metrics(cells).collect()}
    s = got["s"]
    assert s.interest_income == 10.0 and s.interest_expense == 4.0 and s.net_interest_income == 6.0
    assert s.net_profit == -1.5 and s.total_assets == 95.0 and s.operating_expenses == 0.0
    assert s.shareholders_equity is None
    assert got["empty"].total_assets is None and got["empty"].net_interest_income == 0.0


def test_tidy_lines(spark):
    import datetime as dt
    from pesaflow.operators.statements import statement_lines
    from pesaflow.sources.tables import SCHEMAS
    # A made-up scan: a title, a header with a blank and a repeated name, and lines of uneven length.
    table = [["Accounts"], ["Item", "2023", "2023", " ", None], ["Total interest income", "(1,200)", " - ", "n/a"],
             [" Fees ", "", "7.5", "(3", None, "+1"]]
    bare = [["Total assets", "5"]]
    cells = [(t, "BK1", 2023, dt.date(2024, 1, 1), r, c, text) for t, rows in ((1, table), (2, bare))
             for r, row in enumerate(rows) for c, text in enumerate(row)]
    df = spark.createDataFrame(cells, SCHEMAS["statement_cells"])
    got = sorted((r.row_no, r.label, r.header, r.value) if r.value is not None else (r.row_no, r.label, r.header, "none")
                 for r in statement_lines(df).where("statement = 'income_statement'").collect())
    assert got == [(2, "Total interest income", "2023", -1200.0), (2, "Total interest income", "2023_1", 0.0),
                   (2, "Total interest income", "col_3", "none"), (3, "Fees", "2023", 0.0), (3, "Fees", "2023_1", 7.5),
                   (3, "Fees", "col_3", "none"), (3, "Fees", "col_5", "none")]
    assert statement_lines(df).where("table_id = 2").count() == 0
