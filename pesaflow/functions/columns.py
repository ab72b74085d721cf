"""Column helpers shared by the operators: ratios, rounding, banding, phones, payloads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio(num: str | Column, den: str | Column) -> Column:
    """num / den as a double; null when den is 0 or either side is null."""
    n, d = col(num).cast("double"), col(den).cast("double")
    return F.when(d != 0, n / d)


def pct(num: str | Column, den: str | Column) -> Column:
    """num / den * 100 as a double; null when den is 0 or null."""
    return ratio(num, den) * F.lit(100.0)


def pct_or_zero(num: str | Column, den: str | Column) -> Column:
    """num / den * 100, and 0 when den is <= 0 or null."""
    n, d = col(num).cast("double"), col(den).cast("double")
    return F.when(d > 0, n / d * 100.0).otherwise(F.lit(0.0))


def money(c: str | Column) -> Column:
    return col(c).cast(MONEY)


def money_round(c: str | Column, scale: int = 2) -> Column:
    """Half-up rounding of a decimal, kept as decimal(18,2)."""
    return F.round(col(c), scale).cast(MONEY)


def mean6(c: str | Column) -> Column:
    """Mean of a money column as decimal(18,6)."""
    return F.avg(col(c)).cast(T.DecimalType(18, 6))


def normalize_phone(c: str | Column) -> Column:
    """Canonical MSISDN text: drop spaces and hyphens, then one leading '+',
    then a leading '0' becomes '254'. Null stays null."""
    stripped = F.regexp_replace(F.regexp_replace(col(c), "[ -]", ""), "^[+]", "")
    return F.regexp_replace(stripped, "^0", "254")


def is_valid_phone(c: str | Column) -> Column:
    """True only for '254' followed by exactly 9 ASCII digits."""
    return F.coalesce(col(c).rlike(r"^254[0-9]{9}\z"), F.lit(False))


def amount_category(c: str | Column) -> Column:
    a = col(c)
    return (F.when(a >= 100000, "high").when(a >= 10000, "medium").otherwise("low"))


def day_part(hour: str | Column) -> Column:
    h = col(hour)
    return F.when(h.between(6, 11), "Morning").when(h.between(12, 17), "Afternoon").otherwise("Evening/Night")


def time_bin(hour: str | Column) -> Column:
    h = col(hour)
    return (F.when(h.between(0, 5), "Night").when(h.between(6, 11), "Morning")
            .when(h.between(12, 17), "Afternoon").otherwise("Evening"))


def iso_weekday(ts: str | Column) -> Column:
    """Monday 1 .. Sunday 7."""
    return F.weekday(col(ts)) + 1


def hmac_sha256_hex(message: str | Column, key: str) -> Column:
    """Hex HMAC-SHA256 (RFC 2104) of a string's UTF-8 bytes under a text key.

    Written with the built-in ``sha2`` over binary so it runs inside the JVM:
    H((K ^ opad) || H((K ^ ipad) || m)).
    """
    kb = key.encode("utf-8")
    if len(kb) > 64:
        import hashlib
        kb = hashlib.sha256(kb).digest()
    kb = kb.ljust(64, b"\x00")
    ipad = bytes(b ^ 0x36 for b in kb)
    opad = bytes(b ^ 0x5C for b in kb)
    inner = F.unhex(F.sha2(F.concat(F.lit(ipad), F.encode(col(message), "UTF-8")), 256))
    return F.sha2(F.concat(F.lit(opad), inner), 256)


def scalars(one_row: DataFrame) -> Column:
    """The single row of a one-row DataFrame (a global aggregate) as a struct column.

    Spark evaluates it once as a scalar subquery and inlines the value into the
    outer plan, so attaching totals, bounds or cut-offs to every row needs no
    join. Read fields with ``scalars(df)["name"]``.
    """
    return one_row.select(F.struct(*one_row.columns)).scalar()
