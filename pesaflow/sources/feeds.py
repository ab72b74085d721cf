"""API responses landed as JSON text, flattened into typed rows.

Responses are stored one per row (column ``body``). Each is parsed once into a VARIANT, whose
lists and fields are then read by path. So lists and fields may go by several names, numbers
keep every digit, and a field may be text in one response and a number in the next. A response
that isn't JSON has no rows; it doesn't fail the load.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pesaflow.functions.columns import MONEY
from pesaflow.session import new_location


def response_items(responses: DataFrame, *lists: str, body: str = "body", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per element of each response's list: the columns ``keep``, ``response`` and ``item`` (both VARIANT).

    The list is the first of those named that has elements.
    """
    parsed = responses.select(*keep, F.try_parse_json(F.col(body)).alias("response"))
    found = [F.try_variant_get("response", f"$.{name}", "array<variant>") for name in lists]
    return parsed.select(*keep, "response", F.explode(F.coalesce(*(F.when(F.size(items) > 0, items) for items in found))).alias("item"))


def field(names: tuple[str, ...] | str, kind: str = "string") -> Column:
    """The item's value under the first of the names that is neither missing, null nor '', or null."""
    names = (names,) if isinstance(names, str) else names
    text = [F.try_variant_get("item", f"$.{name}", "string") for name in names]
    return F.coalesce(*(F.when(t != "", t if kind == "string" else F.try_variant_get("item", f"$.{name}", kind)) for t, name in zip(text, names)))


# Columns of an open-banking transaction: the field's name in the response and its type.
BANK_TRANSACTION = {"transaction_id": ("transactionId", "string"), "amount": ("amount", MONEY.simpleString()), "currency": ("currency", "string"),
                    "description": ("description", "string"), "transaction_date": ("transactionDate", "timestamp"),
                    "category": ("category", "string"), "status": ("status", "string")}
OPTIONAL_FIELDS = ("category",)


def bank_records(responses: DataFrame, body: str = "body") -> DataFrame:
    """Every record of ``{"data": [...]}`` responses in the columns of BANK_TRANSACTION, with
    ``missing``, the name of the first field that it lacks though it needs one, and ``record``, its JSON.

    A value of the wrong type counts as missing. An empty text is a value.
    """
    values = {column: F.try_variant_get("item", f"$.{name}", kind) for column, (name, kind) in BANK_TRANSACTION.items()}
    needed = [F.when(values[c].isNull(), name) for c, (name, _) in BANK_TRANSACTION.items() if c not in OPTIONAL_FIELDS]
    return response_items(responses, "data", body=body).select(
        *(value.alias(column) for column, value in values.items()), F.coalesce(*needed).alias("missing"), F.to_json("item").alias("record"))


def load_bank_feed(responses: DataFrame, target: str, body: str = "body") -> tuple[DataFrame, DataFrame]:
    """Write the responses' records below ``target`` and return the valid and the invalid ones.

    The table is partitioned by ``missing``, so one pass over the responses fills it, and readers
    of valid records don't open the files of the others. Invalid ones keep their JSON for repair.
    """
    spark, records = responses.sparkSession, bank_records(responses, body)
    stored = records.withColumn("record", F.when(F.col("missing").isNotNull(), F.col("record")))
    stored.withColumn("missing", F.coalesce("missing", F.lit("nothing"))).write.partitionBy("missing").parquet(target)
    table = spark.read.schema(records.schema).parquet(target)
    return (table.where("missing = 'nothing'").select(*BANK_TRANSACTION), table.where("missing != 'nothing'").select("missing", "record"))


def bank_transactions(responses: DataFrame, body: str = "body") -> DataFrame:
    """The valid transactions of the responses; invalid records go to a quarantine table beside them."""
    return load_bank_feed(responses, new_location(responses.sparkSession, "feeds/bank"), body)[0]


def flatten_bank_accounts(responses: DataFrame, body: str = "body") -> DataFrame:
    """Account records of ``{"data": [...]}`` responses; those that lack a field are left out."""
    columns = {"account_id": ("accountId", "string"), "account_number": ("accountNumber", "string"), "account_type": ("accountType", "string"),
               "balance": ("balance", MONEY.simpleString()), "currency": ("currency", "string")}
    return (response_items(responses, "data", body=body)
            .select(*(F.try_variant_get("item", f"$.{name}", kind).alias(column) for column, (name, kind) in columns.items())).dropna())


def flatten_agent_feed(responses: DataFrame, body: str = "body", county_col: str | None = None) -> DataFrame:
    """One row per agent of agent-locator responses, whose lists and fields go by several names.

    The list is the first non-empty one of ``agents``, ``data`` and ``results``. Missing numbers
    are 0 and missing texts ''. The county falls back to ``county_col`` of the response's row, if
    given; the agent type is in lower case, 'outlet' if missing.
    """
    text = lambda *names: F.coalesce(field(names), F.lit(""))
    number = lambda *names, kind="double": F.coalesce(field(names, kind), F.lit(0).cast(kind))
    county = F.coalesce(field("county"), *([F.col(county_col)] if county_col else []), F.lit(""))
    items = response_items(responses, "agents", "data", "results", body=body, keep=(county_col,) if county_col else ())
    return items.select(
        text("agent_id", "id").alias("agent_id"), text("agent_name", "name").alias("agent_name"),
        number("latitude", "lat").alias("latitude"), number("longitude", "lon", "lng").alias("longitude"),
        county.alias("county"), text("constituency").alias("constituency"), text("ward").alias("ward"),
        F.lower(F.coalesce(field("agent_type"), F.lit("outlet"))).alias("agent_type"),
        number("float_balance", kind=MONEY.simpleString()).alias("float_balance"), text("last_transaction_date").alias("last_transaction_date"))
