"""Landed API responses to typed transaction records.

Each landed payload row carries one JSON body ``{"data": {"transactions": [...]}}``.
Bodies are parsed with an explicit schema (no inference pass over the data),
one row per transaction object is produced with its 0-based array position,
and the load rules are applied as column expressions:

* a payload id landed on several identical rows is read once;
* a body that does not parse or has no array at ``data.transactions`` is invalid;
* a record is applicable when its id is non-null and its date is a real
  calendar date written ``yyyy-MM-dd``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions.dates import instant, parse_iso_date
from ledgerline.schema import ENVELOPE, LEDGER_COLUMNS

#: Field of the object put after a body, to see that the body ends where it should.
END_MARK = "__end_of_body"


def parse_bodies(payloads: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Adds ``transactions``: the parsed array, NULL for an invalid body.

    A body is read as the first of two elements of an array, the second being a marker. The
    parser would otherwise stop after a first valid document, or at a bracket that closes the
    array too soon, and ignore whatever follows.
    """
    strict = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    marked = T.StructType([*ENVELOPE.fields, T.StructField(END_MARK, T.BooleanType())])
    documents = F.from_json(F.concat(F.lit("["), F.col("body"), F.lit(f',{{"{END_MARK}":true}}]')),
                            T.ArrayType(marked), strict)
    whole = (F.size(documents) == 2) & F.get(documents, F.lit(1)).getField(END_MARK)
    parsed = F.when(whole, F.get(documents, F.lit(0)))
    return (payloads
            .select("payload_id", "budget_id", "fetched_at", *keep,
                    parsed.getField("data").getField("transactions").alias("transactions")))


def parse_items(payloads: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One row per transaction object, plus one row per invalid body.

    Columns: payload_id, budget_id, fetched_at, ``invalid`` (the body has no
    transactions array), ``position`` (NULL for an invalid body or an empty
    array) and ``tx``, the typed object. Both the records and the quarantine
    derive from this, so a load parses each body once. Bodies are parsed where they are
    read; a payload that landed twice gives its rows twice (see ``distinct_items``).
    ``keep`` names further columns of the payloads to carry along.
    """
    return (parse_bodies(payloads, keep)
            .select("payload_id", "budget_id", "fetched_at", *keep,
                    F.col("transactions").isNull().alias("invalid"),
                    F.posexplode_outer("transactions").alias("position", "tx"))
            .withColumn("position", F.col("position").cast("int")))


def distinct_items(items: DataFrame) -> DataFrame:
    """Each object of a payload once; copies landed more than once are identical rows."""
    return items.dropDuplicates(["payload_id", "position"])


FIELDS_AS_SENT = ["id", "date", "amount", "memo", "cleared", "approved", "flag_color",
                  "flag_name", "account_id", "account_name", "payee_id", "payee_name",
                  "category_id", "category_name", "transfer_account_id",
                  "transfer_transaction_id", "matched_transaction_id", "import_id",
                  "import_payee_name", "import_payee_name_original",
                  "debt_transaction_type", "deleted", "subtransactions"]


def envelope_records(items: DataFrame) -> DataFrame:
    """The transaction objects of ``parse_items``, one typed column per field."""
    return (items.filter(F.col("position").isNotNull())
            .select("payload_id", "budget_id", "fetched_at", "position",
                    *[F.col("tx").getField(f).alias(f) for f in FIELDS_AS_SENT]))


def read_envelopes(payloads: DataFrame) -> DataFrame:
    """One row per transaction object of every valid body, typed by the schema."""
    return envelope_records(distinct_items(parse_items(payloads)))


def conform_raw(envelopes: DataFrame, loaded_at: dt.datetime) -> DataFrame:
    """Records in the raw ledger's 25 typed columns, stamped with the load time.

    The date is NULL when absent or not a real yyyy-MM-dd date. ``payload_id``,
    ``fetched_at`` and ``position`` are kept for ordering. Nothing is dropped.
    """
    cols: list[Column] = []
    for name in LEDGER_COLUMNS:
        if name == "date":
            cols.append(parse_iso_date(F.col("date")).alias("date"))
        elif name == "load_timestamp":
            cols.append(instant(loaded_at).alias("load_timestamp"))
        else:
            cols.append(F.col(name))
    return envelopes.select(*cols, "payload_id", "fetched_at", "position")


def applicable(records: DataFrame) -> DataFrame:
    """Conformed records a load may apply: non-null id and a valid date."""
    return records.filter(F.col("id").isNotNull() & F.col("date").isNotNull())


def rejection() -> Column:
    """Why an item of ``parse_items`` can't be loaded; NULL if it can."""
    reason = (F.when(F.col("invalid"), F.lit("invalid_body"))
              .when(F.col("position").isNull(), F.lit(None))
              .when(F.col("tx.id").isNull(), F.lit("null_id"))
              .when(parse_iso_date(F.col("tx.date")).isNull(), F.lit("bad_date")))
    return reason.cast("string")


def rejected_items(items: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Rejected bodies and records of ``parse_items``, with the reason.

    ``invalid_body`` (position NULL) for a body without a transactions array;
    ``null_id`` for an object without id; otherwise ``bad_date`` for an object
    whose date is absent, malformed or not a real calendar date.
    """
    return (items.select("payload_id", "budget_id", "fetched_at", "position", rejection().alias("reason"), *keep)
            .filter(F.col("reason").isNotNull()).dropDuplicates(["payload_id", "position"]))


def quarantine(payloads: DataFrame) -> DataFrame:
    return rejected_items(parse_items(payloads))
