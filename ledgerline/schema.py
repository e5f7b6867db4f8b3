"""Column lists and explicit schemas of the ledger and of the API payloads."""

from __future__ import annotations

from pyspark.sql import types as T

# The 23 fields of a transaction object, in the ledger's column order.
TRANSACTION_FIELDS = [
    "id", "date", "amount", "approved", "cleared", "debt_transaction_type", "deleted",
    "flag_color", "flag_name", "import_id", "import_payee_name",
    "import_payee_name_original", "matched_transaction_id", "memo", "payee_id",
    "payee_name", "category_id", "category_name", "account_id", "account_name",
    "subtransactions", "transfer_account_id", "transfer_transaction_id",
]

# The stored ledger: the transaction fields plus the owning budget and load time.
LEDGER_COLUMNS = ["id", "budget_id"] + TRANSACTION_FIELDS[1:] + ["load_timestamp"]

# The 20 carried columns between amount and transaction_type in the enriched model.
CARRIED_COLUMNS = TRANSACTION_FIELDS[3:]

_BOOLEAN_FIELDS = {"approved", "deleted"}


def _payload_field_type(name: str) -> T.DataType:
    if name == "amount":
        return T.LongType()
    if name in _BOOLEAN_FIELDS:
        return T.BooleanType()
    # Dates stay text until validated; nested subtransactions stay JSON text.
    return T.StringType()


TRANSACTION_OBJECT = T.StructType(
    [T.StructField(name, _payload_field_type(name)) for name in TRANSACTION_FIELDS])

# Landed API response body: {"data": {"transactions": [...], "server_knowledge": n}}.
ENVELOPE = T.StructType([
    T.StructField("data", T.StructType([
        T.StructField("transactions", T.ArrayType(TRANSACTION_OBJECT)),
        T.StructField("server_knowledge", T.LongType()),
    ])),
])

PAYLOADS = T.StructType([
    T.StructField("payload_id", T.LongType()),
    T.StructField("budget_id", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

LEDGER = T.StructType(
    [T.StructField("id", T.StringType()), T.StructField("budget_id", T.StringType()),
     T.StructField("date", T.DateType())]
    + [T.StructField(n, _payload_field_type(n)) for n in TRANSACTION_FIELDS[2:]]
    + [T.StructField("load_timestamp", T.TimestampType())])

CHAT_EVENTS = T.StructType([
    T.StructField(name, T.TimestampType() if name in ("event_time", "received_at")
                  else T.StringType())
    for name in ["event_id", "budget_id", "type", "channel_type", "channel", "ts",
                 "thread_ts", "bot_id", "user_id", "text", "event_time", "received_at"]
])

CHAT_MESSAGES = T.StructType([
    T.StructField("conv_key", T.StringType()),
    T.StructField("turn", T.LongType()),
    T.StructField("role", T.StringType()),
    T.StructField("content", T.StringType()),
    T.StructField("sent_at", T.TimestampType()),
    T.StructField("budget_id", T.StringType()),
])

MATCH_RULES = T.StructType([
    T.StructField("rule_id", T.IntegerType()),
    T.StructField("rule_kind", T.StringType()),
    T.StructField("rule_order", T.IntegerType()),
    T.StructField("pattern", T.StringType()),
    T.StructField("replacement", T.StringType()),
])
