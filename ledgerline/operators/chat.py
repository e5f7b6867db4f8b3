"""The chat bot's data work, as table jobs over its event log and message history.

* ``normalize_chat_events``: user questions keyed by conversation.
* ``extract_payee_questions``: "last purchase at X" questions and their payee X.
* ``last_purchase_lookup`` / ``last_purchase_answers``: the latest ledger row
  whose payee contains X, as of the question, and the reply sentence.
* ``recent_history`` / ``conversation_history``: the last n messages per key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions import money
from ledgerline.functions.dates import utc_date
from ledgerline.operators.ranking import top_per_group

MENTION = r"<@[A-Z0-9]+>"
EDGE_SPACE = r"(?U)^\s+|\s+$"
# The payee runs from the first whole word "at" or "from" to ?, . or ! or the line end.
PAYEE_AFTER = r"(?i)\b(?:at|from)\s+([^?.!\r\n]*)"
PAYEE_TRIM = r"(?U)^[\s?!.]+|[\s?!.]+$"
HISTORY_START = dt.date(1900, 1, 1)


def normalize_chat_events(events: DataFrame) -> DataFrame:
    """Direct messages, mentions and slash commands from people, with a conversation key.

    Redelivered events (identical rows sharing an event_id) count once; bot
    messages and blank texts drop; mentions lose their ``<@ID>`` tags.
    """
    kind = F.col("type")
    wanted = (F.col("bot_id").isNull()
              & (((kind == "message") & (F.col("channel_type") == "im"))
                 | (kind == "app_mention") | (kind == "slash")))
    text = F.when(kind == "app_mention", F.regexp_replace("text", MENTION, "")) \
        .otherwise(F.col("text"))
    text = F.regexp_replace(text, EDGE_SPACE, "")
    user = F.col("user_id")
    conv_key = (F.when(kind == "message", F.col("channel"))
                .when(kind == "app_mention",
                      F.concat(F.col("channel"), F.lit(":"),
                               F.coalesce(F.col("thread_ts"), F.col("ts"))))
                .when(kind == "slash",
                      F.when(user.isNotNull() & (user != ""), F.concat(F.lit("slash:"), user))))
    kept = (events.filter(wanted)
            .select("event_id", "budget_id", "type", conv_key.alias("conv_key"), "user_id",
                    text.alias("text"), "event_time")
            .filter(F.col("text").isNotNull() & (F.col("text") != "")))
    return kept.dropDuplicates(["event_id"])


def asks_last_purchase(text: Column) -> Column:
    t = F.lower(text)
    return (t.contains("last transaction") | t.contains("last purchase")
            | (t.contains("last time") & (t.contains("transaction") | t.contains("purchase"))))


def payee_in_question(text: Column) -> Column:
    raw = F.regexp_extract(text, PAYEE_AFTER, 1)
    trimmed = F.regexp_replace(raw, PAYEE_TRIM, "")
    return F.when(trimmed != "", trimmed)


def extract_payee_questions(questions: DataFrame) -> DataFrame:
    return (questions.filter(asks_last_purchase(F.col("text")))
            .select("event_id", "budget_id", "text",
                    payee_in_question(F.col("text")).alias("payee"), "event_time"))


def _grams(text: Column) -> Column:
    """All runs of up to three characters of a text, the empty one included."""
    runs = F.transform(F.sequence(F.lit(1), F.lit(3)), lambda size: F.transform(
        F.sequence(F.lit(1), F.greatest(F.length(text) - size + 1, F.lit(1))),
        lambda start: F.substring(text, start, size)))
    return F.array_distinct(F.concat(F.array(F.lit("")), F.flatten(runs)))


def _probe_gram(pattern: Column) -> Column:
    """A gram every matching name must contain: the start of the longest literal run."""
    longest = F.aggregate(F.split(pattern, "[%_]"), F.lit(""),
                          lambda acc, r: F.when(F.length(r) > F.length(acc), r).otherwise(acc))
    return F.substring(longest, 1, 3)


def match_payee_names(names: DataFrame, patterns: DataFrame) -> DataFrame:
    """(budget_id, payee pattern, payee_name) for each distinct name containing the pattern.

    Case-insensitive containment with % and _ as wildcards. Candidates come from an
    equi-join of the start of the pattern's longest literal run with an index of the
    names by their runs of up to three characters; then each pair is verified. A pattern
    without literal characters matches the names of its budget that are long enough.
    """
    index = names.select("budget_id", "payee_name", F.lower("payee_name").alias("lname")) \
        .withColumn("gram", F.explode(_grams(F.col("lname"))))
    probes = patterns.select("budget_id", "payee", F.lower("payee").alias("lpattern")) \
        .withColumn("gram", _probe_gram(F.col("lpattern")))
    # Backslashes match themselves; % and _ stay wildcards.
    pairs = probes.join(index, ["budget_id", "gram"]).withColumn(
        "lpattern", F.replace(F.col("lpattern"), F.lit("\\"), F.lit("\\\\")))
    return (pairs.filter(F.expr("lname LIKE concat('%', lpattern, '%')"))
            .select("budget_id", "payee", "payee_name"))


def latest_as_of(per_day: DataFrame, wanted: DataFrame) -> DataFrame:
    """`latest`, the row of the last day up to `asked_on`, for each wanted (budget, payee, day).

    Both sides are laid out by day and the last row seen is carried forward, so the work
    grows with their sum. A payee has one row per calendar day at most.
    """
    key = ["budget_id", "payee_name"]
    known = per_day.select(*key, F.col("date").alias("asked_on"), F.struct("date", "r.id", "r.amount").alias("row"))
    days = known.unionByName(wanted.select(*key, "asked_on"), allowMissingColumns=True)
    # Within a day its row comes before the question.
    so_far = Window.partitionBy(*key).orderBy("asked_on", F.col("row").isNull()) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (days.withColumn("latest", F.last("row", ignorenulls=True).over(so_far))
            .filter(F.col("row").isNull() & F.col("latest").isNotNull())
            .select(*key, "asked_on", "latest"))


def last_purchase_lookup(raw: DataFrame, questions: DataFrame) -> DataFrame:
    """For every question with a payee, its latest matching ledger row as of the question.

    Candidates: same budget, not deleted, dated 1900-01-01 up to the question's
    UTC date, payee containing the question's payee (ignoring case). The latest
    date wins, ties by id. The ledger is first reduced to one row per (budget,
    payee, date); a question then meets one row per matching payee name.
    """
    asked = questions.filter(F.col("payee").isNotNull()).select(
        "event_id", "budget_id", "payee", utc_date(F.col("event_time")).alias("asked_on"))
    patterns = asked.select("budget_id", "payee").distinct()
    # Ledgers that nobody asks about are left out before anything is grouped.
    live = raw.filter((F.col("deleted").isNull() | ~F.col("deleted"))
                      & F.col("payee_name").isNotNull()
                      & (F.col("date") >= F.lit(HISTORY_START))).join(
        patterns.select("budget_id").distinct(), "budget_id", "left_semi")
    per_day = (live.groupBy("budget_id", "payee_name", "date")
               .agg(F.min_by(F.struct("id", "amount"), F.col("id")).alias("r")))
    matches = match_payee_names(live.select("budget_id", "payee_name").distinct(), patterns)
    named = asked.join(matches, ["budget_id", "payee"], "left")
    day = ["budget_id", "payee_name", "asked_on"]
    latest = latest_as_of(per_day, named.filter(F.col("payee_name").isNotNull()).select(*day).distinct())
    # A question without a match keeps its row, with nothing found.
    best = top_per_group(named.join(latest, day, "left"), ["event_id"],
                         [F.col("latest.date").desc_nulls_last(), F.col("latest.id").asc()])
    return best.select(
        "event_id", "budget_id", "payee", F.col("latest.id").alias("match_id"),
        F.col("latest.date").alias("match_date"),
        F.when(F.col("latest").isNotNull(), F.col("payee_name")).alias("match_payee_name"),
        money.outflow_dollars(F.col("latest.amount")).alias("amount_dollars"))


def answer_text(lookup: DataFrame) -> DataFrame:
    """The bot's reply sentence for each looked-up question."""
    shown_payee = F.when(F.col("match_payee_name").isNull()
                         | (F.col("match_payee_name") == ""), F.col("payee")) \
        .otherwise(F.col("match_payee_name"))
    amount = F.col("amount_dollars").cast("decimal(38,2)").cast("string")
    found = F.concat(F.lit("Your last transaction at "), shown_payee, F.lit(" was on "),
                     F.date_format("match_date", "yyyy-MM-dd"), F.lit(" for $"), amount,
                     F.lit("."))
    missing = F.concat(F.lit("I couldn't find any transactions matching '"), F.col("payee"),
                       F.lit("'."))
    return lookup.select("event_id", "budget_id",
                         F.when(F.col("match_id").isNotNull(), found).otherwise(missing)
                         .alias("answer"))


def distinct_messages(messages: DataFrame) -> DataFrame:
    """One row per (conv_key, turn); double writes are identical rows."""
    return messages.dropDuplicates(["conv_key", "turn"])


def recent_history(messages: DataFrame, n: int = 20) -> DataFrame:
    """The n messages with the largest turn of every conversation."""
    top = top_per_group(distinct_messages(messages), ["conv_key"],
                        [F.col("turn").desc()], k=n)
    return top.select("conv_key", "turn", "role", "content", "budget_id", "sent_at")


def conversation_history(messages: DataFrame, n: int = 20) -> DataFrame:
    """Per conversation: its last n messages in turn order as one list, and totals."""
    unique = distinct_messages(messages)
    totals = unique.groupBy("conv_key").agg(F.max("budget_id").alias("budget_id"),
                                            F.count(F.lit(1)).alias("n_messages"),
                                            F.max("sent_at").alias("last_sent_at"))
    recent = top_per_group(unique, ["conv_key"], [F.col("turn").desc()], k=n)
    lists = recent.groupBy("conv_key").agg(
        F.array_sort(F.collect_list(F.struct("turn", "role", "content"))).alias("m"))
    return (totals.join(lists, "conv_key")
            .select("conv_key", "budget_id",
                    F.transform("m", lambda x: F.struct(x["role"].alias("role"),
                                                        x["content"].alias("content")))
                    .alias("messages"), "n_messages", "last_sent_at"))
