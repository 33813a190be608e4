"""Row-level flags of the session fold: customer turns, fallbacks, speakers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parley import rules
from parley.functions.text import first_occurs_after_start


def is_customer(log_type: Column, event: Column, message: Column) -> Column:
    """A customer turn: a request log (marker not at the start), not the
    welcome event and not the bare greeting.  A null message passes."""
    return (
        first_occurs_after_start(log_type, rules.REQUEST_MARKER)
        & ~event.eqNullSafe(F.lit(rules.WELCOME_EVENT))
        & ~message.eqNullSafe(F.lit(rules.GREETING_TEXT))
    )


def is_fallback(intent: Column) -> Column:
    """A fallback intent: 'Fallback' first occurs after the first character."""
    return first_occurs_after_start(intent, rules.FALLBACK_MARKER)


def with_flags(logs: DataFrame) -> DataFrame:
    """Add ``is_customer`` and ``is_fallback`` to typed log rows."""
    return logs.withColumns(
        {
            "is_customer": is_customer(F.col("log_type"), F.col("event"), F.col("message")),
            "is_fallback": is_fallback(F.col("intent")),
        }
    )


def customer_turns(logs: DataFrame) -> DataFrame:
    """Per log row: whether it counts as a customer turn."""
    return logs.select(
        "source_file", "line_no", is_customer(F.col("log_type"), F.col("event"), F.col("message")).alias("is_customer")
    )


def fallback_rows(logs: DataFrame) -> DataFrame:
    """Per log row: whether its intent is a fallback intent."""
    return logs.select("source_file", "line_no", is_fallback(F.col("intent")).alias("is_fallback"))


def speaker_columns(is_cust: Column, message: Column) -> tuple[Column, Column]:
    """(customer, agent): a customer turn's message goes to customer, any
    other row's to agent; the unused column is ''."""
    customer = F.when(is_cust, message).otherwise(F.lit(""))
    agent = F.when(is_cust, F.lit("")).otherwise(message)
    return customer, agent


def speaker_split(logs: DataFrame) -> DataFrame:
    """Per log row: its message in the customer or the agent column."""
    cust = is_customer(F.col("log_type"), F.col("event"), F.col("message"))
    customer, agent = speaker_columns(cust, F.col("message"))
    return logs.select("source_file", "line_no", customer.alias("customer"), agent.alias("agent"))
