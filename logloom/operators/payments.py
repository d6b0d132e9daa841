"""Payment messages of the log: JSON objects with an amount, a currency and a status."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logloom.functions.text import is_valid_utf8, utc_date
from logloom.operators.log_metrics import distinct_records
from logloom.sources.log import COORDINATES

AMOUNT_PATTERN = r"^-?[0-9]+(\.[0-9]{1,2})?$"


def _text_field(message: Column, name: str) -> Column:
    """The field if it is JSON text, else null."""
    field = F.try_variant_get(message, f"$.{name}", "variant")
    return F.when(F.schema_of_variant(field) == "STRING", F.try_variant_get(message, f"$.{name}", "string"))


def parse_payments(log: DataFrame, topic: str = "payments") -> DataFrame:
    """Each payment message once, with ``amount``, ``currency`` in upper case, ``status`` and the
    ``reason`` why it cannot be read, null for readable ones. Null values are left out.

    Amounts may be JSON text or numbers with at most two decimals; they stay exact.
    """
    records = distinct_records(log.where((F.col("topic") == topic) & F.col("value").isNotNull()), "value", "timestamp")
    # Parsed as the only element of a list, so that text after the object makes it unreadable.
    listed = F.try_parse_json(F.concat(F.lit("["), F.col("value").cast("string"), F.lit("]")))
    single = F.when(F.try_variant_get("listed", "$[1]", "variant").isNull(), F.try_variant_get("listed", "$[0]", "variant"))
    fields = records.withColumn("listed", F.when(is_valid_utf8("value"), listed)).withColumn("message", single).select(
        *COORDINATES, "timestamp", "value", F.schema_of_variant("message").startswith("OBJECT").alias("is_object"),
        F.try_variant_get("message", "$.amount", "string").alias("amount_text"),
        _text_field(F.col("message"), "currency").alias("currency"), _text_field(F.col("message"), "status").alias("status"))
    amount = F.when(F.col("amount_text").rlike(AMOUNT_PATTERN), F.col("amount_text").try_cast("decimal(38,2)"))
    reason = (F.when(~is_valid_utf8("value"), "not valid UTF-8")
              .when(~F.coalesce("is_object", F.lit(False)), "not a JSON object")
              .when(amount.isNull(), "no readable amount")
              .when(F.col("currency").isNull(), "no currency").when(F.col("status").isNull(), "no status"))
    return fields.select(*COORDINATES, "timestamp", "value", amount.alias("amount"), F.upper("currency").alias("currency"),
                         "status", reason.alias("reason"))


def daily_payment_totals(payments: DataFrame) -> DataFrame:
    """Number and exact sum of the readable payments per UTC day, currency and status."""
    return (payments.where("reason is null").groupBy(utc_date("timestamp").alias("day"), "currency", "status")
            .agg(F.count(F.lit(1)).alias("payments"), F.sum("amount").cast("decimal(38,2)").alias("amount")))


def unreadable_payments(payments: DataFrame) -> DataFrame:
    """Messages that cannot be read, with their coordinates and the reason."""
    return payments.where("reason is not null").select(*COORDINATES, "value", "reason")
