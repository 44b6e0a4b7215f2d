"""Readings recovered from messages that ingestion could not use.

Three kinds can be read after all: a JSON object that was cut off, up to its last whole
text; a time in ISO form; and a meter that only the message key names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlytics.functions.parsing import decimal_text, meter_text, reading_time
from gridlytics.schema import MEASURES, MESSAGE_VALUE_SCHEMA
from gridlytics.sources.messages import ARRIVAL, object_keys, value_text

ISO_PATTERN = "yyyy-MM-dd'T'HH:mm:ss"

# Every repetition is possessive, so long texts neither backtrack nor need a deep stack.
_TEXT = r'"(?:[^"\\]++|\\.)*+"'
_SCALAR = r'[^\s",:{}\[\]]++'
_WHOLE = rf"\s*+{_TEXT}\s*+:\s*+(?:{_TEXT}|{_SCALAR})\s*+,"
_LAST = rf"\s*+{_TEXT}\s*+:\s*+{_TEXT}"
_OPEN_TEXT = r'"(?:[^"\\]++|\\.)*+\\?'
_REST = rf"(?:\s*+(?:{_TEXT}\s*+(?::\s*+(?:{_OPEN_TEXT}|{_SCALAR})?+)?+|{_OPEN_TEXT}))?+"
# A flat JSON object without its end: the members before the last comma, then one more whole text or the start of a member.
CUT_OFF_REGEX = rf"(?s)^(\s*+\{{(?:{_WHOLE})*+)(?:({_LAST})\s*+|{_REST}\s*+)$"


def completed_object(text: Column) -> Column:
    """A cut-off flat JSON object, closed after its last whole member; null for any other text.

    A text without its closing quote is not whole, and neither is a number that no comma follows.
    """
    last = F.regexp_extract(text, CUT_OFF_REGEX, 2)
    # The empty member takes the place after the comma and names no field.
    closed = F.concat(F.regexp_extract(text, CUT_OFF_REGEX, 1), F.when(last == "", '"":""').otherwise(last), F.lit("}"))
    return F.when(text.rlike(CUT_OFF_REGEX), closed)


def recovered_readings(messages: DataFrame) -> DataFrame:
    """Unusable messages, whole, with what can be read of them: Meter, Site, ts and the measures.

    Meter or ts stay null where the message cannot be recovered.
    """
    text = value_text()
    value = F.from_json(F.when(object_keys(text).isNotNull(), text).otherwise(completed_object(text)), MESSAGE_VALUE_SCHEMA)
    read = messages.withColumn("_v", value)
    time = F.coalesce(reading_time("_v.Datetime"), F.try_to_timestamp("_v.Datetime", F.lit(ISO_PATTERN)))
    # Without any readable member there is no reading, whatever the key says.
    return read.select(
        *messages.columns, F.when(F.col("_v").isNotNull(), F.coalesce(meter_text("_v.Meter"), meter_text(value_text("key")))).alias("Meter"),
        F.col("_v.Site").alias("Site"), time.alias("ts"), *[decimal_text(f"_v.{m}").alias(m) for m in MEASURES])


def is_recovered() -> Column:
    """True for the rows of ``recovered_readings`` that have a meter and a time."""
    return F.col("Meter").isNotNull() & F.col("ts").isNotNull()


def written_by(points: DataFrame, messages: DataFrame) -> DataFrame:
    """The points whose current value comes from one of ``messages``."""
    return points.join(messages.select(*ARRIVAL).distinct(), ARRIVAL, "left_semi")
