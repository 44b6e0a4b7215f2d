"""Column expressions: parsing of wire text and the enrichment formulas."""
from gridlytics.functions.parsing import decimal_text, meter_text, nan_to_null, reading_time

__all__ = [
    "decimal_text",
    "meter_text",
    "nan_to_null",
    "reading_time",
]
