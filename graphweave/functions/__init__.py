"""Column expressions: id parsing, value rendering and search predicates."""
from graphweave.functions.values import double_text, json_value, nan_to_null, nan_to_null_col, timestamp_text, value_text

__all__ = [
    "double_text", "json_value", "nan_to_null",
    "nan_to_null_col", "timestamp_text", "value_text",
]
