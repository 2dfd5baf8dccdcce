"""Value shaping for output: NaN handling and text renderings of typed values."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def nan_to_null_col(c: Column) -> Column:
    """NaN becomes null; every other value, null included, passes through."""
    return F.when(~F.isnan(c), c)


def nan_to_null(df: DataFrame) -> DataFrame:
    """Show floating NaN values as null on output; other columns are untouched."""
    float_cols = {f.name for f in df.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))}
    if not float_cols:
        return df
    return df.select(*[nan_to_null_col(F.col(f"`{c}`")).alias(c) if c in float_cols else F.col(f"`{c}`")
                       for c in df.columns])


@F.pandas_udf(T.StringType())
def double_text(values: pd.Series) -> pd.Series:
    """Shortest plain decimal that reads back as the same double, never with an exponent.

    At least one digit follows the point (3.0, 0.125, 10000000000000000000000.0).
    NaN and null give null. Runs on Arrow batches; the JVM's own double-to-string
    cast can print an exponent and, before JDK 19, a non-shortest digit string.
    """
    arr = values.to_numpy(dtype="float64", na_value=np.nan)
    out = [None if np.isnan(v) else np.format_float_positional(v, unique=True, trim="0") for v in arr]
    return pd.Series(out, dtype="object")


def timestamp_text(c: Column) -> Column:
    """'YYYY-MM-DD HH:MM:SS' in UTC, plus '.ffffff' when microseconds are non-zero."""
    micros = F.pmod(F.unix_micros(c), F.lit(1_000_000))
    base = F.date_format(F.to_utc_timestamp(c, F.current_timezone()), "yyyy-MM-dd HH:mm:ss")
    return F.when(micros == 0, base).otherwise(F.concat(base, F.lit("."), F.lpad(micros.cast("string"), 6, "0")))


# Characters U+0000 to U+001F must be escaped inside JSON strings; they are written
# as \u00xx with lower-case hex digits.
_CONTROL_CHARS = [chr(i) for i in range(0x20)]


def json_string(c: Column) -> Column:
    """A JSON string literal for text: escapes quote, backslash and control characters only."""
    s = F.replace(c, F.lit("\\"), F.lit("\\\\"))
    s = F.replace(s, F.lit('"'), F.lit('\\"'))
    for ch in _CONTROL_CHARS:
        s = F.replace(s, F.lit(ch), F.lit("\\u%04x" % ord(ch)))
    return F.concat(F.lit('"'), s, F.lit('"'))


def json_value(c: Column, dtype: T.DataType) -> Column:
    """Compact JSON text (no spaces) for a value of the given type; null gives JSON null.

    Lists keep order and repeats; structs keep field order and null fields.
    """
    if isinstance(dtype, T.StringType):
        body = json_string(c)
    elif isinstance(dtype, T.ArrayType):
        elems = F.transform(c, lambda x: json_value(x, dtype.elementType))
        body = F.concat(F.lit("["), F.array_join(elems, ","), F.lit("]"))
    elif isinstance(dtype, T.StructType):
        parts = []
        for i, f in enumerate(dtype.fields):
            parts.append(F.lit(("," if i else "") + '"' + f.name + '":'))
            parts.append(json_value(c.getField(f.name), f.dataType))
        body = F.concat(F.lit("{"), *parts, F.lit("}"))
    elif isinstance(dtype, T.BooleanType):
        body = F.when(c, F.lit("true")).otherwise(F.lit("false"))
    elif isinstance(dtype, (T.DoubleType, T.FloatType)):
        body = double_text(c.cast("double"))
    elif isinstance(dtype, (T.TimestampType, T.TimestampNTZType, T.DateType)):
        body = json_string(c.cast("string"))
    else:
        body = c.cast("string")
    return F.coalesce(body, F.lit("null"))


def value_text(c: Column, dtype: T.DataType) -> Column:
    """A property value as text: strings unchanged, doubles as shortest decimals,
    timestamps as UTC text, lists and structs as compact JSON. Null and NaN give null."""
    if isinstance(dtype, T.StringType):
        return c
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return double_text(c.cast("double"))
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return timestamp_text(c)
    if isinstance(dtype, (T.ArrayType, T.StructType)):
        return F.when(c.isNotNull(), json_value(c, dtype))
    return c.cast("string")
