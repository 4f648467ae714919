"""Text expressions: SQL literal tuples and CSV fields.

SQL dumps hold one parenthesised tuple per data line. A value is a quoted
string (``'it''s'``, quotes doubled inside), the bare word ``NULL`` or a bare
number. The tuple is split with one regular expression that matches whole
values left to right, so commas and brackets inside quotes stay in their
value; what is left between the values must be separators only.

CSV fields are written the RFC 4180 way: a text is enclosed in double
quotes, inner quotes doubled, when it holds a comma, a quote, a line break,
or a leading or trailing space, or is empty; null is an empty unquoted
field.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# One SQL value: a quoted string with doubled quotes inside, NULL, or a number.
SQL_VALUE = r"'(?:[^']|'')*+'|NULL|[-+]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][-+]?[0-9]+)?"
# Text a data line keeps after its values are removed: separators only.
SQL_SEPARATORS = r"^\s*(?:,\s*)*$"


def sql_tuple_values(tuple_text: Column) -> Column:
    """Array of the raw value tokens of a tuple body (without its brackets)."""
    return F.regexp_extract_all(tuple_text, F.lit(f"({SQL_VALUE})"), 1)


def sql_tuple_is_clean(tuple_text: Column, n_values: Column) -> Column:
    """True when only commas and spaces lie between the values, one comma each."""
    rest = F.regexp_replace(tuple_text, SQL_VALUE, "")
    commas = F.length(rest) - F.length(F.replace(rest, F.lit(","), F.lit("")))
    return rest.rlike(SQL_SEPARATORS) & (commas == F.greatest(n_values - 1, F.lit(0)))


def sql_value_text(token: Column) -> Column:
    """Value of one token as text: quotes removed and undoubled; NULL is null."""
    quoted = token.startswith("'")
    inner = F.substring(token, F.lit(2), F.length(token) - 2)
    return (F.when(token.isNull() | (token == "NULL"), F.lit(None).cast("string"))
            .when(quoted, F.replace(inner, F.lit("''"), F.lit("'")))
            .otherwise(token))


def plain_number(c: Column) -> Column:
    """A double's shortest exact text in plain digits: ``1.5E-7`` as ``0.00000015``, ``2.0`` as ``2``."""
    text = F.regexp_replace(c.cast("string"), r"\.0(?=$|E)", "")
    sign, whole, fraction, power = (F.regexp_extract(text, r"^(-?)([0-9]+)\.?([0-9]*)E(-?[0-9]+)$", k) for k in range(1, 5))
    digits, places = F.concat(whole, fraction), F.try_to_number(power, F.lit("S999")).cast("int")
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -places - 1), digits)
    padded = F.concat(digits, F.repeat(F.lit("0"), places - F.length(fraction)))
    point = F.length(padded) > places + 1
    large = F.when(point, F.concat(F.substring(padded, F.lit(1), places + 1), F.lit("."), F.substring(
        padded, places + 2, F.length(padded)))).otherwise(padded)
    return F.when(text.rlike("E-?[0-9]"), F.concat(sign, F.when(places < 0, small).otherwise(large))).otherwise(text)


def csv_field(c: Column, data_type: T.DataType) -> Column:
    """One CSV field for a value, never null (null becomes an empty field)."""
    if isinstance(data_type, T.StringType):
        needs_quotes = c.rlike(r'[",\r\n]|^\s|\s$') | (c == "")
        text = F.when(needs_quotes,
                      F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')), F.lit('"'))) \
            .otherwise(c)
    elif isinstance(data_type, (T.DoubleType, T.FloatType)):
        text = plain_number(c)
    elif isinstance(data_type, (T.DateType,)):
        text = F.date_format(c, "yyyy-MM-dd")
    elif isinstance(data_type, (T.TimestampType, T.TimestampNTZType)):
        text = F.date_format(c, "yyyy-MM-dd HH:mm:ss")
    else:
        text = c.cast("string")
    return F.coalesce(text, F.lit(""))
