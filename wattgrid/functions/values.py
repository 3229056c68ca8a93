"""Text-to-number rules for report VALUE fields.

Staged report fields are text.  A value is one of three things:

* a number: after trimming ASCII white space, a decimal number (optional sign,
  digits with an optional point, optional exponent) or ``inf``/``infinity`` in
  any case;
* missing: null or one of the spreadsheet missing-value tokens below, matched
  exactly;
* malformed: anything else (``1,234.5``, ``12.3MW``, ``n.a.``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Missing-value tokens a spreadsheet reader turns into nulls, matched exactly.
MISSING_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)

_NUMBER_PATTERN = r"^[+-]?(([0-9]+[.]?[0-9]*)|([.][0-9]+))([eE][+-]?[0-9]+)?$"
_INFINITY_PATTERN = r"^(?i)[+-]?inf(inity)?$"
_ASCII_SPACE = " \t\n\r\u000b\u000c"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _trimmed(c) -> Column:
    return F.trim(_col(c), F.lit(_ASCII_SPACE))


def is_missing_token(c) -> Column:
    """True when the text is null or one of MISSING_TOKENS (exact, case-sensitive)."""
    c = _col(c)
    return c.isNull() | c.isin(*MISSING_TOKENS)


def is_numeric_text(c) -> Column:
    """True when the trimmed text is a decimal number or an infinity."""
    t = _trimmed(c)
    return t.rlike(_NUMBER_PATTERN) | t.rlike(_INFINITY_PATTERN)


def number_status(c) -> Column:
    """'missing', 'number' or 'malformed' for a VALUE text."""
    return (
        F.when(is_missing_token(c), F.lit("missing"))
        .when(is_numeric_text(c), F.lit("number"))
        .otherwise(F.lit("malformed"))
    )


def parse_number_lenient(c) -> Column:
    """The nearest double of a numeric text, else null (never NaN)."""
    return F.when(~is_missing_token(c) & is_numeric_text(c), _trimmed(c).cast("double"))


def parse_number(c, what: str = "VALUE") -> Column:
    """Strict parse: missing tokens give null, numbers their double, other text fails the job."""
    c = _col(c)
    return (
        F.when(is_missing_token(c), F.lit(None).cast("double"))
        .when(is_numeric_text(c), _trimmed(c).cast("double"))
        .otherwise(
            F.raise_error(F.concat(F.lit(f"malformed {what}: '"), c, F.lit("'"))).cast("double")
        )
    )
