"""Strict whole-number parsing of delivered text fields."""

from pyspark.sql import Column, functions as F

# A whole number: optional minus, ASCII digits, surrounding spaces allowed.
WHOLE_NUMBER_PATTERN = r"^ *-?[0-9]+ *\z"


def whole_number(text: Column) -> Column:
    """The 32-bit integer spelled by ``text``, else NULL.

    ``'1.5'``, ``'x'``, ``'NaN'``, full-width digits, ``'+1'`` and values outside the
    32-bit range all give NULL; ``' 2'`` gives 2.  ``try_cast`` keeps this safe under
    ANSI mode, and the regular expression keeps it stricter than a plain cast.
    """
    return F.when(text.rlike(WHOLE_NUMBER_PATTERN), F.trim(text).try_cast("int"))
