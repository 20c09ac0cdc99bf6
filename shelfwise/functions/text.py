"""Text helpers: name normalisation, EAN-13 validation, run labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with the Unicode White_Space property (ASCII controls, space,
# NEL, no-break space, ogham space, the U+2000..U+200A spaces, line and
# paragraph separators, narrow no-break, medium mathematical and ideographic
# space), as one regular-expression character class.
WHITE_SPACE_CLASS = (
    "[\\t\\n\\x0B\\f\\r \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}"
    "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]"
)


def normalize_name(name: Column) -> Column:
    """Trim white space, collapse inner runs to one space, lower-case, ё -> е."""
    collapsed = F.regexp_replace(name, WHITE_SPACE_CLASS + "+", " ")
    trimmed = F.regexp_replace(collapsed, "^ | $", "")
    return F.translate(F.lower(trimmed), "ё", "е")


def ean13_status(value: Column) -> Column:
    """``valid``, ``bad_check_digit`` or ``malformed`` for one EAN-13 value.

    Well formed means exactly 13 ASCII digits.  The check digit is
    ``(10 - (odd-position sum + 3 * even-position sum of the first twelve) mod 10) mod 10``.
    """
    def digit(i: int) -> Column:
        return F.substring(value, i, 1).cast("int")

    odd = sum((digit(i) for i in range(1, 13, 2)), F.lit(0))
    even = sum((digit(i) for i in range(2, 13, 2)), F.lit(0))
    check = F.pmod(F.lit(10) - F.pmod(odd + F.lit(3) * even, F.lit(10)), F.lit(10))
    well_formed = F.coalesce(value.rlike(r"\A[0-9]{13}\z"), F.lit(False))
    return (F.when(~well_formed, F.lit("malformed"))
            .when(digit(13) == check, F.lit("valid"))
            .otherwise(F.lit("bad_check_digit")))


# Run label styles: the compact export stamp and the dashed file-name stamp.
RUN_LABEL_STYLES = {
    "export": "'Export_'yyyyMMdd_HHmmss",
    "dashed": "yyyy-MM-dd_HH-mm-ss",
}


def run_label(ts: Column, style: str = "dashed") -> Column:
    """Format a run timestamp as ``Export_%Y%m%d_%H%M%S`` or ``%Y-%m-%d_%H-%M-%S``."""
    return F.date_format(ts, RUN_LABEL_STYLES[style])
