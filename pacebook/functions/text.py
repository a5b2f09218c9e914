"""Built-in Spark expressions for the raw text columns.

Everything here is a ``Column -> Column`` function made of JVM-side expressions, so it
stays inside whole-stage code generation and behaves the same with ANSI mode on or off.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space stripped from both ends of text: space, tab, line feed, vertical tab, form
# feed and carriage return.
_WHITE_SPACE = " \t\n\u000b\f\r"

# Optional sign, then digits with an optional fraction, or a bare fraction ('.5', '.').
LENIENT_INT_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d*)$"
# The same number with optional surrounding white space, its sign and whole part captured; the end
# takes a line separator that '$' leaves.
LENIENT_INT_PARTS = r"^\s*([+-]?)(?:(\d+)(?:\.\d*)?|\.\d*)\s*$(?s:.*)"

# Year-month-day with a four-digit year and one- or two-digit month and day, optionally
# followed by a space or 'T' and a time; 'YYYY' and 'YYYY-MM' mean the first day.
LENIENT_DATE_PATTERN = r"^(\d{4})(-(\d{1,2})(-(\d{1,2})([ T]\d{1,2}:\d{2}(:\d{2}(\.\d+)?)?\s*(Z|[+-]\d{2}:?\d{2})?)?)?)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_blank(c: Column | str) -> Column:
    """Strip surrounding white space and turn empty text into NULL; inner text is kept."""
    return F.nullif(F.btrim(_col(c), F.lit(_WHITE_SPACE)), F.lit(""))


def lenient_int(c: Column | str) -> Column:
    """Parse text as an int the way a non-ANSI cast does.

    Surrounding white space is ignored; a sign, digits and an optional fraction give the
    integer part, truncated toward zero ('12.9' -> 12, '-12.9' -> -12, '.5' -> 0).
    Anything else, and values outside the 32-bit range, give NULL.
    """
    text = _col(c)
    # Plain integers, the bulk of the data, parse without any regular expression. Other numbers become
    # their sign, a zero and their whole part. One short expression keeps the code that Spark generates
    # for a row under the 8000 bytes up to which the JVM compiles a method; beyond, it only interprets it.
    return F.coalesce(text.try_cast("int"), F.regexp_replace(text, LENIENT_INT_PARTS, "$10$2").try_cast("int"))


def lenient_date(c: Column | str) -> Column:
    """Read trimmed text as a date: 'YYYY-M-D' (plus an optional time), 'YYYY-MM' or 'YYYY'.

    Impossible days ('2024-02-30') and other orders ('8/30/2025') give NULL.
    """
    t = trim_blank(c)
    year = F.regexp_extract(t, LENIENT_DATE_PATTERN, 1)
    month = F.regexp_extract(t, LENIENT_DATE_PATTERN, 3)
    day = F.regexp_extract(t, LENIENT_DATE_PATTERN, 5)

    def two_digits(part: Column) -> Column:
        return F.lpad(F.when(part == "", F.lit("1")).otherwise(part), 2, "0")

    iso = F.concat_ws("-", year, two_digits(month), two_digits(day))
    return F.when(t.rlike(LENIENT_DATE_PATTERN), iso.try_cast("date"))


def implied_age_band(age: Column | str) -> Column:
    """Five-year band label implied by an int age: 'Under 20', '20-24' ... '80 and Over'."""
    a = _col(age)
    low = a - F.pmod(a, F.lit(5))
    return (
        F.when(a.isNull(), F.lit(None).cast("string"))
        .when(a < 20, F.lit("Under 20"))
        .when(a >= 80, F.lit("80 and Over"))
        .otherwise(F.concat(low.cast("string"), F.lit("-"), (low + 4).cast("string")))
    )
