"""Money, date and period expressions for exported text columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from netledger.functions.text import WHITESPACE, blank, col, fold_key

# --------------------------------------------------------------------------
# Money
# --------------------------------------------------------------------------

# Exact decimal used when money is summed, so totals do not depend on how
# rows are split across partitions.
MONEY_SUM_TYPE = "decimal(38,8)"
# Larger amounts (typing errors) have no decimals left as doubles; they are
# added as such, so that no row can overflow the exact sum.
MONEY_EXACT_BELOW = 1e18


def parse_amount(c) -> Column:
    """Parse exported money text into a double; 0 when no number is found.

    ``$``, ``COP`` and white space are removed.  With exactly one comma the
    dots are thousands separators and the comma is the decimal point;
    otherwise commas are removed.  The value is the first
    ``-?digits(.digits)?``.  Thus ``$ 12.345,00`` is 12345 but ``12.345`` is
    12.345 and ``1.234.567`` is 1.234 -- the exports' own convention.
    """
    t = F.coalesce(col(c).cast("string"), F.lit(""))
    t = F.replace(F.replace(t, F.lit("$"), F.lit("")), F.lit("COP"), F.lit(""))
    t = F.regexp_replace(t, r"(?U)\s+", "")
    commas = F.length(t) - F.length(F.replace(t, F.lit(","), F.lit("")))
    t = F.when(commas == 1, F.replace(F.replace(t, F.lit("."), F.lit("")), F.lit(","), F.lit(".")))\
         .otherwise(F.replace(t, F.lit(","), F.lit("")))
    num = F.regexp_extract(t, r"(-?\d+(\.\d+)?)", 1)
    return F.coalesce(num.try_cast("double"), F.lit(0.0))


def money_sum(c) -> Column:
    """Exact sum of a double money column, returned as double (0 when empty)."""
    small = F.abs(col(c)) < MONEY_EXACT_BELOW
    exact = F.coalesce(F.sum(F.when(small, col(c)).cast(MONEY_SUM_TYPE)), F.lit(0).cast(MONEY_SUM_TYPE)).cast("double")
    return exact + F.coalesce(F.sum(F.when(~small, col(c))), F.lit(0.0))


def whole_number(c) -> Column:
    """Stripped text as a whole number, or 0 when it is not one."""
    v = blank(c)
    return F.coalesce(F.when(v.rlike(r"^[+-]?\d+$"), v.try_cast("bigint")), F.lit(0).cast("bigint"))


# --------------------------------------------------------------------------
# Dates
# --------------------------------------------------------------------------

# Day first with one or two digits, or year first with two; year 0000 is not
# a calendar date, and a minute has no second 60.  White space around it is
# allowed, and any other text matches with empty groups.
_DATE_TEXT = (rf"(?s)\A(?:[{WHITESPACE}]*+(?:(\d{{1,2}})/(\d{{1,2}})/((?!0000)\d{{4}})|((?!0000)\d{{4}})-(\d{{2}})-(\d{{2}}))"
              rf"( \d{{1,2}}:\d{{2}}(?::[0-5]\d)?)?[{WHITESPACE}]*+|.*)\z")
_YEAR_FIRST = "$3$4-$2$5-$1$6$7"


def parse_day_first(c) -> Column:
    """Lenient day-first timestamp (``timestamp_ntz``), null when not a real date.

    Accepts ``d/M/yyyy`` and ``yyyy-MM-dd`` (ISO is never read day first),
    each optionally followed by a space and ``H:mm`` or ``H:mm:ss``; year
    0000 is not a date.  One replacement checks the shape, strips the text and puts the year first; text of any other
    shape becomes ``--``, as the cast alone would accept more.
    """
    return F.regexp_replace(col(c).cast("string"), _DATE_TEXT, _YEAR_FIRST).try_cast("timestamp_ntz")


def first_dmy_date(c) -> Column:
    """Date of the first ``dd/mm/yyyy`` (two-digit day and month) in the text."""
    found = F.regexp_extract(col(c), r"\d{2}/\d{2}/\d{4}", 0)
    return F.regexp_replace(found, r"(..)/(..)/(.*)", "$3-$2-$1").try_cast("date")


def billing_period(details, issued) -> Column:
    """``yyyy-MM`` of the first ``yyyy-MM-dd`` in the details, else of the issue date."""
    from_details = F.regexp_extract(F.coalesce(col(details), F.lit("")), r"(\d{4}-\d{2})-\d{2}", 1)
    return F.coalesce(F.nullif(from_details, F.lit("")), F.date_format(col(issued), "yyyy-MM"))


def nearest_to_day(a, b, day: int = 5) -> Column:
    """Of two dates, the one whose day of month is nearer ``day``; ties take ``a``."""
    a, b = col(a), col(b)
    da = F.abs(F.dayofmonth(a) - day)
    db = F.abs(F.dayofmonth(b) - day)
    return F.when(a.isNull(), b).when(b.isNull(), a).when(db < da, b).otherwise(a)


def reporting_period(ts, grace_days: int = 5) -> Column:
    """``yyyy-MM`` of the date ``grace_days`` before ``ts`` (days 1..grace go to last month)."""
    return F.date_format(F.date_sub(col(ts).cast("date"), grace_days), "yyyy-MM")


# --------------------------------------------------------------------------
# Invoice statuses
# --------------------------------------------------------------------------

def status_key(c) -> Column:
    """Invoice status compared by the billing job: stripped, upper-cased."""
    return F.upper(blank(c))


# Substrings of the folded status that mean "not paid", checked first, and
# those that mean "paid".
UNPAID_MARKERS = ["IMPAG", "VENC", "PEND", "ANUL", "CANCEL", "MORA", "DEUDA"]
PAID_MARKERS = ["PAG", "COBR", "PAID", "SALD"]


def paid_class(c) -> Column:
    """Three-valued paid class of a free-text status (false, true or null)."""
    k = fold_key(c)
    unpaid = F.lit(False)
    for m in UNPAID_MARKERS:
        unpaid = unpaid | F.contains(k, F.lit(m))
    paid = F.lit(False)
    for m in PAID_MARKERS:
        paid = paid | F.contains(k, F.lit(m))
    return F.when(unpaid, F.lit(False)).when(paid, F.lit(True)).otherwise(F.lit(None).cast("boolean"))
