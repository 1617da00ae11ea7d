"""Date parsing and calendar feature extraction."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tabforge.functions.columns import ColumnOrName, col

# Matches a whole day-month-year string in ASCII digits. Year 0000 is not a valid calendar year.
DAY_MONTH_YEAR = r"\A[0-9]{1,2}-[0-9]{1,2}-(?!0000)[0-9]{4}\z"


def parse_date(text: ColumnOrName, fmt: str | None = None) -> Column:
    """Parse a string as a date, returning null if it is invalid.

    The string must be strict day-month-year, such as 1-2-2019 or 01-02-2019, unless ``fmt``
    specifies another Spark date pattern.
    """
    text = col(text)
    if fmt:
        return F.try_to_date(text, fmt)
    # Reordering to ISO format and casting is much cheaper than parsing with a pattern.
    month = F.substring_index(F.substring_index(text, "-", 2), "-", -1)
    iso = F.concat_ws(
        "-", F.substring_index(text, "-", -1), month, F.substring_index(text, "-", 1)
    )
    return F.when(text.rlike(DAY_MONTH_YEAR), iso.try_cast("date"))


def duration_days(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of days from start to end, negative if end is earlier."""
    return F.datediff(col(end), col(start))


def date_parts(date: ColumnOrName, prefix: str = "") -> dict[str, Column]:
    """Extract year, month, day of month and weekday (Monday is 0) for ``withColumns``."""
    extractors = {
        "year": F.year,
        "month": F.month,
        "day": F.dayofmonth,
        "weekday": F.weekday,
    }
    return {prefix + name: extract(col(date)) for name, extract in extractors.items()}


def period_codes(year: ColumnOrName, month: ColumnOrName) -> dict[str, Column]:
    """Return ``year_month`` (e.g. 202403) and ``season`` (the month modulo four)."""
    return {
        "year_month": col(year).cast("bigint") * 100 + col(month),
        "season": F.pmod(col(month), F.lit(4)).cast("int"),
    }
