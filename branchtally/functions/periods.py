"""Calendar fields derived from the sale date."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Month names displayed in reports, starting with January.
MONTH_NAMES = (
    "Enero",
    "Febrero",
    "Marzo",
    "Abril",
    "Mayo",
    "Junio",
    "Julio",
    "Agosto",
    "Septiembre",
    "Octubre",
    "Noviembre",
    "Diciembre",
)


def calendar_parts(moment: Column) -> dict[str, Column]:
    """Extract calendar year, month, quarter and ISO week number. Note that 2024-12-30 gives week 1 of year 2024."""
    return {
        "year": F.year(moment),
        "month": F.month(moment),
        "quarter": F.quarter(moment),
        "week": F.weekofyear(moment),
    }


def month_name(month: Column) -> Column:
    """Return the name of month 1 to 12, or null for any other number."""
    return F.get(F.lit(list(MONTH_NAMES)), month - 1)


def week_start(moment: Column) -> Column:
    """Return the Monday that starts the week. Unlike a week number, it is unique across years."""
    return F.date_sub(moment.cast("date"), F.weekday(moment))
