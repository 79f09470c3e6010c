"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they compile into whole-stage
generated code and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from claimscore.config import SICK_LEAVE_CODES, WORK_ACCIDENT_CODES

# An insured person has no id: it is this triple, compared exactly.
PERSON = ("last_name", "first_name", "birth_date")

# The nine columns that identify a claim after the rollup.
CLAIM_KEY = (
    "claim_id",
    "contract_id",
    "guarantee_code",
    "handling_type",
    "loss_date",
    "last_name",
    "first_name",
    "birth_date",
    "risk_code",
)


def person_known() -> Column:
    """True when every part of the person is present."""
    return (
        F.col("last_name").isNotNull()
        & F.col("first_name").isNotNull()
        & F.col("birth_date").isNotNull()
    )


def event_kind(code: Column) -> Column:
    """Event kind of a guarantee code: work accident, sick leave or other.

    Codes compare exactly, so a lower-cased or padded code is 'other'.
    """
    return (
        F.when(code.isin(*WORK_ACCIDENT_CODES), F.lit("work_accident"))
        .when(code.isin(*SICK_LEAVE_CODES), F.lit("sick_leave"))
        .otherwise(F.lit("other"))
    )


def days_between(later: Column, earlier: Column) -> Column:
    """Signed days from ``earlier`` to ``later``; NULL if either is NULL."""
    return F.datediff(later, earlier)


def is_yearly_recurrence(gap_days: Column, tolerance: int) -> Column:
    """Whether a gap in days lies within ``tolerance`` of a whole number of years.

    Bands are centred on 365k + 2 days and start at 366, so 366 to 397 and 702
    to 762 match at a tolerance of 30 while an exact 365 does not.
    """
    return (gap_days >= 366) & (F.pmod(gap_days - 2 + tolerance, F.lit(365)) <= 2 * tolerance)


def day_text(date: Column) -> Column:
    """Day-month-year text of a date."""
    return F.date_format(date, "dd-MM-yyyy")


def text_or(value: Column, placeholder: str = "-") -> Column:
    """The value as text, or a placeholder when it is NULL."""
    return F.coalesce(value.cast("string"), F.lit(placeholder))
