"""Row-level derived columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortwise.functions.parsing import strip_whitespace
from cohortwise.schemas import ADVERSE_OUTCOMES


def presentation_year(code: Column) -> Column:
    """Extract the year, as a string, from a presentation code such as ``2022K``."""
    return F.substring(strip_whitespace(code), 1, 4)


def presentation_semester(code: Column) -> Column:
    """Extract the semester letter from a presentation code such as ``2022K``."""
    return F.substring(strip_whitespace(code), -1, 1)


def year_number(year: Column) -> Column:
    """Cast a four-digit year to a numeric feature. Any other value becomes 0."""
    return F.when(year.rlike(r"\A[0-9]{4}\z"), year.try_cast("double")).otherwise(0.0)


def overall_total_clicks() -> Column:
    """Multiply active days by mean clicks per record. This is an intensity index, not the sum of clicks."""
    return F.expr("total_n_days * avg_total_sum_clicks")


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(number) < float("inf"), number)


def adverse_outcome(result: Column) -> Column:
    """Return 1 for failure or withdrawal, else 0. Uses string labels, as codes shift when a category is absent."""
    return F.when(result.isin(ADVERSE_OUTCOMES), 1).otherwise(0)


def predicted_class(probability: Column) -> Column:
    """Return 1 if the probability exceeds 0.5, else 0."""
    return F.when(probability > 0.5, 1).otherwise(0)
