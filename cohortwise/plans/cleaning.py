"""Jobs that clean and encode the master table, and data quality reports on the changes."""

import logging

from pyspark.sql import DataFrame, SparkSession

from cohortwise.operators import profiling
from cohortwise.operators.reshape import select_columns, melt_numbers
from cohortwise.plans.cohort import (
    MASTER_TABLES,
    OUTCOME_SOURCE_COLUMNS,
    Cohort,
    build_master,
    enrolment_cohort,
)
from cohortwise.runtime import freeing_intermediates, run_concurrently, create_local_df
from cohortwise.schemas import (
    ACTIVITY_COLUMNS,
    ORDINAL_ENCODED_COLUMNS,
    ENROLMENT_KEY,
    STUDY_COLUMNS,
)
from cohortwise.sources.catalog import Catalog
from cohortwise.sources.outputs import Outputs

log = logging.getLogger(__name__)

SKEWED_COLUMNS = [*STUDY_COLUMNS, *ACTIVITY_COLUMNS]


def clean_job(spark: SparkSession, source: str, output: str | None = None) -> DataFrame:
    """Clean, cap and encode the master table, and save it with data quality reports."""
    master = build_master(*Catalog(spark, source).tables(*MASTER_TABLES))
    return run_cleaning(master, Outputs(spark, output)).encoded


def run_cleaning(master: DataFrame, outputs: Outputs) -> Cohort:
    """Write ``encoded``, ``null_counts``, ``repeated_rows`` and ``outlier_box_stats``.

    The returned cohort also holds the unencoded table, which is used for statistics.
    """
    cohort = Cohort(master, unique=True)
    encoded = cohort.without_dropped(cohort.encoded)

    def report_duplicates() -> None:
        n_duplicates = cohort.count_repeats()
        log.info(
            "Dropped %d repeated rows and the empty columns %s",
            n_duplicates,
            cohort.dropped,
        )
        outputs.write_csv(
            "repeated_rows",
            create_local_df(outputs.spark, [(n_duplicates,)], "n_dropped bigint"),
        )

    steps = [
        lambda: outputs.write_csv("outlier_box_stats", cohort.box_report()),
        lambda: outputs.write_csv("encoded", encoded),
        lambda: outputs.write_csv("null_counts", profiling.count_nulls(cohort.input)),
        report_duplicates,
    ]
    run_concurrently(outputs.spark, steps)
    return cohort


def missing_value_cleanup(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Drop all-null columns, incomplete rows and duplicates from the master table, and fill the remaining nulls.

    The all-null columns are omitted from the saved table but retained in the returned DataFrame.
    """
    cohort = enrolment_cohort(spark, source)
    Outputs(spark, output).write_table("filled", cohort.without_dropped(cohort.filled))
    return cohort.filled


def basic_clean(spark: SparkSession, source: str) -> DataFrame:
    """Return the cleaned, unencoded cohort with nulls filled, outliers capped, and year and semester added."""
    return enrolment_cohort(spark, source).readable


def outlier_caps(spark: SparkSession, source: str) -> DataFrame:
    """Compute the exact 98th percentile of each skewed column, and count the values above it."""
    return enrolment_cohort(spark, source, SKEWED_COLUMNS).cap_report()


def approx_outlier_caps(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the 98th percentile of each skewed column from a sketch, and count the values above it."""
    return enrolment_cohort(spark, source, SKEWED_COLUMNS).estimated_cap_report()


def outlier_box_stats(spark: SparkSession, source: str) -> DataFrame:
    """Compare the box plot statistics of each skewed column before and after capping."""
    return enrolment_cohort(spark, source, SKEWED_COLUMNS).box_report()


def melt_numeric(spark: SparkSession, source: str) -> DataFrame:
    """Unpivot the null-filled, uncapped skewed columns into one row per enrolment and column."""
    cohort = enrolment_cohort(spark, source, SKEWED_COLUMNS)
    return melt_numbers(cohort.filled, cohort.skewed, keep=ENROLMENT_KEY)


@freeing_intermediates()
def drop_duplicate_columns(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Report cleaned columns that exactly duplicate an earlier column, and save the table without them."""
    cohort = enrolment_cohort(spark, source)
    cleaned = cohort.without_dropped(cohort.readable)
    canonical_columns = profiling.find_duplicate_columns(cleaned)
    Outputs(spark, output).write_table(
        "distinct_columns", select_columns(cleaned, canonical_columns.values())
    )
    report_rows = [
        (name, canonical_columns[name], name == canonical_columns[name])
        for name in cohort.kept(cleaned.columns)
    ]
    return create_local_df(
        spark, report_rows, "column_name string, same_as string, kept boolean"
    )


def label_codebook(spark: SparkSession, source: str) -> DataFrame:
    """List the integer code of every category, for interpreting encoded tables and models."""
    return enrolment_cohort(spark, source, ORDINAL_ENCODED_COLUMNS).codebook.table


def feature_matrix(spark: SparkSession, source: str) -> DataFrame:
    """Build the outcome models' input: 14 numeric features and the failure-or-withdrawal label."""
    return enrolment_cohort(spark, source, OUTCOME_SOURCE_COLUMNS).outcome_input()
