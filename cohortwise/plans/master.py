"""Jobs that load the raw tables, run data quality checks and build the master tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cohortwise.operators import joins, profiling
from cohortwise.operators.copies import deduplicate_with_counts, expand_duplicates
from cohortwise.plans.cohort import MASTER_TABLES, SUBMISSION_TABLES, build_master
from cohortwise.runtime import materialise, run_concurrently
from cohortwise.schemas import RAW_TABLES, TABLE_SCHEMAS
from cohortwise.sources.catalog import Catalog
from cohortwise.sources.csv_folder import load_csv_folder
from cohortwise.sources.outputs import Outputs


def etl_job(spark: SparkSession, source: str, output: str | None = None) -> DataFrame:
    """Profile the raw tables, then build and save the enrolment master table with engagement features."""
    return expand_duplicates(run_etl(Catalog(spark, source), Outputs(spark, output)))


def run_etl(catalog: Catalog, outputs: Outputs) -> DataFrame:
    """Check all tables, write ``raw_profile`` and ``master``, and return the master table with duplicate counts."""
    raw_tables = _load_raw_tables(catalog)

    def save_master() -> DataFrame:
        master = materialise(
            build_master(
                *[
                    raw_tables[name].selectExpr(*TABLE_SCHEMAS[name])
                    for name in MASTER_TABLES
                ]
            )
        )
        outputs.write_csv("master", expand_duplicates(master))
        return master

    def save_profile() -> None:
        outputs.write_csv("raw_profile", profiling.profile_tables(raw_tables))

    master, _ = run_concurrently(catalog.spark, [save_master, save_profile])
    return master


def score_etl_job(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Build and save the submission master table with assessment type, student and engagement columns."""
    submissions, assessments, *tables = Catalog(spark, source).tables(
        *SUBMISSION_TABLES, *MASTER_TABLES
    )
    master = expand_duplicates(
        joins.build_submission_master(submissions, assessments, build_master(*tables))
    )
    Outputs(spark, output).write_csv("score_master", master)
    return master


def enrolment_join(spark: SparkSession, source: str) -> DataFrame:
    """Return the registered enrolments with their demographics, outcome and registration days."""
    students, registrations = Catalog(spark, source).tables(
        "student_info", "student_registration"
    )
    return expand_duplicates(joins.join_registrations(students, registrations))


def raw_table_profile(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Save each raw table's size, number of incomplete rows and column names."""
    profile = materialise(
        profiling.profile_tables(_load_raw_tables(Catalog(spark, source)))
    )
    Outputs(spark, output).write_csv("raw_profile", profile)
    return profile


def csv_folder_profile(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Load every CSV in a folder with schema inference, regardless of file name, and save a profile of each column."""
    profile = materialise(profiling.profile_columns(load_csv_folder(spark, source)))
    Outputs(spark, output).write_csv("column_profile", profile)
    return profile


def csv_table_sink(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    table: str = "student_info",
) -> DataFrame:
    """Export a raw table as CSV files with headers, and return the data read back from those files."""
    return Outputs(spark, output).write_csv(
        f"{table}.csv", Catalog(spark, source).table(table)
    )


def duplicate_count(spark: SparkSession, source: str) -> DataFrame:
    """Count exact duplicate rows in each raw table and in the master table."""
    raw_tables = dict(zip(RAW_TABLES, Catalog(spark, source).tables(*RAW_TABLES)))
    deduplicated_tables = {
        name: deduplicate_with_counts(table) for name, table in raw_tables.items()
    }
    # Skip the engagement columns: they are determined by the enrolment key, so they do not affect duplicate counts.
    master = build_master(*[raw_tables[name] for name in MASTER_TABLES], columns=[])
    return profiling.count_duplicates({**deduplicated_tables, "master": master})


def null_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count the nulls in each column of the master table, and flag all-null columns."""
    master = build_master(*Catalog(spark, source).tables(*MASTER_TABLES))
    return profiling.count_nulls(master)


def drop_duplicate_rows(spark: SparkSession, source: str) -> DataFrame:
    """Deduplicate the click log and add an occurrence count to each row."""
    return deduplicate_with_counts(Catalog(spark, source).table("student_vle"))


def join_loss_audit(spark: SparkSession, source: str) -> DataFrame:
    """Count the enrolments and click records excluded from the cleaned cohort, by presentation and reason."""
    return joins.audit_dropped_rows(*Catalog(spark, source).tables(*MASTER_TABLES))


def _load_raw_tables(catalog: Catalog) -> dict[str, DataFrame]:
    load_tasks = [partial(catalog.as_stored, name) for name in RAW_TABLES]
    return dict(zip(RAW_TABLES, run_concurrently(catalog.spark, load_tasks)))
