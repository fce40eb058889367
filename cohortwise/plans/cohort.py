"""The master tables and cleaned cohorts that most jobs use as input.

Raw rows with the same enrolment or submission key are expected to be exact duplicates, so grouping
and counting them leaves one row per key.
"""

from collections.abc import Iterable, Mapping, Sequence
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortwise import runtime
from cohortwise.functions import derived
from cohortwise.functions.vectors import input_columns
from cohortwise.operators import joins
from cohortwise.operators.cleaning import CleaningPipeline, apply_caps, fill_nulls
from cohortwise.operators.encoding import OrdinalEncoder
from cohortwise.operators.engagement import active_enrolments, build_wide_features
from cohortwise.operators.reshape import match_columns, select_columns
from cohortwise.runtime import run_concurrently, choose_task_count
from cohortwise.schemas import (
    ACTIVITY_COLUMNS,
    ACTIVITY_PREFIXES,
    ACTIVITY_TYPES,
    ORDINAL_ENCODED_COLUMNS,
    DEMOGRAPHICS,
    ENROLMENT_KEY,
    LABEL,
    MAIN_NUMERIC,
    OUTCOME,
    OUTCOME_FEATURES,
    STUDY_COLUMNS,
    TOTAL_COLUMNS,
    activity_columns,
)
from cohortwise.sources.catalog import Catalog

MASTER_TABLES = ["student_info", "student_registration", "student_vle", "vle"]
SUBMISSION_TABLES = ["student_assessment", "assessments"]

# Rows with a null in any of these columns are dropped rather than filled.
REQUIRED_COLUMNS = ["imd_band", "score"]

DERIVED_FROM = {
    "year": "code_presentation",
    "semester": "code_presentation",
    "overall_total_clicks": "avg_total_sum_clicks",
}

CATEGORICAL_COLUMNS = [*ORDINAL_ENCODED_COLUMNS, "assessment_type"]

# The master columns that the outcome features and label are derived from.
OUTCOME_SOURCE_COLUMNS = [*DEMOGRAPHICS, *MAIN_NUMERIC, OUTCOME]

# The code for categories that were not seen when the encoder was fitted.
UNSEEN_CODE = -1


class Encoding(NamedTuple):
    """Fitted category codes and outlier caps that transform cleaned rows into model input.

    A model is only valid with the encoding it was trained with.
    """

    codebook: OrdinalEncoder
    caps: Mapping[str, float]

    def model_input(
        self, filled: DataFrame, features: Sequence[str], keep: Sequence[str]
    ) -> DataFrame:
        """Return the ``keep`` columns unchanged, followed by each feature as a double column ``x_<feature>``.

        Rows are transformed independently. Unseen categories get ``UNSEEN_CODE``. Columns with no fitted
        codes or no values become 0.
        """
        input_names = dict(zip(features, input_columns(features)))
        dtypes = dict(filled.dtypes)
        df = _with_year_and_semester(
            apply_caps(
                filled, {name: cap for name, cap in self.caps.items() if name in dtypes}
            )
        )
        overrides = {
            "year": derived.year_number(F.col("year")),
            "overall_total_clicks": derived.overall_total_clicks(),
        }
        overrides |= {
            feature: F.lit(0)
            for feature in CATEGORICAL_COLUMNS
            if not self.codebook.sizes.get(feature)
        }
        encoded_names = {
            feature: name
            for feature, name in input_names.items()
            if feature in CATEGORICAL_COLUMNS and feature not in overrides
        }

        df = fill_nulls(df.withColumn("_kept", F.struct(*keep)), encoded_names)
        encoded = self.codebook.encode(df, encoded_names).withColumns(overrides)
        feature_exprs = [
            f"double(coalesce({encoded_names.get(feature, feature)}, {UNSEEN_CODE if feature in encoded_names else 0})) AS {name}"
            for feature, name in input_names.items()
        ]
        return encoded.selectExpr("_kept.*", *feature_exprs)

    def outcome_input(
        self,
        filled: DataFrame,
        features: Sequence[str] = OUTCOME_FEATURES,
        keep: Sequence[str] = ENROLMENT_KEY,
    ) -> DataFrame:
        """Return ``model_input`` with the label ``dv``, which is 1 for failure or withdrawal."""
        matrix = self.model_input(filled, features, [*keep, OUTCOME])
        return matrix.withColumn(LABEL, derived.adverse_outcome(F.col(OUTCOME))).drop(
            OUTCOME
        )


class Cohort(CleaningPipeline):
    """A cleaned master table of enrolments or submissions, with views for statistics and modelling."""

    def __init__(self, master: DataFrame, unique: bool = False):
        skewed_columns = match_columns(master, STUDY_COLUMNS, ACTIVITY_PREFIXES)
        has_submissions = "id_assessment" in master.columns
        super().__init__(
            master,
            match_columns(master, REQUIRED_COLUMNS),
            skewed_columns,
            unique=unique,
            shared_values=has_submissions,
        )

    @cached_property
    def readable(self) -> DataFrame:
        """The null-filled, capped table with ``year`` and ``semester``. Categories are still strings."""
        return _with_year_and_semester(self.capped)

    @cached_property
    def extended(self) -> DataFrame:
        """``readable`` with ``overall_total_clicks`` added."""
        return self.readable.withColumn(
            "overall_total_clicks", derived.overall_total_clicks()
        )

    @cached_property
    def codebook(self) -> OrdinalEncoder:
        """The ordinal encoder fitted on the categories that remain after cleaning."""
        df = _with_year_and_semester(self.filled)
        return OrdinalEncoder.of(df, match_columns(df, CATEGORICAL_COLUMNS))

    @cached_property
    def encoding(self) -> Encoding:
        """The category codes and outlier caps fitted on this cohort, computed concurrently."""
        return Encoding(
            *run_concurrently(
                self.filled.sparkSession, [lambda: self.codebook, lambda: self.caps]
            )
        )

    @cached_property
    def encoded(self) -> DataFrame:
        """``extended`` with categories encoded as integers."""
        return self.encoding.codebook.encode(self.extended)

    def kept(self, columns: Iterable[str]) -> list[str]:
        """Return the columns that were not dropped. A derived column is kept only if its source column is."""
        return [
            column
            for column in columns
            if DERIVED_FROM.get(column, column) not in self.dropped
        ]

    def model_input(self, features: Sequence[str], keep: Sequence[str]) -> DataFrame:
        """Build the model input using this cohort's encoding."""
        return self.encoding.model_input(self.filled, features, keep)

    def outcome_input(
        self,
        features: Sequence[str] = OUTCOME_FEATURES,
        keep: Sequence[str] = ENROLMENT_KEY,
    ) -> DataFrame:
        """Build the labelled model input using this cohort's encoding."""
        return self.encoding.outcome_input(self.filled, features, keep)

    def spread(self, df: DataFrame) -> DataFrame:
        """Repartition by enrolment key for compute-heavy work, scaling the partition count with the cohort size."""
        return df.repartition(
            choose_task_count(df.sparkSession, self.n_input_rows, min_rows=2_000),
            *ENROLMENT_KEY,
        )


def _with_year_and_semester(df: DataFrame) -> DataFrame:
    code = F.col("code_presentation")
    return df.withColumns(
        {
            "year": derived.presentation_year(code),
            "semester": derived.presentation_semester(code),
        }
    )


def build_master(
    students: DataFrame,
    registrations: DataFrame,
    clicks: DataFrame,
    sites: DataFrame,
    columns: Sequence[str] | None = None,
    sort_merge: bool = False,
) -> DataFrame:
    """Build the master table of registered enrolments with demographics, outcome, engagement and duplicate counts.

    If ``columns`` is given, only the engagement features needed for those columns are computed.
    ``sort_merge`` hints sort-merge joins so that no enrolment-level table is broadcast.
    """
    needed_columns = set(
        [*ACTIVITY_COLUMNS, *TOTAL_COLUMNS] if columns is None else columns
    )
    activities = [
        name
        for name in ACTIVITY_TYPES
        if needed_columns.intersection(activity_columns([name]))
    ]
    if activities or needed_columns.intersection(TOTAL_COLUMNS):
        engagement = build_wide_features(clicks, sites, activities)
    else:
        engagement = active_enrolments(clicks, sites)
    if sort_merge:
        registrations = registrations.hint("merge")
        engagement = engagement.hint("merge")
    return joins.build_enrolment_master(students, registrations, engagement)


def enrolment_cohort(
    spark: SparkSession, source: str, columns: Sequence[str] | None = None
) -> Cohort:
    """Build the cleaned enrolment cohort. Pass the needed master ``columns`` to skip building and cleaning the rest."""
    master = _build_master_for_columns(
        columns, *Catalog(spark, source).tables(*MASTER_TABLES)
    )
    return Cohort(_prune_columns(master, columns), unique=True)


def submission_cohort(
    spark: SparkSession, source: str, columns: Sequence[str] | None = None
) -> Cohort:
    """Build the cleaned cohort of submissions with a finite score.

    Outlier caps and category codes are fitted on these rows, with each submission weighted equally.
    """
    submissions, assessments, *master_tables = Catalog(spark, source).tables(
        *SUBMISSION_TABLES, *MASTER_TABLES
    )
    submissions = submissions.withColumn(
        "score", derived.finite_or_null(F.col("score"))
    )
    master = joins.build_submission_master(
        _prune_columns(submissions, columns),
        assessments,
        _build_master_for_columns(columns, *master_tables),
    )
    return Cohort(_prune_columns(master, columns), unique=True)


def _build_master_for_columns(
    columns: Sequence[str] | None,
    students: DataFrame,
    registrations: DataFrame,
    clicks: DataFrame,
    sites: DataFrame,
) -> DataFrame:
    # Millions of enrolments can compress to below Spark's broadcast threshold, so choose the join by row count.
    is_large = registrations.count() > runtime.ROWS_PER_TASK
    students = _prune_columns(students, columns)
    registrations = _prune_columns(registrations, columns)
    return build_master(
        students, registrations, clicks, sites, columns, sort_merge=is_large
    )


def _prune_columns(df: DataFrame, columns: Sequence[str] | None) -> DataFrame:
    return (
        df
        if columns is None
        else select_columns(
            df, [*ENROLMENT_KEY, "id_assessment", *REQUIRED_COLUMNS, *columns]
        )
    )
