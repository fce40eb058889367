"""End-to-end pipeline, from raw tables to model explanations."""

import logging
import time
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from cohortwise.models.tuning import OUTCOME_GRID, Grid
from cohortwise.plans.cleaning import run_cleaning
from cohortwise.plans.master import run_etl
from cohortwise.plans.outcomes import run_modelling
from cohortwise.plans.statistics import run_statistics
from cohortwise.runtime import freeing_intermediates
from cohortwise.sources.catalog import Catalog
from cohortwise.sources.outputs import Outputs

log = logging.getLogger(__name__)

MAIN_OUTPUTS = [
    "raw_profile",
    "master",
    "encoded",
    "statistics",
    "utilisation",
    "model_report",
    "waterfall",
    "top_features",
]


@freeing_intermediates()
def full_run(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    grid: Grid = OUTCOME_GRID,
    max_fit_rows: int | None = None,
) -> DataFrame:
    """Run the loading, cleaning, statistics and modelling stages, and return row counts for the main outputs.

    Every stage is idempotent and overwrites its own outputs, so an interrupted run can safely be restarted.
    ``max_fit_rows`` limits the training sample size of each forest; by default all training rows are used.
    """
    outputs = Outputs(spark, output)
    with _timed_stage("loading"):
        master = run_etl(Catalog(spark, source), outputs)
    with _timed_stage("cleaning"):
        cohort = run_cleaning(master, outputs)
    with _timed_stage("statistics"):
        run_statistics(cohort, outputs)
    with _timed_stage("modelling"):
        run_modelling(cohort, outputs, grid, max_fit_rows=max_fit_rows)
    return outputs.row_counts(MAIN_OUTPUTS)


@contextmanager
def _timed_stage(name: str) -> Iterator[None]:
    log.info("Started %s", name)
    start = time.monotonic()
    yield
    log.info("Finished %s in %.1f s", name, time.monotonic() - start)
