"""Jobs that run PCA and k-means clustering on the per-activity engagement features."""

from pyspark.sql import DataFrame, SparkSession

from cohortwise.models.segments import k_means, principal_components
from cohortwise.plans.cohort import enrolment_cohort
from cohortwise.runtime import freeing_intermediates
from cohortwise.schemas import ACTIVITY_COLUMNS, ENROLMENT_KEY
from cohortwise.sources.outputs import Outputs


@freeing_intermediates()
def engagement_pca(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Compute five principal components of the per-activity columns, and save each enrolment's component scores."""
    cohort = enrolment_cohort(spark, source, ACTIVITY_COLUMNS)
    components = principal_components(
        cohort.capped, cohort.kept(ACTIVITY_COLUMNS), ENROLMENT_KEY
    )
    Outputs(spark, output).write_table("component_scores", components.scores)
    return components.loadings


def engagement_clusters(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Group enrolments into four k-means clusters by activity usage, and save the cluster centres and sizes."""
    cohort = enrolment_cohort(spark, source, [*ACTIVITY_COLUMNS, "total_n_days"])
    clusters = k_means(
        cohort.capped,
        cohort.kept(ACTIVITY_COLUMNS),
        ENROLMENT_KEY,
        order_by="total_n_days",
    )
    Outputs(spark, output).write_csv("cluster_centres", clusters.centres)
    return clusters.members
