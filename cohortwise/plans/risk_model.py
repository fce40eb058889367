"""Save and load the outcome forest's leaves, with the category codes and caps that its split thresholds depend on."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortwise.models.forest import Forest
from cohortwise.models.leaves import StoredForest, forest_digest
from cohortwise.operators.encoding import OrdinalEncoder
from cohortwise.plans.cohort import CATEGORICAL_COLUMNS, Cohort, Encoding
from cohortwise.runtime import create_local_df
from cohortwise.schemas import OUTCOME_FEATURES
from cohortwise.sources.catalog import Catalog, InputError
from cohortwise.sources.outputs import Outputs


class RiskModel(NamedTuple):
    """A stored forest and its feature encoding. ``encoding`` is None if only the leaf table was saved."""

    forest: StoredForest
    encoding: Encoding | None

    def encoding_for(self, cohort: Cohort) -> Encoding:
        """Return the model's encoding. If none was saved, assume the model uses the given cohort's encoding."""
        return self.encoding or cohort.encoding


def save_model(outputs: Outputs, forest: Forest, encoding: Encoding) -> DataFrame:
    """Write ``forest_encoding`` and ``forest_leaves``, and return the leaves.

    The encoding is written first and includes the forest's digest, so a failure between the writes is detected on load.
    """
    leaves = forest.leaf_table(outputs.spark)
    caps = create_local_df(
        outputs.spark, encoding.caps.items(), "variable string, cap double"
    )
    encoding_df = encoding.codebook.table.unionByName(caps, allowMissingColumns=True)
    encoding_df = encoding_df.filter(F.col("variable").isin(*forest.features))
    outputs.write_table(
        "forest_encoding.parquet",
        encoding_df.withColumn("forest", F.lit(forest_digest(leaves))),
    )
    return outputs.write_table("forest_leaves.parquet", leaves)


def load_model(spark: SparkSession, folder: str) -> RiskModel:
    """Load the ``forest_leaves`` table from a folder, along with ``forest_encoding`` if present."""
    catalog = Catalog(spark, folder)
    forest = StoredForest(catalog.table("forest_leaves"), OUTCOME_FEATURES)
    if (path := catalog.find("forest_encoding", "parquet")) is None:
        return RiskModel(forest, None)
    encoding_df = spark.read.parquet(path)
    if not encoding_df.filter(F.col("forest") != forest.digest).isEmpty():
        raise InputError(
            f"The codes and caps in {folder} belong to another forest; save the model again"
        )
    caps = dict(encoding_df.select("variable", "cap").dropna().collect())
    return RiskModel(
        forest, Encoding(OrdinalEncoder(encoding_df, CATEGORICAL_COLUMNS), caps)
    )
