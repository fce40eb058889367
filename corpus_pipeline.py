"""Convert raw documents to training tokens: ``python corpus_pipeline.py INPUT OUTPUT``.

The input directory contains the Parquet tables ``documents``, ``labels`` and ``benchmark``. Each stage consumes the
full output of the previous one, and all but the last preserve the schema. Documents with null or empty text
pass every filter and produce no tokens. Long texts are never truncated. The second stage also deduplicates
identical rows that contain words, and near duplicates that share an id. Extra columns pass through, except that
the last stage overwrites any that collide with its output columns. Empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortwise.llm import bpe, jobs
from cohortwise.llm.decontamination import flag_contamination
from cohortwise.llm.jaccard import drop_near_duplicates
from cohortwise.llm.pii import pseudonymise
from cohortwise.llm.steps import CheckpointManager
from cohortwise.runtime import freeing_intermediates
from cohortwise.session import build_session


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on the labelled documents in ``sf_dir``."""
    scored = jobs.train_toxicity_classifier(spark, sf_dir).score(_pack_rows(docs))
    return scored.filter(F.col("score") < jobs.SCORE_THRESHOLD).select("document.*")


def drop_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id per near-duplicate cluster (Jaccard >= 0.8 on five-word shingles)."""
    jobs.use_small_batches(spark)
    return drop_near_duplicates(docs, threshold=0.8, shingle_size=5)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    flagged = flag_contamination(
        _pack_rows(docs), jobs.read_table(spark, sf_dir, "benchmark")
    )
    return flagged.filter(~F.col("contaminated")).select("document.*")


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with length-preserving pseudonyms, so ``n_chars`` remains valid."""
    pseudonymised = pseudonymise(_pack_rows(docs), jobs.get_pseudonym_key(spark))
    return pseudonymised.select(
        F.col("document").withField("text", F.col("text")).alias("document")
    ).select("document.*")


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and ``decoded`` (the text a model would see) to each document."""
    jobs.use_small_batches(spark)
    return bpe.round_trip(docs, jobs.default_tokenizer())


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_duplicates),
    ("decontamination", drop_contaminated),
    ("personal_data", hide_personal_data),
    ("tokens", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents, checkpointing each result to Parquet for the next stage to read."""
    docs = jobs.read_table(spark, sf_dir, "documents")
    previous_outputs = []
    with CheckpointManager(spark) as checkpoints:
        for _, stage in STAGES:
            with freeing_intermediates():
                docs = checkpoints.write(stage(spark, docs, sf_dir))
            checkpoints.drop(*previous_outputs)
            previous_outputs = [docs]
        return checkpoints.keep(docs)


def _pack_rows(docs: DataFrame) -> DataFrame:
    """Pack each row into a struct alongside ``text``, so operator outputs cannot overwrite its columns."""
    return docs.select(F.struct("*").alias("document"), "text")


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, pseudonymise and tokenise a corpus."
    )
    parser.add_argument("input", help="folder that holds the tables")
    parser.add_argument("output", help="new folder for the tokenised documents")
    args = parser.parse_args()
    run(build_session(), args.input).write.parquet(args.output)


if __name__ == "__main__":
    main()
