"""Jobs that run each operator on a full table with production settings.

``source`` is a directory of Parquet tables: ``documents`` (doc_id, text, lang, ...), ``labels`` (doc_id, quality,
toxic), ``benchmark`` (item_id, text), ``embeddings`` (vec_id, embedding, label) and ``pages`` (page_id, url).
"""

import logging
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortwise.llm import (
    bpe,
    decontamination,
    embeddings,
    jaccard,
    language,
    pii,
    quality,
    repeats,
    toxicity,
    urls,
)
from cohortwise.runtime import create_local_df

log = logging.getLogger(__name__)

# Minimum classifier score for a positive prediction.
SCORE_THRESHOLD = 0.3
# (number of folds, held-out fold) for each model.
LANGUAGE_FOLD = (4, 2)
QUALITY_FOLD = (5, 0)
TOXICITY_FOLD = (4, 2)

TOKENIZER_FILE = "word_bpe_49k.json"
PSEUDONYM_KEY_SETTING = "spark.cohortwise.pseudonyms.secret"
DEMO_PSEUDONYM_KEY = "for trials only"
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

# (host, path, verdict)
URL_RULES = [
    ("net", "/", urls.BLOCK),
    ("example.net", "/en/", urls.ALLOW),
    ("example.com", "/de/", urls.BLOCK),
    ("org", "/fr/", urls.ALLOW),
]


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    use_small_batches(spark)
    return spark.read.parquet(f"{source.rstrip('/')}/{name}.parquet")


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python workers to 8 MB, unless the session already sets a limit."""
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, "8m")


def held_out(n_folds: int, fold: int) -> Column:
    """Return whether a document is in the held-out test fold, or null if its id is null."""
    return F.crc32(F.col("doc_id").cast("string")) % n_folds == fold


def default_tokenizer() -> str:
    """Return the path of the tokenizer file in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def get_pseudonym_key(spark: SparkSession) -> str:
    """Return the session's pseudonymisation key. If unset, log a warning and fall back to the public demo key."""
    if key := spark.conf.get(PSEUDONYM_KEY_SETTING, None):
        return key
    log.warning(
        "%s is not set, so anyone can undo these pseudonyms", PSEUDONYM_KEY_SETTING
    )
    return DEMO_PSEUDONYM_KEY


def train_toxicity_classifier(
    spark: SparkSession, source: str
) -> toxicity.ToxicityClassifier:
    """Train a toxicity classifier on labeled documents, excluding the held-out fold."""
    docs, labels = (read_table(spark, source, name) for name in ("documents", "labels"))
    return toxicity.fit_toxicity(docs, labels.filter(~held_out(*TOXICITY_FOLD)))


def benchmark_contamination(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's contamination flag, matched item count and maximum matching words in a window."""
    docs = read_table(spark, source, "documents").select("doc_id", "text")
    flagged = decontamination.flag_contamination(
        docs, read_table(spark, source, "benchmark")
    )
    summary_exprs = [
        "size(overlaps) AS n_items",
        "coalesce(array_max(overlaps.agreeing), 0) AS agreeing_words",
    ]
    return flagged.selectExpr("doc_id", "contaminated", *summary_exprs)


def near_duplicate_documents(spark: SparkSession, source: str) -> DataFrame:
    """Cluster documents whose four-word shingle sets have a Jaccard similarity of at least 0.85."""
    docs = read_table(spark, source, "documents").select("doc_id", "text")
    return jaccard.link_near_duplicates(docs, threshold=0.85, shingle_size=4).drop(
        "text"
    )


def repeated_passages(spark: SparkSession, source: str) -> DataFrame:
    """Remove repeated passages of at least 100 bytes, returning removal statistics and a hash of the remaining text."""
    deduplicated = repeats.remove_repeats(
        read_table(spark, source, "documents").select("doc_id", "text"), min_length=100
    )
    summary_exprs = [
        "bigint(size(removed_spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    ]
    return deduplicated.selectExpr("doc_id", "n_bytes", "n_removed", *summary_exprs)


def token_round_trip(
    spark: SparkSession, source: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Encode and decode every document, returning digests of both outputs for comparison across runs."""
    docs = read_table(spark, source, "documents").select("doc_id", "text")
    digests = [
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    ]
    return bpe.round_trip(docs, tokenizer_file or default_tokenizer()).select(
        "doc_id", "n_tokens", *digests
    )


def document_languages(spark: SparkSession, source: str) -> DataFrame:
    """Predict the language of every document with a model trained on three of four folds."""
    docs = read_table(spark, source, "documents").select("doc_id", "text", "lang")
    is_held_out = held_out(*LANGUAGE_FOLD)
    predictions = language.fit_language_model(docs.filter(~is_held_out)).identify(docs)
    return predictions.select(
        "doc_id", is_held_out.eqNullSafe(True).alias("held_out"), "lang_pred", "score"
    )


def near_duplicate_embeddings(spark: SparkSession, source: str) -> DataFrame:
    """Cluster same-label vectors with a cosine similarity of at least 0.98 and flag each cluster's representative."""
    linked = embeddings.link_similar_vectors(
        read_table(spark, source, "embeddings"), threshold=0.98, within="label"
    )
    return linked.select("vec_id", "n_links", "component_id", "kept")


def quality_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score the quality of every document with a classifier trained on four of five folds."""
    docs = read_table(spark, source, "documents").select("doc_id", "text")
    is_held_out = held_out(*QUALITY_FOLD)
    classifier = quality.fit_quality(
        docs, read_table(spark, source, "labels").filter(~is_held_out)
    )
    return _with_predictions(classifier.score(docs), is_held_out)


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score the toxicity of every document with a classifier trained on three of four folds."""
    docs = read_table(spark, source, "documents").select("doc_id", "text")
    return _with_predictions(
        train_toxicity_classifier(spark, source).score(docs), held_out(*TOXICITY_FOLD)
    )


def pseudonymised_documents(spark: SparkSession, source: str) -> DataFrame:
    """Replace PII in every document with format-preserving pseudonyms."""
    return pii.pseudonymise(
        read_table(spark, source, "documents").select("doc_id", "text"),
        get_pseudonym_key(spark),
    )


def url_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Allow or block each page based on its URL. Pages that match no rule are allowed."""
    rules = create_local_df(
        spark, URL_RULES, "host string, path string, verdict string"
    )
    return urls.classify_urls(
        read_table(spark, source, "pages").select("page_id", "url"), rules
    ).drop("url")


def _with_predictions(scored: DataFrame, is_held_out: Column) -> DataFrame:
    predicted = (F.col("score") >= SCORE_THRESHOLD).cast("int").alias("predicted")
    return scored.select(
        "doc_id", is_held_out.eqNullSafe(True).alias("held_out"), "score", predicted
    )
