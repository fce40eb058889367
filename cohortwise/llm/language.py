"""Language identification with word-based backoff (Jauhiainen et al., "HeLI, a word-based backoff method", 2016).

An in-vocabulary word is scored by its log frequency in each language. An out-of-vocabulary (OOV) word backs off to
the mean log frequency of its longest known character n-grams. The language with the highest total is predicted.

A model that fits in memory is broadcast. A larger one remains a DataFrame and is joined with the tokenized texts.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortwise.llm.arrays import (
    lengths_to_offsets,
    reduce_rows,
    lengths_to_row_indices,
)
from cohortwise.llm.frames import (
    MAX_SHARED_BYTES,
    left_join_results,
    column,
    text_digest,
    split_batches,
    sanitize_text,
    with_computed_columns,
)
from cohortwise.llm.steps import CheckpointManager
from cohortwise.llm.words import (
    NOT_LETTER,
    TokenizedTexts,
    hash_character_ngrams,
    hash_strings,
)

UNDETERMINED = "und"
# Sentinel n-gram size for whole-word counts.
WHOLE_WORD = 0
# Size limit for a broadcast model's tables, leaving headroom for its serialized code.
MAX_TABLE_BYTES = MAX_SHARED_BYTES - (1 << 20)

NGRAM_SCHEMA = "size int, key bigint, n bigint"
GAINS_AGG_SQL = "collect_list(struct(lang, gain)) AS gains"


@dataclass
class LogFrequencyTable:
    """Lookup table of log frequencies for hashed words or n-grams, with one column per language."""

    keys: np.ndarray
    logs: np.ndarray

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.keys)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Return the row index of each hash, or -1 if it is missing."""
        return self._index.get_indexer(hashes.view(np.int64))


@dataclass
class LanguageModel:
    languages: list[str]
    words: LogFrequencyTable
    grams: dict[int, LogFrequencyTable]

    def identify(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Add ``lang_pred``, predicted from all words in the text, and a confidence ``score`` from 0 to 1.

        Null texts and texts without letters get ``und`` with score 0, as do all texts if the model has no
        languages. Ties are broken alphabetically. All rows are preserved, including duplicates, and existing
        columns are kept unless an output column overwrites them. Empty input produces empty output.
        """
        return with_computed_columns(
            docs, sanitize_text(text), self.predict, "lang_pred string, score double"
        )

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if not self.languages:
            return np.full(len(texts), UNDETERMINED, object), np.zeros(len(texts))
        words = _tokenize(texts)
        lang_scores = self._word_scores(words.vocabulary).T
        totals = np.stack(
            [
                reduce_rows(np.add, row[words.codes], words.offsets, float)
                for row in lang_scores
            ],
            1,
        )
        # Words are not independent, so confidence scales only with the square root of the word count.
        odds = np.exp(
            (totals - totals.max(1, keepdims=True))
            / np.sqrt(np.maximum(words.lengths, 1))[:, None]
        )
        predictions = np.array(self.languages, object)[totals.argmax(1)]
        has_words = words.lengths > 0
        return np.where(has_words, predictions, UNDETERMINED), np.where(
            has_words, 1 / odds.sum(1), 0.0
        )

    def _word_scores(self, vocabulary: pa.Array) -> np.ndarray:
        """Score each distinct word. A word with no known characters scores 0 in all languages."""
        scores = np.zeros((len(vocabulary), len(self.languages)), np.float32)
        rows = self.words.find(hash_strings(vocabulary))
        scores[rows >= 0] = self.words.logs[rows[rows >= 0]]
        oov_indices = np.flatnonzero(rows < 0)
        for size, table in sorted(self.grams.items(), reverse=True):
            hashes, counts = hash_character_ngrams(vocabulary.take(oov_indices), size)
            rows = table.find(hashes)
            n_known = reduce_rows(
                np.add, rows >= 0, lengths_to_offsets(counts), np.int64
            )
            sums = reduce_rows(
                np.add, table.logs[rows[rows >= 0]], lengths_to_offsets(n_known)
            )
            scores[oov_indices] = sums / np.maximum(n_known, 1)[:, None]
            oov_indices = oov_indices[n_known == 0]
        return scores


@dataclass
class StoredLanguageModel:
    """A language model of any size, backed by the DataFrame ``entries (size, key, gains)``.

    ``gains`` lists the languages that contain the word or n-gram, each with its score gain over the OOV baseline.
    """

    languages: list[str]
    entries: DataFrame
    longest_gram: int

    def identify(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Equivalent to ``LanguageModel.identify`` up to rounding. Texts are deduplicated before scoring."""
        digest = text_digest(sanitize_text(text))
        distinct_texts = docs.select(
            digest.alias("owner"), sanitize_text(text).alias("text")
        ).dropDuplicates(["owner"])
        with CheckpointManager(docs.sparkSession) as checkpoints:
            word_counts = checkpoints.write(
                distinct_texts.mapInArrow(
                    _count_words, "owner binary, word string, n bigint"
                )
            )
            # Both join sides are checkpointed so that Spark can split skewed keys (frequent words) across tasks.
            scored = word_counts.join(
                self._word_gains(checkpoints, word_counts.select("word").distinct()),
                "word",
            )
            totals = scored.select("owner", "n", F.inline("gains")).groupBy(
                "owner", "lang"
            )
            totals = totals.agg(F.expr("-round(sum(n * gain), 6) AS cost")).groupBy(
                "owner"
            )
            ranked = totals.agg(
                F.expr("sort_array(collect_list(struct(cost, lang))) AS ranking")
            )
            lengths = word_counts.groupBy("owner").agg(F.sum("n").alias("n_words"))
            predictions = checkpoints.keep(
                self._decide(lengths.join(ranked, "owner", "left"))
            )
        output_columns = {
            "lang_pred": F.coalesce("lang_pred", F.lit(UNDETERMINED)),
            "score": F.coalesce("score", F.lit(0.0)),
        }
        return left_join_results(docs, digest, predictions, "owner").withColumns(
            output_columns
        )

    def _word_gains(
        self, checkpoints: CheckpointManager, words: DataFrame
    ) -> DataFrame:
        """Look up the ``gains`` of each word. Only unmatched words back off to the join for the next n-gram size."""
        unmatched_df = checkpoints.write(
            words.selectExpr("word", "xxhash64(word) AS owner", "1L AS n")
        )
        matched_dfs = []
        for size in [WHOLE_WORD, *range(self.longest_gram, 0, -1)]:
            ngrams = unmatched_df.mapInArrow(
                partial(_count_ngrams, [size]), f"owner bigint, {NGRAM_SCHEMA}"
            )
            matches = ngrams.join(self.entries.where(F.col("size") == size), "key")
            matches = matches.withColumn(
                "share", F.col("n") / F.sum("n").over(Window.partitionBy("owner"))
            )
            mean_gains = matches.select("owner", "share", F.inline("gains")).groupBy(
                "owner", "lang"
            )
            mean_gains = (
                mean_gains.agg(F.expr("sum(share * gain) AS gain"))
                .groupBy("owner")
                .agg(F.expr(GAINS_AGG_SQL))
            )
            joined_df = checkpoints.write(
                unmatched_df.join(mean_gains, "owner", "left")
            )
            matched_dfs.append(
                joined_df.where("gains IS NOT NULL").select("word", "gains")
            )
            unmatched_df = joined_df.where("gains IS NULL").drop("gains")
            if unmatched_df.isEmpty():
                break
        return checkpoints.write(reduce(DataFrame.union, matched_dfs))

    def _decide(self, texts: DataFrame) -> DataFrame:
        """Select each text's top language and compute its confidence. Languages missing from ``ranking`` have cost 0."""
        default_ranking = F.array(
            F.struct(F.lit(0.0).alias("cost"), F.lit(self.languages[0]).alias("lang"))
        )
        ranking = F.coalesce("ranking", default_ranking)

        def relative_odds(cost: Column) -> Column:
            return F.exp((ranking[0]["cost"] - cost) / F.sqrt("n_words"))

        unranked_odds = (len(self.languages) - F.size(ranking)) * relative_odds(
            F.lit(0.0)
        )
        total_odds = F.aggregate(
            ranking,
            unranked_odds,
            lambda acc, entry: acc + relative_odds(entry["cost"]),
        )
        return texts.select(
            "owner",
            ranking[0]["lang"].alias("lang_pred"),
            (1 / total_odds).alias("score"),
        )


def fit_language_model(
    docs: DataFrame,
    text: str = "text",
    lang: str = "lang",
    longest_gram: int = 5,
    min_frequency: float = 1e-6,
    max_broadcast_bytes: int = MAX_TABLE_BYTES,
) -> LanguageModel | StoredLanguageModel:
    """Fit a model from the word and character n-gram counts of all rows with a non-null language.

    A language's vocabulary includes a word or n-gram if its relative frequency is at least ``min_frequency``. This
    caps each language at ``1 / min_frequency`` entries per n-gram size, regardless of corpus size. Rarer words
    are scored by their n-grams. A model that could exceed ``max_broadcast_bytes`` is kept as a DataFrame.
    """
    if not 0 < min_frequency <= 1:
        raise ValueError("min_frequency must lie in (0, 1]")
    oov_log_freq = math.log(min_frequency / 10)
    labelled = docs.select(
        column(lang).cast("string").alias("owner"), sanitize_text(text).alias("text")
    ).dropna()
    word_counts = labelled.mapInArrow(
        _count_words, "owner string, word string, n bigint"
    )
    word_counts = word_counts.groupBy("owner", "word").agg(F.sum("n").alias("n"))
    ngram_counts = word_counts.mapInArrow(
        partial(_count_ngrams, range(longest_gram + 1)), f"owner string, {NGRAM_SCHEMA}"
    )
    with CheckpointManager(docs.sparkSession) as checkpoints:
        ngram_counts = checkpoints.write(
            ngram_counts.groupBy(F.col("owner").alias("lang"), "size", "key").agg(
                F.sum("n").alias("n")
            )
        )
        totals = checkpoints.write(
            ngram_counts.groupBy("lang", "size").agg(F.sum("n").alias("total"))
        )
        vocabulary = ngram_counts.join(totals, ["lang", "size"]).where(
            F.col("n") >= min_frequency * F.col("total")
        )
        vocabulary = vocabulary.selectExpr(
            "lang", "size", "key", "float(ln(n / total)) AS log"
        )
        n_entries = dict(vocabulary.groupBy("lang").count().collect())
        if sum(n_entries.values()) * (8 + 4 * len(n_entries)) <= max_broadcast_bytes:
            return _build_in_memory_model(
                vocabulary.toArrow(), longest_gram, oov_log_freq
            )
        entries = (
            vocabulary.withColumn("gain", F.col("log") - oov_log_freq)
            .groupBy("size", "key")
            .agg(F.expr(GAINS_AGG_SQL))
        )
        return StoredLanguageModel(
            sorted(n_entries), checkpoints.keep(entries), longest_gram
        )


def _build_in_memory_model(
    entries: pa.Table, longest_gram: int, oov_log_freq: float
) -> LanguageModel:
    languages, lang_indices = np.unique(entries["lang"].to_numpy(), return_inverse=True)
    sizes, keys, log_freqs = (
        entries[name].to_numpy() for name in ("size", "key", "log")
    )

    def build_frequency_table(size: int) -> LogFrequencyTable:
        unique_keys, rows = np.unique(keys[sizes == size], return_inverse=True)
        table = np.full((len(unique_keys), len(languages)), oov_log_freq, np.float32)
        table[rows, lang_indices[sizes == size]] = log_freqs[sizes == size]
        return LogFrequencyTable(unique_keys, table)

    ngram_tables = {
        size: build_frequency_table(size) for size in range(1, longest_gram + 1)
    }
    return LanguageModel(
        languages.tolist(), build_frequency_table(WHOLE_WORD), ngram_tables
    )


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    """Tokenize into runs of letters. Uses NFD because NFKD turns symbols such as the trademark sign into letters."""
    return TokenizedTexts.folded(texts, NOT_LETTER, "NFD")


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count words per ``owner``, the grouping key that identifies a language or a single text."""
    for batch in split_batches(batches):
        words = _tokenize(batch["text"])
        owners = batch["owner"].dictionary_encode()
        n_owners = len(owners.dictionary)
        pair_codes = words.codes.astype(np.int64) * n_owners + np.repeat(
            owners.indices.to_numpy(), words.lengths
        )
        pair_codes, counts = np.unique(pair_codes, return_counts=True)
        owner = owners.dictionary.take(pair_codes % n_owners)
        word = words.vocabulary.take(pair_codes // n_owners)
        yield pa.record_batch({"owner": owner, "word": word, "n": counts})


def _count_ngrams(
    sizes: Sequence[int], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Convert word counts to n-gram counts per ``owner``, which identifies a language or a single word."""
    for batch in split_batches(batches, "word"):
        for size in sizes:
            if size == WHOLE_WORD:
                hashes = hash_strings(batch["word"])
                counts = np.ones(len(batch), int)
            else:
                hashes, counts = hash_character_ngrams(batch["word"], size)
            ngrams = (
                batch.select(["owner", "n"])
                .take(lengths_to_row_indices(counts))
                .append_column("key", pa.array(hashes.view("i8")))
            )
            sums = (
                pa.table(ngrams)
                .group_by(["owner", "key"], use_threads=False)
                .aggregate([("n", "sum")])
            )
            columns = [
                sums["owner"],
                np.full(len(sums), size, np.int32),
                sums["key"],
                sums["n_sum"],
            ]
            yield from pa.table(columns, ["owner", "size", "key", "n"]).to_batches()
