"""Quality filtering based on whether a document resembles trusted text more than the overall corpus.

Unigrams and bigrams of words and punctuation runs are hashed into buckets, and two multinomial models are fitted: one
on trusted documents and one on the full corpus. A document's score is their log-likelihood ratio, normalized by its
n-gram count (Xie et al., "Data Selection for Language Models via Importance Resampling", 2023). Filtering uses a fixed
threshold, so results are deterministic and independent of partitioning. Fitting and evaluation each take one scan.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.arrays import hashes_to_buckets, duplicate_mask, mix64, row_sums
from shelfcast.llm.frames import broadcast_if_small, utf8_bytes
from shelfcast.llm.tasks import Columns, sum_histograms, text_udf
from shelfcast.llm.words import (
    NON_WHITESPACE,
    WORDS_AND_PUNCTUATION,
    TokenizedTexts,
    hash_ngrams,
)
from shelfcast.sources.scratch import materialize

SYMBOLS = b"#*$%&|<>"
UTF8_CONTINUATIONS = bytes(range(0x80, 0xC0))


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for rejecting a document.

    ``min_score`` is in nats per n-gram. Documents similar to the trusted set score about 0 or higher. In a clean corpus
    their scores are distributed around 0, so the default leaves a margin below that.
    """

    min_words: int = 10
    repeat_window: int = 5
    max_repeat_percent: int = 20
    min_score: float = -0.2


def fit_log_ratios(
    docs: DataFrame, trusted: DataFrame, buckets: int = 2**16, prior: float = 10.0
) -> np.ndarray:
    """Compute ln(relative n-gram frequency in trusted documents / relative frequency in all documents) per bucket.

    ``trusted`` may contain duplicate ``doc_id`` values; null and unknown ids are ignored. Corpus counts are scaled to
    the trusted total before the ``prior`` pseudocount is added to both sides. This smoothing keeps the log ratios of
    sparse buckets near 0, so good documents are not penalized for rare words. With no trusted text, all are 0.
    """
    trusted_ids = materialize(
        trusted.select("doc_id").distinct().withColumn("trusted", F.lit(True))
    )
    labeled_docs = docs.select("doc_id", utf8_bytes().alias("text")).join(
        broadcast_if_small(trusted_ids), "doc_id", "left"
    )

    def count_ngrams(batch: pa.RecordBatch) -> np.ndarray:
        offsets = batch["trusted"].to_numpy(zero_copy_only=False) * buckets
        features = _hash_ngrams_to_buckets(batch["text"].to_pylist(), buckets)
        return sum(
            np.bincount(bucket_ids + offsets[doc_indices], minlength=2 * buckets)
            for doc_indices, bucket_ids in features
        )

    counts = sum_histograms(
        labeled_docs.selectExpr("text", "trusted IS NOT NULL AS trusted"),
        count_ngrams,
        2 * buckets,
    )
    trusted_counts = counts[buckets:]
    corpus_counts = counts[:buckets] + counts[buckets:]
    return np.log(
        (trusted_counts + prior)
        / (corpus_counts * (trusted_counts.sum() / max(corpus_counts.sum(), 1)) + prior)
    )


def evaluate_quality(
    docs: DataFrame, log_ratios: np.ndarray, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return ``doc_id``, quality metrics, ``score`` and the ``kept`` flag for each input row.

    Words are split on ASCII whitespace. The metrics are ``n_words``, ``word_chars`` (code points in words),
    ``n_symbols``, ``n_dup_lines`` (non-blank lines that duplicate an earlier line) and ``n_repeat_words`` (words
    covered by a window that occurs more than once in the text). ``base_failed`` flags documents with too few words or
    too much repetition, which are rejected regardless of score. Values exactly at a threshold pass. Null or empty text
    scores 0 and fails the base rules. Duplicate rows and null ids are processed normally, and other columns are
    ignored.
    """
    verdicts = docs.select(
        "doc_id",
        _build_verdict_column(docs.sparkSession, log_ratios, rules).alias("verdict"),
    )
    return verdicts.select("doc_id", "verdict.*")


def drop_low_quality(
    docs: DataFrame, log_ratios: np.ndarray, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Filter to the rows that pass ``evaluate_quality``, preserving all input columns."""
    return docs.filter(
        _build_verdict_column(docs.sparkSession, log_ratios, rules)["kept"]
    )


def _build_verdict_column(
    spark: SparkSession, log_ratios: np.ndarray, rules: QualityRules
) -> Column:
    model = spark.sparkContext.broadcast(log_ratios)

    def evaluate_batch(texts: list[bytes]) -> Columns:
        metrics = _compute_quality_metrics(texts, rules.repeat_window)
        scores = _score_texts(texts, model.value)
        is_repetitive = (
            100 * metrics["n_repeat_words"]
            > rules.max_repeat_percent * metrics["n_words"]
        )
        failed = is_repetitive | (metrics["n_words"] < rules.min_words)
        return {
            **metrics,
            "base_failed": failed,
            "kept": ~failed & (scores >= rules.min_score),
            "score": scores,
        }

    metrics_schema = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
    return text_udf(
        evaluate_batch,
        f"{metrics_schema}, base_failed boolean, kept boolean, score double",
    )(utf8_bytes())


def _hash_ngrams_to_buckets(
    texts: list[bytes], buckets: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return two (document indices, bucket ids) pairs: one for unigrams and one for bigrams."""
    words = TokenizedTexts(texts, WORDS_AND_PUNCTUATION)
    hashes = words.hashes()
    doc_indices = words.texts()
    bigram_starts, bigram_hashes = hash_ngrams(hashes, doc_indices, 2)
    return [
        (doc_indices, hashes_to_buckets(hashes, buckets)),
        (doc_indices[bigram_starts], hashes_to_buckets(bigram_hashes, buckets)),
    ]


def _score_texts(texts: list[bytes], log_ratios: np.ndarray) -> np.ndarray:
    log_ratio_sums = np.zeros(len(texts))
    ngram_counts = np.zeros(len(texts))
    for doc_indices, bucket_ids in _hash_ngrams_to_buckets(texts, len(log_ratios)):
        bounds = np.searchsorted(doc_indices, np.arange(len(texts) + 1))
        log_ratio_sums += row_sums(log_ratios[bucket_ids], bounds, np.float64)
        ngram_counts += np.diff(bounds)
    return log_ratio_sums / np.maximum(ngram_counts, 1)


def _compute_quality_metrics(
    texts: list[bytes], repeat_window: int
) -> dict[str, np.ndarray]:
    words = TokenizedTexts(texts, NON_WHITESPACE)
    return {
        "n_words": words.counts,
        "word_chars": row_sums(words.ends - words.starts, words.bounds)
        - words.count_bytes(UTF8_CONTINUATIONS),
        "n_symbols": words.count_bytes(SYMBOLS),
        "n_dup_lines": np.array([_count_duplicate_lines(text) for text in texts]),
        "n_repeat_words": _count_repeated_words(words, repeat_window),
    }


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return len(lines) - len(set(lines))


def _count_repeated_words(words: TokenizedTexts, window_size: int) -> np.ndarray:
    doc_indices = words.texts()
    ngram_starts, ngram_hashes = hash_ngrams(words.hashes(), doc_indices, window_size)
    duplicate_starts = ngram_starts[
        duplicate_mask(ngram_hashes ^ mix64(doc_indices[ngram_starts].view(np.uint64)))
    ]
    is_repeated = np.zeros(len(words), bool)
    for offset in range(window_size):
        is_repeated[duplicate_starts + offset] = True
    return row_sums(is_repeated, words.bounds)
