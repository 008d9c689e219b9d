"""Predefined corpus reports. Each takes a SparkSession and a directory of ``<table>.parquet`` inputs.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``pages`` (page_id, url, html), ``labels`` (doc_id,
quality, toxic) and ``benchmark`` (item_id, text). When an operator returns text or token ids, its report includes a
digest of them so that runs can be compared cheaply.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.decontamination import find_overlap
from shelfcast.llm.frames import utf8_bytes
from shelfcast.llm.html_extraction import extract_main_text
from shelfcast.llm.quality import fit_log_ratios, evaluate_quality
from shelfcast.llm.secret_scan import GENERIC_KINDS, find_secrets
from shelfcast.llm.sharding import assign_shards
from shelfcast.llm.simhash import group_near_duplicates
from shelfcast.llm.substring_dedup import deduplicate_substrings
from shelfcast.llm.token_counts import count_tokens
from shelfcast.llm.token_ids import tokenizer_path
from shelfcast.llm.url_filter import ALLOW, BLOCK, evaluate_urls, create_rule_table

PACKING_TOKENIZER = "byte_bpe_50k.json"
COUNTING_TOKENIZER = "piece_bpe_32k.model"
TOKEN_LIMIT = 4096
URL_RULES = (
    (BLOCK, "net", "/"),
    (ALLOW, "example.net", "/en/"),
    (BLOCK, "example.com", "/de/"),
    (ALLOW, "org", "/fr/"),
)
SHARDS = 8
SHARD_DIMENSIONS = ("lang", "source", "n_chars")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the corpus directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_trusted_doc_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ids of documents that are labeled high quality and not flagged as toxic."""
    return (
        read_table(spark, data_dir, "labels")
        .filter("quality = 1 AND toxic IS DISTINCT FROM 1")
        .select("doc_id")
    )


def with_piece_checksums(pieces: DataFrame) -> DataFrame:
    """Add a CRC-32 of each packed piece's token ids so that data loaders can verify integrity."""
    return pieces.selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "bm25",
        "ids",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, its similarity to the trusted documents and whether it passes."""
    docs = read_table(spark, data_dir, "documents")
    return evaluate_quality(
        docs, fit_log_ratios(docs, read_trusted_doc_ids(spark, data_dir))
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 13-grams, with a count and digest of the matching items."""
    overlap = find_overlap(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return overlap.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and connected component, linking documents within Hamming distance 2."""
    groups = group_near_duplicates(read_table(spark, data_dir, "documents"))
    return groups.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans as ``kind:start:end``, with counts and a digest for the generic kinds."""

    def filter_by_kind(*names: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*names))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    generic_names = [kind.name for kind in GENERIC_KINDS]
    return find_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_by_kind(name)).cast("long").alias(f"n_{name}")
            for name in generic_names
        ),
        F.sha2(format_spans(filter_by_kind(*generic_names)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts and whether it exceeds a 4,096-token context window."""
    counts = count_tokens(
        read_table(spark, data_dir, "documents"), tokenizer_path(COUNTING_TOKENIZER)
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path, longest matching rule in ``URL_RULES`` and allow/block verdict."""
    return evaluate_urls(
        read_table(spark, data_dir, "pages"), create_rule_table(spark, URL_RULES)
    ).drop("url")


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics on duplicate substrings of 100+ bytes, with a digest of the deduplicated text."""
    return deduplicate_substrings(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def kd_tree_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight shards of equal byte size, partitioned by language, source and length."""
    passthrough_cols = ["doc_id", F.crc32(utf8_bytes()).alias("text_crc32")]
    return assign_shards(
        read_table(spark, data_dir, "documents"),
        SHARD_DIMENSIONS,
        SHARDS,
        passthrough_cols,
    ).selectExpr(
        "row.doc_id",
        "size",
        "row.text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's article text, with the host template removed, and its length in code points."""
    return extract_main_text(read_table(spark, data_dir, "pages")).selectExpr(
        "*", "bigint(length(text)) AS n_chars"
    )
