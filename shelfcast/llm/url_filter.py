"""Allow or block pages based on URL host and path rules, using only built-in Spark functions.

Each URL is exploded into the host-suffix and path-prefix expressions that could match a rule. Expressions are joined
to the rules on a four-byte SHA-256 prefix, matches are verified against the full digest, and the highest-precedence
rule wins. The cost per URL depends on the rules' distinct label counts and path lengths rather than on the number of
rules, so it stays the same for lists with millions of entries.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.errors import InputError
from shelfcast.llm.frames import broadcast_if_small, expand_copies, unique_column_name
from shelfcast.operators.joins import Lookup
from shelfcast.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"
_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a rules DataFrame from a short list of ``(verdict, host, path)``. Prefer reading long lists from files."""
    rule_structs = F.array(*(F.struct(*map(F.lit, rule)) for rule in rules))
    typed_structs = rule_structs.cast(
        "array<struct<verdict: string, host: string, path: string>>"
    )
    return spark.range(1, numPartitions=1).select(F.inline(typed_structs))


def evaluate_urls(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Return ``page_id``, ``url``, ``host``, ``path``, the matching ``rule`` and the ``verdict`` for each input row.

    ``rules`` has ``verdict``, ``host`` and ``path`` columns. A rule matches its host and all subdomains when its path
    is a prefix of the URL's path. The longest rule wins; ties go to block rules, then to the longer host. If no rule
    matches, ``rule`` is null and the verdict is ``default``. A rule without a path matches every path. A rule without
    a host, or with a verdict other than allow or block, raises ``InputError``.

    The host follows the first ``://`` and has A-Z lower-cased; nothing else is normalised. A null URL, or one without
    ``://``, has an empty host and path. Duplicate rows and null ids are evaluated like any other row, and other
    columns are ignored. A host's pages are distributed across partitions by id, so a large host does not cause skew.
    """
    counts_df = pages.groupBy("page_id", "url").count()
    evaluated_df = expand_copies(_with_verdict(counts_df, rules, default))
    return evaluated_df.select(
        "page_id",
        "url",
        _extract_host().alias("host"),
        _path().alias("path"),
        "rule",
        "verdict",
    )


def drop_blocked(pages: DataFrame, rules: DataFrame, default: str = ALLOW) -> DataFrame:
    """Return the rows that ``evaluate_urls`` allows, preserving all columns."""
    blocked_url_col = unique_column_name(pages, "blocked")
    evaluated_df = _with_verdict(pages.select("url").distinct(), rules, default)
    blocked_df = materialize(
        evaluated_df.filter(F.col("verdict") == BLOCK).select(
            F.col("url").alias(blocked_url_col)
        )
    )
    return pages.join(
        broadcast_if_small(blocked_df),
        F.col("url").eqNullSafe(F.col(blocked_url_col)),
        "left_anti",
    )


def _with_verdict(distinct_df: DataFrame, rules: DataFrame, default: str) -> DataFrame:
    index_df = materialize(_build_rule_index(rules))
    rule_stats_df = index_df.selectExpr(
        "array_sort(collect_set(labels))",
        "array_sort(collect_set(path_length))",
        f"count_if(zeroifnull(host_length) = 0 OR (verdict IN ('{ALLOW}', '{BLOCK}')) IS NOT TRUE)",
    )
    label_counts, path_lengths, invalid_count = rule_stats_df.first()
    if invalid_count or default not in (ALLOW, BLOCK):
        raise InputError(
            f"every URL rule needs a host, and every verdict must be {ALLOW} or {BLOCK}"
        )

    expressions_df = _explode_url_expressions(
        distinct_df, label_counts, path_lengths
    ).withColumn("prefix", _prefix("url_digest"))
    candidates_df = Lookup(index_df.drop("labels", "path_length"), "prefix").attach(
        expressions_df, spread_by=distinct_df.columns
    )
    precedence = "struct(length(rule), verdict, host_length, rule)"
    best_match = F.expr(
        f"max({precedence}) FILTER (WHERE url_digest = rule_digest) AS best"
    )
    evaluated_df = candidates_df.groupBy(distinct_df.columns).agg(best_match)
    return evaluated_df.select(
        *distinct_df.columns,
        "best.rule",
        F.coalesce("best.verdict", F.lit(default)).alias("verdict"),
    )


def _build_rule_index(rules: DataFrame) -> DataFrame:
    normalised_df = rules.select(
        "verdict",
        _lower_ascii(F.col("host")).alias("host"),
        F.expr("ifnull(path, '') AS path"),
    )
    index_df = normalised_df.distinct().select(
        "verdict",
        F.concat("host", "path").alias("rule"),
        F.size(F.split("host", r"\.")).alias("labels"),
        F.length("host").alias("host_length"),
        F.length("path").alias("path_length"),
        _hash_host_path(F.col("host"), F.col("path")).alias("rule_digest"),
    )
    return index_df.withColumn("prefix", _prefix("rule_digest"))


def _explode_url_expressions(
    urls_df: DataFrame, label_counts: list[int], path_lengths: list[int]
) -> DataFrame:
    """Return a row per URL expression for the given label counts and path lengths, or a null-digest row if none."""
    parsed_df = urls_df.withColumns(
        {"labels": F.split(_extract_host(), r"\."), "whole_path": _path()}
    )

    def get_host_suffix(label_count: Column) -> Column:
        return F.array_join(
            F.slice("labels", -F.least(label_count, F.size("labels")), label_count), "."
        )

    host_suffixes = F.transform(F.lit(label_counts).cast("array<int>"), get_host_suffix)
    path_prefixes = F.transform(
        F.lit(path_lengths).cast("array<int>"),
        lambda length: F.left("whole_path", length),
    )
    with_paths_df = parsed_df.withColumn("paths", F.array_distinct(path_prefixes))
    with_hosts_df = with_paths_df.withColumn(
        "host", F.explode_outer(F.array_distinct(host_suffixes))
    )
    exploded_df = with_hosts_df.withColumn("path", F.explode_outer("paths"))
    return exploded_df.select(
        *urls_df.columns,
        _hash_host_path(F.col("host"), F.col("path")).alias("url_digest"),
    )


def _extract_host() -> Column:
    return _lower_ascii(F.regexp_extract(F.expr("ifnull(url, '')"), _HOST_AND_PATH, 1))


def _path() -> Column:
    return F.regexp_extract(F.expr("ifnull(url, '')"), _HOST_AND_PATH, 2)


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, _UPPER_CASE, _UPPER_CASE.lower())


def _hash_host_path(host: Column, path: Column) -> Column:
    """Return the SHA-256 digest of the host and path, separated by ``#``, which cannot occur in either URL part."""
    return F.unhex(F.sha2(F.concat(host, F.lit("#"), path), 256))


def _prefix(digest_col: str) -> Column:
    return F.substring(digest_col, 1, 4)
