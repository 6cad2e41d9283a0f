"""URL filtering against allowlists and blocklists of any size, using built-in Spark functions.

Each URL is expanded into the few host-suffix and path-prefix expressions that could match a rule. The join key is the
first four bytes of their SHA-256, so the keys can be broadcast even when the rules themselves are far too large.
Candidate matches are verified against the full digest, and the longest matching rule takes precedence.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_union,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    conv,
    explode,
    lit,
    regexp_extract,
    sha2,
    size,
    split,
    struct,
    substring,
    transform,
    translate,
    when,
)

from holdfast.llm.documents import pack_rows, unpack_rows
from holdfast.operators.joins import LookupTable
from holdfast.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"
PREFIX_BYTES = 4

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


def evaluate_urls(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    prefix_bytes: int = PREFIX_BYTES,
) -> DataFrame:
    """Return page_id, host, path, the applied rule (host and path concatenated, or null) and the verdict per row.

    The host follows the first ``://`` and ends at ``/``, ``?`` or ``#``; its ASCII letters are lowercased. The
    path runs from there to ``?`` or ``#``. Both are empty if the URL is null or has no ``://``.

    A row of ``rules`` (host, path, verdict) matches its host and all subdomains if its path is a prefix of the URL's,
    treating null as empty. Precedence goes to the longest rule, then the longer host, then ``block``. Rules with no
    host or an unknown verdict are ignored. Unmatched URLs get ``default``. Duplicate rows get the same verdict.
    Ids, extra columns and URL length do not affect the verdict. Empty input gives an empty result.
    """
    evaluated = _apply_url_rules(
        pages.select("page_id", *_parse_url()), rules, default, prefix_bytes
    )
    return evaluated.select("page_id", "host", "path", "rule", "verdict")


def drop_blocked(pages: DataFrame, rules: DataFrame, default: str = ALLOW) -> DataFrame:
    """Return the pages that ``evaluate_urls`` allows, preserving all columns."""
    return unpack_rows(
        _apply_url_rules(
            pack_rows(pages, *_parse_url()), rules, default, PREFIX_BYTES
        ).filter(col("verdict") == ALLOW)
    )


def _lower_ascii(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)


def _parse_url() -> list[Column]:
    url = coalesce("url", lit(""))
    return [
        _lower_ascii(regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)).alias("host"),
        regexp_extract(url, _HOST_AND_PATH_PATTERN, 2).alias("path"),
    ]


def _hash_prefix(digest_col: str, prefix_bytes: int) -> Column:
    return conv(substring(digest_col, 1, 2 * prefix_bytes), 16, 10).cast("long")


def _hash_rules(rules: DataFrame, prefix_bytes: int) -> DataFrame:
    normalized = rules.select(
        _lower_ascii(col("host")).alias("host"),
        coalesce("path", lit("")).alias("path"),
        "verdict",
    )
    host, path = col("host"), col("path")
    is_valid = (
        (host != "") & ~host.contains("/") & ((path == "") | path.startswith("/"))
    )
    hashed_rules = normalized.filter(
        is_valid & col("verdict").isin(ALLOW, BLOCK)
    ).select(
        concat(host, path).alias("rule"),
        sha2(concat(host, path), 256).alias("rule_digest"),
        size(split(host, r"\.")).alias("n_labels"),
        F.length(path).alias("path_length"),
        "verdict",
    )
    return hashed_rules.withColumn("prefix", _hash_prefix("rule_digest", prefix_bytes))


def _with_lookup_digests(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Expand each URL into lookup digests, using only the host depths and path lengths that occur in the rules."""
    ends_with_slash = col("rule").endswith("/")
    rule_lengths = rules.agg(
        collect_set("n_labels"),
        collect_set(when(ends_with_slash, col("path_length"))),
        collect_set(when(~ends_with_slash, col("path_length"))),
    )
    depths, slash_lengths, other_lengths = (
        lit(sorted(values)).cast("array<int>") for values in rule_lengths.collect()[0]
    )

    path_lengths = array_union(
        F.filter(slash_lengths, lambda length: substring("path", length, 1) == "/"),
        F.filter(other_lengths, lambda length: length <= F.length("path")),
    )
    suffixes = transform(
        depths, lambda n: call_function("substring_index", col("host"), lit("."), -n)
    )
    expanded = urls.withColumn("cut", explode(path_lengths)).withColumn(
        "suffix", explode(array_distinct(suffixes))
    )
    expression = concat("suffix", substring("path", 1, col("cut")))
    return expanded.select("host", "path", sha2(expression, 256).alias("digest"))


def _apply_url_rules(
    df: DataFrame, rules: DataFrame, default: str, prefix_bytes: int
) -> DataFrame:
    if default not in (ALLOW, BLOCK) or not 1 <= prefix_bytes <= 7:
        raise ValueError(
            "default must be allow or block, and prefix_bytes between 1 and 7"
        )
    rule_lookup = LookupTable(_hash_rules(rules, prefix_bytes), ["prefix"])
    prefix_lookup = LookupTable(rule_lookup.rows.select("prefix"), ["prefix"])

    digests = _with_lookup_digests(df.select("host", "path"), rule_lookup.rows)
    candidates = prefix_lookup.join(
        digests.withColumn("prefix", _hash_prefix("digest", prefix_bytes)), "left_semi"
    )
    matches = rule_lookup.join(candidates).filter(col("digest") == col("rule_digest"))
    # "block" sorts after "allow", so it wins ties between otherwise equal rules.
    precedence = struct(F.length("rule"), "n_labels", "verdict", "rule")
    best_matches = matches.groupBy("host", "path").agg(
        F.max(precedence).alias("winner")
    )

    # Materialize the verdicts so that adaptive execution can split join partitions skewed by frequently crawled URLs.
    verdicts = materialize(
        best_matches.select("host", "path", "winner.rule", "winner.verdict")
    )
    return df.join(verdicts, ["host", "path"], "left").fillna({"verdict": default})
