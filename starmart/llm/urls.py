"""Classify URLs with allow and block rules, falling back to boosted trees over lexical features.

Training and scoring use only built-in Spark SQL functions, so no Python runs on the executors.
"""

from __future__ import annotations

import json
import string
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_if,
    expr,
    from_json,
    greatest,
    lit,
    log2,
    octet_length,
    regexp_extract,
    replace,
    right,
    split,
    struct,
    substring_index,
    transform,
    translate,
    try_element_at,
    when,
)

from starmart.llm.boosting import (
    BoostedTrees,
    BoostingConfig,
    bin_features,
    fit_boosted_trees,
)
from starmart.llm.corpus import top_k_rows
from starmart.operators.joins import salted_lookup

# Rule tables up to this size are broadcast. Larger ones use a shuffle join with salting for skewed hosts.
MAX_BROADCAST_BYTES = 16 << 20
_BYTES_PER_RULE = 64

# Exceeds the number of top-level domains. Only the most frequent suffixes are kept; the rest count as unseen.
MAX_SUFFIXES = 2000

_HOST_PATH_QUERY = r"://([^/?#]*)([^?#]*)\??([^#]*)"


@dataclass(frozen=True)
class UrlModel:
    """Boosted trees and the (total, blocked) counts of labelled URLs for each suffix."""

    trees: BoostedTrees
    suffixes: Mapping[str, tuple[int, int]]


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first `://` to `/`, `?`, `#` or the end. Empty if `://` is missing."""
    return _ascii_lower(_extract_url_part(url, 1))


def extract_path(url: Column) -> Column:
    """Extract the path, which follows the host up to `?`, `#` or the end of the URL."""
    return _extract_url_part(url, 2)


def lexical_features(url: Column, host: Column, path: Column) -> dict[str, Column]:
    """Build non-null, non-negative lexical features for a URL. Ratios and entropies are scaled by 100."""
    url, query = coalesce(url, lit("")), _extract_url_part(url, 3)
    suffix = _extract_suffix(host)
    extension = regexp_extract(substring_index(path, "/", -1), r"\.([^.]*+)\z", 1)
    return {
        "length": F.length(url),
        "host_length": F.length(host),
        "path_length": F.length(path),
        "query_length": F.length(query),
        "host_depth": _count_chars(host, "."),
        "path_depth": _count_chars(path, "/"),
        "digit_ratio": _char_percentage(url, string.digits),
        "host_digit_ratio": _char_percentage(host, string.digits),
        "host_vowel_ratio": _char_percentage(host, "aeiou"),
        "host_hyphens": _count_chars(host, "-"),
        "unusual_characters": _count_chars(url, "@%~_!$*+,; "),
        "entropy": 100 * _entropy(url),
        "host_entropy": 100 * _entropy(host),
        "parameters": when(query == "", 0).otherwise(_count_chars(query, "&") + 1),
        "parameter_values": _count_chars(query, "="),
        "suffix_length": F.length(suffix),
        "suffix_digit_ratio": _char_percentage(suffix, string.digits),
        "domain_length": F.length(substring_index(host, ".", -2)),
        "extension_length": F.length(extension),
    }


def suffix_statistics(
    host: Column, suffixes: Mapping[str, tuple[int, int]]
) -> dict[str, Column]:
    """Return the host suffix's frequency among labelled URLs and its smoothed block rate as a percentage."""
    suffix_map = from_json(lit(json.dumps(suffixes)), "map<string, array<long>>")
    counts = coalesce(try_element_at(suffix_map, _extract_suffix(host)), lit([0, 0]))
    return {
        "suffix_count": counts[0],
        "suffix_blocked": 100 * (counts[1] + 0.5) / (counts[0] + 2),
    }


def fit_url_model(
    labelled_urls: DataFrame, config: BoostingConfig = BoostingConfig()
) -> UrlModel:
    """Train a URL model on all (`url`, `blocked`) rows. Null labels are dropped and duplicate rows are kept."""
    examples = labelled_urls.select(
        "url", col("blocked").cast("boolean").alias("label")
    ).dropna(subset=["label"])
    by_suffix = examples.groupBy(
        _extract_suffix(extract_host(col("url"))).alias("suffix")
    )
    counts = by_suffix.agg(count("*").alias("urls"), count_if("label"))
    suffixes = {
        row.suffix: row[1:]
        for row in top_k_rows(counts, col("urls"), "suffix", MAX_SUFFIXES).collect()
    }
    return UrlModel(
        fit_boosted_trees(_with_url_features(examples, suffixes), config), suffixes
    )


def classify_urls(
    pages: DataFrame, rules: DataFrame, model: UrlModel, threshold: float = 0.5
) -> DataFrame:
    """Classify each page (`page_id`, `url`), returning its `host`, `path`, `rule`, `verdict` and `block_probability`.

    A rule (`host`, `path`, `verdict`) matches its host and all subdomains when its path is a prefix of the URL's.
    The longest match takes precedence; ties go to the longer host, then to `block`. If no rule matches, the page
    is blocked when the model's probability is at least `threshold`. A rule with a null path matches every path,
    and rules with a null host or verdict are ignored.

    A null URL, or one without `://`, has an empty host and path and is classified by the model. Long URLs are
    not truncated. Every row is classified, including duplicates and rows with a null id. Other columns are
    ignored, and empty input produces an empty result.
    """
    parsed = _with_url_features(pages.select("page_id", "url"), model.suffixes)
    scored = _with_matching_rule(parsed, rules).withColumn(
        "p", model.trees.probability("bins")
    )
    model_verdict = when(col("p") >= threshold, "block").otherwise("allow")
    verdict = coalesce("best.verdict", model_verdict).alias("verdict")
    return scored.select(
        "page_id",
        "host",
        "path",
        "best.rule",
        verdict,
        col("p").alias("block_probability"),
    )


def _with_url_features(
    rows: DataFrame, suffixes: Mapping[str, tuple[int, int]]
) -> DataFrame:
    url, host = col("url"), col("host")
    features = lexical_features(url, host, col("path")) | suffix_statistics(
        host, suffixes
    )
    return rows.withColumns(
        {"host": extract_host(url), "path": extract_path(url)}
    ).withColumn("bins", bin_features(features.values()))


def _with_matching_rule(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Add the highest-priority matching rule as `best`, using one equi-join per rule host depth (DNS label count)."""
    rules = rules.dropna(subset=["host", "verdict"]).filter("host != ''")
    rules = rules.select(
        _ascii_lower(col("host")).alias("suffix"),
        coalesce("path", lit("")).alias("path"),
        "verdict",
    )
    rules = rules.withColumns(
        {
            "labels": _count_chars(col("suffix"), ".") + 1,
            "rule": concat("suffix", "path"),
        }
    )
    depths, size_bytes = rules.agg(
        collect_set("labels"), F.sum(octet_length("rule") + _BYTES_PER_RULE)
    ).first()
    ranked_rule = struct(
        F.length("rule"), F.length("suffix"), "verdict", "rule", "path"
    )
    rules_by_host = rules.groupBy("labels", "suffix").agg(
        collect_set(ranked_rule).alias("rules")
    )

    best_at_depth = expr("array_max(filter(rules, r -> startswith(path, r.path)))")
    hosts = pages.select("host")
    for depth in sorted(depths) or [1]:
        rules_at_depth = rules_by_host.filter(col("labels") == depth).drop("labels")
        suffix = substring_index("host", ".", -depth).alias("suffix")
        keyed = pages.select("*", suffix)
        if (size_bytes or 0) <= MAX_BROADCAST_BYTES:
            joined = keyed.join(broadcast(rules_at_depth), "suffix", "left")
        else:
            joined = salted_lookup(
                keyed,
                rules_at_depth,
                "suffix",
                spread_by="page_id",
                how="left",
                counted=hosts.select(suffix),
            )
        best_match = (
            greatest("best", best_at_depth)
            if "best" in pages.columns
            else best_at_depth
        )
        pages = joined.withColumn("best", best_match).drop("suffix", "rules")
    return pages


def _extract_url_part(url: Column, group_index: int) -> Column:
    return coalesce(regexp_extract(url, _HOST_PATH_QUERY, group_index), lit(""))


def _extract_suffix(host: Column) -> Column:
    """Extract the last label of a host, capped at the DNS limit of 63 characters."""
    return right(substring_index(host, ".", -1), lit(63))


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _count_chars(text: Column, characters: str) -> Column:
    return F.length(text) - F.length(translate(text, characters, ""))


def _char_percentage(text: Column, characters: str) -> Column:
    return (
        100
        * _count_chars(text, characters).cast("double")
        / greatest(F.length(text), lit(1))
    )


def _entropy(text: Column) -> Column:
    """Compute the Shannon entropy of a text's characters, in bits."""
    length = F.length(text)
    characters = array_distinct(split(text, ""))
    probs = transform(
        characters, lambda character: 1 - F.length(replace(text, character)) / length
    )
    return when(
        length > 0, aggregate(probs, lit(0.0), lambda acc, p: acc - p * log2(p))
    ).otherwise(0.0)
