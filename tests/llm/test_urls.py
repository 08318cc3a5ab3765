"""Tests for URL rules (hand-computed cases) and boosted trees (held-out accuracy). All URLs are synthetic."""

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, spark_partition_id

from starmart.llm import urls
from starmart.llm.boosting import BoostedTrees, BoostingConfig, fit_boosted_trees
from starmart.llm.urls import (
    UrlModel,
    fit_url_model,
    extract_host,
    classify_urls,
    lexical_features,
    extract_path,
)
from starmart.operators import joins
from tests.compare import collect_sorted_tuples
from tests.frames import create_dataframe

PAGES = "page_id long, url string"
RULES = "host string, path string, verdict string"
ALLOW_ALL = UrlModel(BoostedTrees(-3.0), {})


@pytest.mark.parametrize("broadcast_bytes", [urls.MAX_BROADCAST_BYTES, 0])
def test_longest_matching_rule_takes_precedence(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(urls, "MAX_BROADCAST_BYTES", broadcast_bytes)
    rules = [
        ("net", "/", "block"),
        ("Example.net", "/en/", "allow"),
        ("net", "/en/a-much-longer-path", "block"),
        ("tie.org", None, "allow"),
        ("tie.org", None, "block"),
        (None, "/", "block"),
        ("com", "/", None),
    ]
    cases = [
        (
            "http://A.Example.NET/en/x?q=/de#f",
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://badexample.net/en/", "badexample.net", "/en/", "net/", "block"),
        (
            "x://example.net/en/a-much-longer-path",
            "example.net",
            "/en/a-much-longer-path",
            "net/en/a-much-longer-path",
            "block",
        ),
        ("http://net/", "net", "/", "net/", "block"),
        ("http://a.net?x=http://b.net/", "a.net", "", None, "allow"),
        ("http://É.planet/\n", "É.planet", "/\n", None, "allow"),
        ("http://tie.org", "tie.org", "", "tie.org", "block"),
        ("http://a.com/" + "x" * 100_000, "a.com", "/" + "x" * 100_000, None, "allow"),
        ("example.net/en/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    pages_df = create_dataframe(
        spark, PAGES, [(page_id, case[0]) for page_id, case in enumerate(cases)]
    )
    classified_df = classify_urls(
        pages_df, create_dataframe(spark, RULES, rules), ALLOW_ALL
    )
    assert collect_sorted_tuples(classified_df.drop("block_probability")) == [
        (page_id, *case[1:]) for page_id, case in enumerate(cases)
    ]


def test_salts_skewed_host_when_rules_exceed_broadcast_limit(
    spark, monkeypatch, configure
):
    monkeypatch.setattr(urls, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 10)
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    pages_df = spark.range(3000).selectExpr(
        "id as page_id", "'http://' || if(id % 3 = 0, id, 1) || '.example/' as url"
    )
    classified_df = classify_urls(
        pages_df,
        create_dataframe(spark, RULES, [("1.example", "/", "block")]),
        ALLOW_ALL,
    )
    partition_counts_df = classified_df.groupBy(spark_partition_id()).agg(
        count_if(col("verdict") == "block").alias("blocked")
    )
    max_blocked, total_blocked = partition_counts_df.agg(
        F.max("blocked"), F.sum("blocked")
    ).first()
    assert total_blocked == 2000 and max_blocked < total_blocked / 4


def test_lexical_features_match_expected_values(spark):
    url = lit("ab://a-1a.co/x/y.html?k=1&v#z")
    features = lexical_features(url, extract_host(url), extract_path(url))
    actual = (
        spark.range(1)
        .select([column.alias(name) for name, column in features.items()])
        .first()
        .asDict()
    )
    expected = {
        "length": 29,
        "host_depth": 1,
        "path_depth": 2,
        "host_digit_ratio": 100 / 7,
        "host_hyphens": 1,
        "host_entropy": 252.164,
        "parameters": 2,
        "parameter_values": 1,
        "suffix_length": 2,
        "extension_length": 4,
    }
    assert {name: actual[name] for name in expected} == pytest.approx(
        expected, rel=1e-5
    )


def test_single_stump_has_expected_split_and_leaf_values(spark):
    train_df = create_dataframe(
        spark,
        "bins array<int>, label boolean",
        [([5, 2], False)] * 7 + [([5, 8], True)] * 2,
    )
    model = fit_boosted_trees(
        train_df, BoostingConfig(trees=1, depth=1, learning_rate=1)
    )
    # The base rate is 2.25 / 10, so each row's Hessian is 0.174375.
    assert model.trees[0].splits == {1: (1, 5)}
    assert model.trees[0].values == pytest.approx(
        {2: -1.575 / 2.220625, 3: 1.55 / 1.34875}
    )


def test_trees_learn_feature_interactions_and_score_without_python_udfs(spark):
    rng, rows = random.Random(0), []
    for page_id in range(900):
        is_generated = rng.random() < 0.2
        has_deep_path = rng.random() < 0.5
        has_tracking = rng.random() < 0.5
        host = "".join(
            rng.choices(
                "xqz0123456789" if is_generated else "aeioulmnrst", k=rng.randint(6, 14)
            )
        )
        suffix = rng.choice(["example"] * 7 + ["invalid"])
        url = f"http://{host}.{suffix}{'/p' * (rng.randint(1, 2) + 4 * has_deep_path)}?a=1{'&b=2' * 3 * has_tracking}"
        rows.append(
            (
                page_id,
                url,
                is_generated or (has_deep_path and has_tracking) or suffix == "invalid",
            )
        )
    pages_df = create_dataframe(
        spark,
        f"{PAGES}, blocked boolean",
        [*rows, (0, None, False), (0, "http://a/", None)],
    ).coalesce(2)
    model = fit_url_model(pages_df.where("page_id < 600"))
    classified_df = classify_urls(
        pages_df.where("page_id >= 600"), create_dataframe(spark, RULES, []), model
    )

    num_correct = sum(
        (verdict == "block") == rows[page_id][2]
        for page_id, verdict in collect_sorted_tuples(
            classified_df, "page_id", "verdict"
        )
    )
    assert num_correct >= 294
    plan = classified_df._jdf.queryExecution().executedPlan().toString()
    assert not any(
        keyword in plan for keyword in ("Python", "Pandas", "Arrow", "Cartesian")
    )


def test_classifies_every_dirty_row_and_handles_empty_input(spark):
    pages_df = create_dataframe(
        spark, PAGES, [(None, "x://a.net/"), (1, "x://b/"), (1, "x://b/")]
    )
    pages_df = pages_df.selectExpr(
        "*", "1 as host", "2 as bins", "3 as best", "true as blocked"
    )
    rules_df = create_dataframe(spark, RULES, [("net", "/", "block")] * 2)
    model = fit_url_model(pages_df.limit(0))
    verdicts = collect_sorted_tuples(
        classify_urls(pages_df, rules_df, model), "page_id", "verdict"
    )
    assert verdicts == [(None, "block"), (1, "allow"), (1, "allow")]
    assert classify_urls(pages_df.limit(0), rules_df, model).collect() == []
