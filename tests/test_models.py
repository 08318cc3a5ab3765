"""Tests that check estimates and models against brute-force Python reference implementations."""

import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql.functions import col
from starmart.models import (
    baskets,
    identity,
    queries,
    repeat_purchase,
    segments,
    sketches,
)
from starmart.operators.components import connected_components
from starmart.plans import facts
from starmart.sources.source import parquet_source
from tests.compare import collect_sorted_tuples
from tests.extracts import make_customer
from tests.frames import create_dataframe

TODAY = date(2025, 7, 1)
NEW_YEAR = date(2025, 1, 1)
SALES_SCHEMA = (
    "customer_id bigint, order_id bigint, order_date date, net_revenue bigint"
)


@pytest.fixture(params=["awkward_folder", "larger_folder"])
def folder(request):
    return request.getfixturevalue(request.param)


def find_connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component, using depth-first search."""
    neighbours, root_by_node = defaultdict(set), {}
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    for root in sorted(nodes):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in root_by_node:
                root_by_node[node] = root
                stack += neighbours[node]
    return root_by_node


def compute_auc(scores, labels):
    margins = scores[labels][:, None] - scores[~labels][None, :]
    return np.mean((np.sign(margins) + 1) / 2)


@pytest.mark.parametrize(
    "query",
    [
        queries.approx_orders_and_buyers,
        queries.approx_ticket_percentiles,
        queries.approx_best_sellers,
        queries.customer_identity_groups,
        queries.basket_itemsets,
        queries.rfm_clusters,
        queries.repeat_purchase_model,
        queries.territory_revenue_forecast,
        queries.discount_response,
    ],
)
def test_queries_return_no_rows_for_empty_sales(spark, empty_folder, query):
    assert query(spark, empty_folder).collect() == []


def test_frequent_products_stay_within_error_bounds_with_more_products_than_counters(
    spark,
):
    total = 200_000
    true_counts = {1: 66_000, 2: 400, 3: 399, 4: 200, 5: 199}
    ids = [
        *Counter(true_counts).elements(),
        *range(10, 10 + total - sum(true_counts.values())),
        None,
    ]
    lines_df = create_dataframe(
        spark, "product_id bigint", zip(random.Random(1).sample(ids, len(ids)))
    ).repartition(5)
    actual = {
        product: (estimate, line_count)
        for product, estimate, line_count in sketches.get_frequent_products(
            lines_df
        ).collect()
    }
    assert {1, 2} <= actual.keys() <= {1, 2, 3, 4}
    for id_, (estimate, line_count) in actual.items():
        assert line_count == total and abs(estimate - true_counts[id_]) <= total / 1000


def test_connected_components_match_reference_on_path_star_and_random_graphs(
    spark, scratch
):
    rng = random.Random(2)
    shuffled_nodes = rng.sample(range(1000, 1200), 200)
    edges = [
        *zip(range(199), range(1, 200)),
        *zip(shuffled_nodes, shuffled_nodes[1:]),
        *((2999, leaf) for leaf in range(2000, 2500)),
        *((rng.randrange(3000, 3400), rng.randrange(3000, 3400)) for _ in range(260)),
        (5, 5),
    ]
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    components_df = connected_components(
        create_dataframe(spark, "a bigint, b bigint", edges), scratch
    )
    assert collect_sorted_tuples(components_df) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


def test_identity_resolution_ignores_contacts_shared_by_too_many_people(source_of):
    # The phone numbers are synthetic.
    contacts = [
        {"businessentityid": n, "phonenumber": "000" if n < 11 else "111"}
        for n in range(21)
    ]
    source = source_of(
        salescustomer=[make_customer(n, personid=n) for n in (0, 1, 11, 12)],
        personcontact=contacts * 2,
    )
    assert collect_sorted_tuples(identity.resolve_identities(source)) == [
        (0, 0, 1),
        (1, 1, 1),
        (11, 11, 2),
        (12, 11, 2),
    ]


def test_itemset_support_threshold_is_inclusive(spark):
    sales_df = create_dataframe(
        spark, "order_id bigint, item bigint", enumerate([1] * 7 + [2] * 6 + [3] * 687)
    )
    itemsets_df = baskets.frequent_itemsets(sales_df, "item", Fraction(1, 100))
    assert collect_sorted_tuples(itemsets_df, "itemset", "orders") == [
        ("1", 7),
        ("3", 687),
    ]


@pytest.mark.parametrize(
    "revenues, clusters",
    [([5], 1), ([-1, 0, 0], 1), ([5] * 9 + [7], 2), ([5] * 500 + [6, 10**12], 3)],
)
def test_rfm_uses_one_cluster_per_distinct_point_on_low_cardinality_input(
    spark, revenues, clusters
):
    sales_df = create_dataframe(
        spark,
        SALES_SCHEMA,
        [(n, n, NEW_YEAR, revenue) for n, revenue in enumerate(revenues)],
    )
    assignments = {
        (max(row.revenue, 0), row.cluster)
        for row in segments.rfm_clusters(sales_df, TODAY).collect()
    }
    assert len(assignments) == len({cluster for _, cluster in assignments}) == clusters


def test_future_sales_do_not_leak_into_repeat_purchase_probabilities(spark, folder):
    sales_df = facts.get_sales(parquet_source(spark, folder))
    with_future, without_future = (
        dict(
            collect_sorted_tuples(
                repeat_purchase.repeat_purchase_scores(df, NEW_YEAR),
                "customer_id",
                "probability",
            )
        )
        for df in (sales_df, sales_df.filter(col("order_date") < NEW_YEAR))
    )
    assert with_future == pytest.approx(without_future, abs=1e-9)
    assert all(0 <= probability <= 1 for probability in without_future.values())


@pytest.mark.parametrize("history_days", [90, 175, 250])
def test_repeat_purchase_model_meets_baselines_on_short_history(spark, history_days):
    # Each simulated customer orders at their own rate until they churn.
    rng, rows = np.random.default_rng(0), []
    for customer_id in range(2000):
        day = -rng.uniform(0, history_days)
        mean_interval = rng.gamma(2, 30)
        churn_day = min(day + rng.exponential(200), 180)
        while day < churn_day:
            rows.append(
                (customer_id, len(rows), NEW_YEAR + timedelta(days=day // 1), 1)
            )
            day += rng.exponential(mean_interval)
    scores = collect_sorted_tuples(
        repeat_purchase.repeat_purchase_scores(
            create_dataframe(spark, SALES_SCHEMA, rows), NEW_YEAR
        )
    )
    _, recency, _, labels, probabilities = np.array(scores, dtype=float).T
    assert 200 <= labels.sum() <= len(labels) - 200
    assert (
        compute_auc(probabilities, labels == 1)
        >= compute_auc(-recency, labels == 1) - 0.02
    )
    assert np.mean((probabilities - labels) ** 2) < labels.var()


def test_score_decreases_with_recency_days_without_repeat_purchases(spark):
    sales_df = create_dataframe(
        spark,
        SALES_SCHEMA,
        [(n, n, NEW_YEAR - timedelta(days=n), 1) for n in range(1, 176)],
    )
    scored_df = repeat_purchase.repeat_purchase_scores(sales_df, NEW_YEAR)
    scores = [
        score
        for _, score in collect_sorted_tuples(scored_df, "recency_days", "probability")
    ]
    assert scores == sorted(set(scores), reverse=True) and np.mean(
        scores
    ) == pytest.approx(0.5, abs=0.01)


@pytest.mark.parametrize(
    "days", [["2024-12-31"], ["2023-01-01"], ["2024-03-01", "2024-03-01", "2024-09-01"]]
)
def test_repeat_purchase_handles_minimal_history(spark, days):
    sales_df = create_dataframe(
        spark,
        SALES_SCHEMA,
        [(n % 2, n, date.fromisoformat(day), 1) for n, day in enumerate(days)],
    )
    scores = repeat_purchase.repeat_purchase_scores(sales_df, NEW_YEAR).collect()
    assert scores and all(0 < row.probability < 1 for row in scores)
