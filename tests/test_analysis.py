"""Verify analyses with no SQL equivalent against brute-force results or their guaranteed error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from dealflow.analysis.companies import query_company_clusters
from dealflow.analysis.hindsight import query_open_arr_bridge
from dealflow.analysis.sketches import (
    query_approx_deal_quantiles,
    query_approx_distinct_accounts,
)
from dealflow.analysis.stage_moves import (
    query_stage_win_chances,
    compute_stage_win_probabilities,
)
from dealflow.catalog import expand_sql
from dealflow.functions.names import PUBLIC_MAIL_HOSTS
from dealflow.leads.monitoring import query_frequent_lead_companies
from tests.support import (
    find_connected_components,
    rows_of,
    run_sql,
    sample_folder,
    table,
    update,
)


def fetch_sql_rows(folder, sql):
    return rows_of(run_sql(folder, expand_sql(sql)))


@pytest.fixture(params=["sample", "awkward"])
def folder_at(request):
    """Return a function that maps a scale factor to the data folder under test."""
    if request.param == "sample":
        return sample_folder
    request.getfixturevalue("as_if_large")
    return lambda _scale: request.getfixturevalue("awkward_folder")


def test_company_clusters_match_brute_force(spark, folder_at):
    folder = folder_at("sf0.01")
    links = []
    for contact_id, company, email in fetch_sql_rows(
        folder, "SELECT contact_id, company, email FROM crm_contacts"
    ):
        normalized_name = " ".join(filter(None, (company or "").lower().split(" ")))
        _, *domains = (email or "").lower().strip(" ").split("@")
        linked_nodes = [contact_id]
        if normalized_name not in ("", "n/a"):
            linked_nodes.append(("name", normalized_name))
        if len(domains) == 1 and domains[0] not in ("", *PUBLIC_MAIL_HOSTS):
            linked_nodes.append(("domain", domains[0]))
        links.append(linked_nodes)
    clusters = [
        [node for node in component if isinstance(node, int)]
        for component in find_connected_components(links)
    ]
    expected = [
        (contact_id, min(cluster), len(cluster))
        for cluster in clusters
        for contact_id in cluster
    ]
    assert rows_of(query_company_clusters(spark, folder)) == sorted(expected)


def test_stage_win_probabilities_match_fixed_point_iteration(spark, folder_at):
    folder = folder_at("sf0.01")
    columns = "deal_id, updated_at, update_id, contract_tier, deal_stage"
    transitions = defaultdict(Counter)
    for previous, current in pairwise(
        fetch_sql_rows(folder, f"SELECT DISTINCT {columns} FROM deal_updates")
    ):
        if previous[0] == current[0] and previous[4] not in (
            current[4],
            "Closed Won",
            "Closed Lost",
        ):
            transitions[previous[3:]][current[4]] += 1
    win_prob = defaultdict(
        float, {(tier, "Closed Won"): 1.0 for tier, _ in transitions}
    )
    for _ in range(1000):
        for (tier, stage), counts in transitions.items():
            win_prob[tier, stage] = (
                sum(count * win_prob[tier, dst] for dst, count in counts.items())
                / counts.total()
            )

    expected = [
        (*key, transitions[key].total(), pytest.approx(win_prob[key], abs=1e-12))
        for key in sorted(transitions)
    ]
    assert rows_of(query_stage_win_chances(spark, folder)) == expected


def test_stage_cycle_without_exit_has_zero_win_probability(spark):
    stages_by_deal = {
        1: ["Discovery", "Proposal", "Negotiation", "Proposal"],
        2: ["Discovery", "Closed Won"],
    }
    updates = [
        update(10 * deal_id + day, deal_id, day, deal_stage=stage)
        for deal_id, stages in stages_by_deal.items()
        for day, stage in enumerate(stages, 1)
    ]
    actual = rows_of(
        compute_stage_win_probabilities(table(spark, "deal_updates", updates)),
        "deal_stage",
        "win_chance",
    )
    assert actual == [("Discovery", 0.5), ("Negotiation", 0.0), ("Proposal", 0.0)]


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, folder_at):
    folder = folder_at("sf0.1")
    groups = fetch_sql_rows(
        folder,
        """SELECT company_size_bracket, contract_tier, metric, list(value ORDER BY value)
           FROM (SELECT *, unnest(['arr_value', 'cycle_days']) AS metric, unnest([arr_value, cycle])::DOUBLE AS value
                 FROM ${joined_deals} WHERE cycle IS NOT NULL)
           GROUP BY ALL""",
    )
    for row, (*key, values) in zip(
        rows_of(query_approx_deal_quantiles(spark, folder)), groups, strict=True
    ):
        size = len(values)
        assert list(row[:4]) == [*key, size]
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[4:], strict=True):
            min_rank = bisect_left(values, estimate) + 1
            max_rank = bisect_right(values, estimate)
            tol = 0.002 * size + 1
            assert (
                min_rank <= max_rank
                and min_rank - tol <= quantile * size <= max_rank + tol
            )


def test_approx_distinct_accounts_are_within_five_percent(spark, folder_at):
    folder = folder_at("sf0.1")
    exact_counts = fetch_sql_rows(
        folder,
        """SELECT contract_tier, date_trunc('month', created_on)::DATE AS month, count(*), count(DISTINCT account_id)
           FROM ${deal_rows} GROUP BY CUBE (contract_tier, month)""",
    )
    expected = [(*row[:3], pytest.approx(row[3], rel=0.05)) for row in exact_counts]
    assert rows_of(query_approx_distinct_accounts(spark, folder)) == expected


def test_frequent_company_counts_are_within_error_bounds(spark, folder_at):
    folder = folder_at("sf0.1")
    names = fetch_sql_rows(
        folder, "SELECT company FROM ${lead_rows} WHERE company IS NOT NULL"
    )
    counts = Counter(
        " ".join(filter(None, name.lower().split(" "))) for (name,) in names
    )
    del counts[""], counts["n/a"]
    total = counts.total()

    actual = rows_of(query_frequent_lead_companies(spark, folder))

    assert {key for key, count in counts.items() if count > 0.002 * total} <= {
        row[0] for row in actual
    }
    for key, estimate, total_leads in actual:
        assert (
            total_leads == total
            and counts[key] >= 0.001 * total
            and abs(estimate - counts[key]) <= 0.001 * total
        )


def test_open_arr_bridge_reconciles_to_closing_arr(spark, awkward_folder):
    expected_closing_arr = F.expr(
        "opening_arr + created_arr + reopened_arr + repriced_arr - won_arr - lost_arr"
    )
    assert (
        query_open_arr_bridge(spark, awkward_folder)
        .where(expected_closing_arr != F.col("closing_arr"))
        .isEmpty()
    )
