from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from dealflow.measures.slicing import slice_measures
from tests.support import rows_of

WON_ARR = Decimal("331000.50")
OPEN_ARR = Decimal(248000)
OVERRIDING = ["won_arr", "open_arr", "icp_conversion"]


def only(column, value):
    return {column: F.col(column) == value}


def test_unfiltered_measures(boundary):
    assert slice_measures(*boundary).first().asDict() == {
        "weighted_arr": Decimal("503000.50"),
        "avg_days_to_close": 18.875,
        "avg_days_open": 11.75,
        "readiness_index": pytest.approx(89.802),
        "win_rate": 2 / 3,
        "won_arr": WON_ARR,
        "open_arr": OPEN_ARR,
        "icp_conversion": 1 / 3,
    }


@pytest.mark.parametrize(
    ("stage", "weighted"), [("Proposal", 20000), ("Discovery", None)]
)
def test_won_arr_open_arr_and_conversion_override_stage_filter(
    boundary, stage, weighted
):
    measures = ["weighted_arr", "readiness_index", "win_rate", *OVERRIDING]
    sliced_df = slice_measures(
        *boundary, measures=measures, filters=only("deal_stage", stage)
    )
    assert rows_of(sliced_df) == [(weighted, None, 0.0, WON_ARR, OPEN_ARR, 1 / 3)]


def test_stage_filter_restricts_rows_when_slicing_by_stage(boundary):
    sliced_df = slice_measures(
        *boundary,
        ["deal_stage"],
        ["deal_count", *OVERRIDING],
        only("deal_stage", "Proposal")
    )
    assert rows_of(sliced_df) == [("Proposal", 1, WON_ARR, OPEN_ARR, 1 / 3)]


def test_deal_dimensions_do_not_affect_conversion_denominator(boundary):
    assert rows_of(
        slice_measures(*boundary, ["contract_tier"], ["icp_conversion"])
    ) == [
        ("Enterprise", 1 / 3),
        ("Growth", 0.0),
        ("Scale", 1 / 3),
        ("Starter", 1 / 3),
    ]


def test_account_filters_propagate_to_deals(boundary):
    sliced_df = slice_measures(
        *boundary, [], ["deal_count", "icp_conversion"], only("industry", "DevTools")
    )
    assert rows_of(sliced_df) == [(8, 1.0)]


def test_derived_and_nullable_columns_can_be_sliced_and_filtered(boundary):
    filters = only("deal_size_bracket", "4. €150K+") | {
        "icp_band": F.col("icp_band").startswith("3")
    }
    sliced_df = slice_measures(
        *boundary, ["industry", "close_date"], ["deal_count", "icp_conversion"], filters
    )
    assert rows_of(sliced_df, "industry", "deal_count", "icp_conversion") == [
        ("DevTools", 1, 1.0),
        ("EdTech", 1, 0.0),
    ]


@pytest.mark.usefixtures("as_if_large")
def test_join_key_can_be_used_as_dimension(boundary):
    sliced_df = slice_measures(
        *boundary,
        ["account_id"],
        ["deal_count", "icp_conversion"],
        only("industry", "DevTools")
    )
    assert rows_of(sliced_df) == [(3, 4, 0.0), (4, 4, 1.0)]


def test_invalid_arguments_raise_descriptive_errors(boundary):
    with pytest.raises(ValueError, match="unknown measure 'profit'"):
        slice_measures(*boundary, measures=["profit"])
    with pytest.raises(ValueError, match="industry needs the accounts"):
        slice_measures(None, boundary[1], ["industry"], ["deal_count"])
