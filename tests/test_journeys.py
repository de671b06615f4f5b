"""Tests comparing Markov chain attribution on the sample tables with a direct solution of the linear system."""

import numpy as np
import pandas as pd
import pytest

from martloom.plans.campaign_analytics import (
    campaign_journey_conversion,
    campaign_removal_effects,
)
from tests.support import run_reference_sql


@pytest.fixture(scope="module")
def touches(sample_dir) -> pd.DataFrame:
    return run_reference_sql("journey_touches", sample_dir).to_pandas()


def solve_markov_chain(
    touches: pd.DataFrame, removed_campaign: str | None = None
) -> pd.DataFrame:
    by_campaign = touches.assign(
        wins=touches.next_campaign_id.isna() & touches.is_won
    ).groupby("campaign_id")
    chain = by_campaign.agg(
        touches=("wins", "size"), entries=("is_entry", "sum"), wins=("wins", "sum")
    )
    transitions = pd.crosstab(touches.campaign_id, touches.next_campaign_id)
    transitions = transitions.reindex(
        index=chain.index, columns=chain.index, fill_value=0
    )
    weight = (chain.index != removed_campaign) / chain.touches
    win_probabilities = np.linalg.solve(
        np.eye(len(chain)) - transitions.mul(weight, axis=0), chain.wins * weight
    )
    return chain.drop(columns="wins").assign(win_probability=win_probabilities)


def test_win_probabilities(spark, sample_dir, touches):
    result = (
        campaign_journey_conversion(spark, sample_dir)
        .toPandas()
        .set_index("campaign_id")
        .sort_index()
    )
    pd.testing.assert_frame_equal(result, solve_markov_chain(touches), rtol=1e-10)


def test_removal_effects_for_top_campaigns_by_touch_count(spark, sample_dir, touches):
    def compute_win_probability(removed_campaign: str | None) -> float:
        chain = solve_markov_chain(touches, removed_campaign)
        return np.average(chain.win_probability, weights=chain.entries)

    top_campaigns = (
        solve_markov_chain(touches)
        .touches.sort_values(ascending=False, kind="stable")
        .head(10)
    )
    effects = campaign_removal_effects(spark, sample_dir).collect()
    assert {row.campaign_id: row.touches for row in effects} == top_campaigns.to_dict()
    for row in effects:
        baseline = compute_win_probability(None)
        after_removal = compute_win_probability(row.campaign_id)
        assert row[2:] == pytest.approx(
            (baseline, after_removal, 1 - after_removal / baseline), rel=1e-9
        )
