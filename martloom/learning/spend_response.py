"""One fit of the media mix model, as a task runs it on one draw of the daily series."""

from collections.abc import Sequence
from itertools import product

import numpy as np
import pandas as pd

FIT_SCHEMA = (
    "draw int, platform string, days int, spend double, revenue double, carry_over double, "
    "half_saturation_spend double, attributed_revenue double, revenue_slope double, "
    "held_out_days int, squared_error double, baseline_squared_error double"
)

# The shapes that are tried: the share of an effect left after a day, and the daily spend at which half the
# greatest effect is reached, as a multiple of the platform's mean.
RESPONSE_PARAM_GRID = tuple(
    product((0.0, 0.2, 0.4, 0.6, 0.8, 0.9), (0.5, 1.0, 2.0, 8.0))
)
# With fewer days than this nothing is estimated.
MIN_DAYS = 42


def fit(series: pd.DataFrame, platforms: Sequence[str]) -> pd.DataFrame:
    """One row of ``FIT`` per platform. Draw 0 weighs all days alike; any other resamples whole weeks.

    Every day from the first to the last ad record is fitted, as far as the shop's records reach. A day without
    ads counts as no spend; such days are what reveals the baseline. A platform that does best without an effect
    gets no shape, and too short a series gives only its days and sums. ``revenue_slope`` is the derivative of the
    attributed revenue by a factor on all of the platform's spend.
    """
    draw = int(series.draw.iloc[0])
    days = _fill_missing_dates(series, platforms)
    spend = days[list(platforms)].clip(lower=0).to_numpy()
    sums = {
        "days": len(days),
        "spend": spend.sum(axis=0),
        "revenue": days.revenue.sum(),
    }
    known = pd.DataFrame({"draw": draw, "platform": platforms, **sums})
    if len(days) < MIN_DAYS:
        return known.reindex(
            columns=[column.split()[0] for column in FIT_SCHEMA.split(", ")]
        )
    week = pd.factorize(days.index // 7)[0]
    times_drawn = (
        np.random.default_rng(draw).poisson(size=week.max() + 1)[week]
        if draw
        else np.ones(len(days))
    )

    # With the baseline taken out of both sides, trying a shape is a regression on one column per platform.
    responses = np.hstack([_compute_response_curves(days[name]) for name in platforms])
    beyond_baseline = _compute_residuals(
        np.column_stack([responses, days.revenue]),
        _build_baseline_features(days),
        times_drawn,
    )
    terms = beyond_baseline[:, :-1]
    revenue = beyond_baseline[:, -1]
    chosen, effects = _select_best_features(terms, revenue, times_drawn, len(platforms))

    held_out = times_drawn == 0
    shapes = np.array([(np.nan, np.nan), *RESPONSE_PARAM_GRID])[
        chosen % (len(RESPONSE_PARAM_GRID) + 1)
    ]
    response = responses[:, chosen]
    return known.assign(
        carry_over=shapes[:, 0],
        half_saturation_spend=shapes[:, 1] * spend.mean(axis=0),
        attributed_revenue=effects * response.sum(axis=0),
        revenue_slope=effects * (response * (1 - response)).sum(axis=0),
        held_out_days=held_out.sum(),
        squared_error=np.sum((revenue - terms[:, chosen] @ effects)[held_out] ** 2),
        baseline_squared_error=np.sum(revenue[held_out] ** 2),
    )


def _fill_missing_dates(series: pd.DataFrame, platforms: Sequence[str]) -> pd.DataFrame:
    """The days that both the ad feeds and the shop span, without gaps, and with 0 where there is no record."""
    dated = series.dropna(subset="day").astype({"day": int}).set_index("day")
    spans = [
        dated.dropna(subset=names, how="all").index
        for names in (list(platforms), ["revenue"])
    ]
    if not all(map(len, spans)):
        return dated.iloc[:0]
    return dated.reindex(range(max(map(min, spans)), min(map(max, spans)) + 1)).fillna(
        0.0
    )


def _compute_response_curves(spend: pd.Series) -> np.ndarray:
    """How much of its greatest effect a platform has on each day: a column of zeros, then one per shape."""
    spend = spend.clip(lower=0)
    curves = [np.zeros(len(spend))]
    for carry_over, half_saturation in RESPONSE_PARAM_GRID:
        pressure = spend.ewm(alpha=1 - carry_over).mean()
        curves.append(
            (pressure / (pressure + half_saturation * spend.mean())).fillna(0.0)
        )
    return np.column_stack(curves)


def _build_baseline_features(days: pd.DataFrame) -> np.ndarray:
    day_no = days.index.to_numpy()
    years = (day_no - day_no[0]) / 365.25
    traffic = days.unpaid_sessions / (days.unpaid_sessions.abs().max() or 1.0)
    season = np.sin(2 * np.pi * years), np.cos(2 * np.pi * years)
    return np.column_stack([np.eye(7)[day_no % 7], years, *season, traffic])


def _compute_residuals(
    values: np.ndarray, terms: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    scale = np.sqrt(weights)[:, None]
    return values - terms @ np.linalg.lstsq(terms * scale, values * scale)[0]


def _select_best_features(
    terms: np.ndarray, revenue: np.ndarray, weights: np.ndarray, platforms: int
) -> tuple[np.ndarray, np.ndarray]:
    """The column of each platform, and its effect, that explain the most revenue without a negative effect."""
    choices = np.array(list(product(*np.split(np.arange(terms.shape[1]), platforms))))
    weighted = terms.T * weights
    products = (weighted @ terms)[choices[:, :, None], choices[:, None, :]]
    with_revenue = (weighted @ revenue)[choices]
    effects = np.einsum("cij,cj->ci", np.linalg.pinv(products, 1e-10), with_revenue)
    best = np.where(
        (effects >= 0).all(axis=1), (effects * with_revenue).sum(axis=1), -np.inf
    ).argmax()
    return choices[best], effects[best]
