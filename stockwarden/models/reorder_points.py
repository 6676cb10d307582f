"""Reorder point calculations, vectorized across products. Arrays have one row per product.

The policy is a weekly review: if the inventory position (on hand plus on order) is at or below the reorder
point, order the standard lot size. After ordering, the position is uniform between the reorder point and
one lot above it. A week's shortage is the shortfall over the lead time plus that week, minus the shortfall
over the lead time alone (Hadley and Whitin, "Analysis of Inventory Systems", 1963). The demand distribution
is empirical: every historical window is used as a demand sample for every lead time.
"""

from typing import NamedTuple

import numpy as np
import pandas as pd

_WEEKS_PER_YEAR = 365.25 / 7
_NEWTON_STEPS = 8
# Prior standard deviations of the log-demand coefficients: intercept, annual trend, sine and cosine.
CATEGORY_SPREADS = np.array([3.0, 0.15, 0.5, 0.5])
_PRODUCT_SPREADS = np.array([3.0, 0.15, 0.1, 0.1])
# Three-point Gauss-Hermite quadrature nodes and weights for a standard normal forecast error.
_ERRORS = np.sqrt(3) * np.array([-1, 0, 1])
_ERROR_WEIGHTS = np.array([1, 4, 1]) / 6


class LeadTimeHistograms(NamedTuple):
    """Concatenated lead time histograms for all products. Each product's shares sum to 1."""

    product: np.ndarray
    weeks: np.ndarray
    share: np.ndarray


def _seasonal_design_matrix(first: int, end: int) -> np.ndarray:
    """Build the seasonal design matrix for weeks [`first`, `end`), where week 0 is the first forecast week."""
    years = np.arange(first, end) / _WEEKS_PER_YEAR
    return np.column_stack(
        [
            np.ones_like(years),
            years,
            np.sin(2 * np.pi * years),
            np.cos(2 * np.pi * years),
        ]
    )


def fit_seasons(
    lines: np.ndarray, prior_means: np.ndarray, prior_stddevs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit seasonal curves to weekly order line counts and return the coefficients and their covariances.

    Uses Poisson regression with a normal prior centered on `prior_means`, with intercepts re-estimated from the data.
    """
    design = _seasonal_design_matrix(-lines.shape[1], 0)
    precision = np.diag(prior_stddevs**-2)
    prior = prior_means.copy()
    prior[:, 0] += np.log(
        (lines.sum(axis=1) + 0.5) / np.exp(prior @ design.T).sum(axis=1)
    )
    coefs = prior.copy()
    outer_products = np.einsum("wi,wj->wij", design, design)
    for _ in range(_NEWTON_STEPS):
        rates = np.exp(coefs @ design.T)
        covariances = np.linalg.inv(np.tensordot(rates, outer_products, 1) + precision)
        gradients = (lines - rates) @ design - (coefs - prior) @ precision
        coefs += np.einsum("pij,pj->pi", covariances, gradients).clip(-1, 1)
    return coefs, covariances


def _level_variance(
    units: np.ndarray, lines: np.ndarray, dispersion: np.ndarray
) -> np.ndarray:
    """Estimate the relative variance of each product's demand level not already captured by its line count.

    This includes the variance of line sizes. It also corrects for all windows of one history sharing the same
    total, which understates the variance by the combined contribution of line count and line sizes.
    """
    line_count = lines.sum(axis=1)
    relative_sizes = (
        units
        / lines.clip(min=1)
        / (units.sum(axis=1) / line_count).clip(min=1e-9)[:, None]
    )
    size_variance = (1 + (lines * (relative_sizes - 1) ** 2).sum(axis=1)) / (
        lines > 0
    ).sum(axis=1)
    return (dispersion + 2 * size_variance) / line_count


class Outlook(NamedTuple):
    """Deseasonalized demand history and the forecast demand rate relative to it.

    `reached` is cumulative demand over time steps rescaled to have equal expected order counts. `pace` is the
    number of steps per forecast week, and `error` is the standard deviation of its logarithm.
    """

    reached: np.ndarray
    pace: np.ndarray
    error: np.ndarray

    @classmethod
    def learn(
        cls,
        units: np.ndarray,
        lines: np.ndarray,
        category_coefs: np.ndarray,
        horizon: int,
        drift: float,
    ) -> "Outlook":
        """Fit to weekly history, shrinking each product's seasonality toward its category's.

        Forecast errors scale with the dispersion of the weekly counts, which is 1 for Poisson arrivals
        and 0 for a standing order.
        """
        num_products, weeks = units.shape
        coefs, covariances = fit_seasons(lines, category_coefs, _PRODUCT_SPREADS)
        fitted = np.exp(coefs @ _seasonal_design_matrix(-weeks, 0).T)
        log_forecast = coefs @ _seasonal_design_matrix(0, horizon).T
        design_mean = _seasonal_design_matrix(0, horizon).mean(axis=0)
        dispersion = ((lines - fitted) ** 2 / fitted).mean(axis=1)
        fit_variance = np.log1p(
            dispersion * (covariances @ design_mean @ design_mean)
            + _level_variance(units, lines, dispersion)
        )
        log_stddev = np.sqrt(
            fit_variance + log_forecast.var(axis=1) + dispersion.clip(max=1) * drift**2
        )
        rescaled_time = np.append(
            0, (fitted / fitted.sum(axis=1, keepdims=True)).cumsum()
        )
        steps = np.arange(num_products)[:, None] + np.arange(weeks + 1) / weeks
        cum_demand = np.interp(steps, rescaled_time, np.append(0, units.cumsum()))
        cum_demand = np.minimum(
            cum_demand - cum_demand[:, :1], units.sum(axis=1, keepdims=True)
        )
        return cls(
            cum_demand,
            np.exp(log_forecast).mean(axis=1) / fitted.mean(axis=1),
            log_stddev,
        )

    def demand_within(self, product_idx: np.ndarray, steps: np.ndarray) -> np.ndarray:
        """Return the demand in each sliding window of length `steps`, wrapping around the product's history."""
        cum_demand = self.reached[product_idx]
        period = self.reached.shape[1] - 1
        whole_steps, fraction = np.divmod(steps[:, None], 1)
        cycles, end = np.divmod(
            whole_steps.astype(np.int64) + np.arange(period), period
        )
        lower, upper = (
            np.take_along_axis(cum_demand, end + shift, axis=1) for shift in (0, 1)
        )
        return (
            cycles * cum_demand[:, -1:]
            + lower
            + fraction * (upper - lower)
            - cum_demand[:, :-1]
        )


def tune_reorder_points(
    outlook: Outlook,
    lead_times: LeadTimeHistograms,
    lot_size: np.ndarray,
    current_point: np.ndarray,
    target: float,
) -> pd.DataFrame:
    """Binary search for the smallest integer reorder point whose expected fill rate meets `target`."""
    product_idx, lead_weeks, share = (
        np.repeat(values, len(_ERRORS)) for values in lead_times
    )
    weight = share * np.resize(_ERROR_WEIGHTS, len(product_idx))
    rate = outlook.pace[product_idx] * np.exp(
        outlook.error[product_idx] * np.resize(_ERRORS, len(product_idx))
    )
    lead_demand, lead_review_demand = (
        outlook.demand_within(product_idx, rate * (lead_weeks + offset))
        for offset in (0, 1)
    )

    def expected_value(values: np.ndarray) -> np.ndarray:
        return np.bincount(product_idx, weight * values, len(lot_size))

    def shortfall(demand: np.ndarray, point: np.ndarray) -> np.ndarray:
        excess = demand - point[product_idx, None]
        clipped_excess = np.minimum(np.maximum(excess, 0), lot_size[product_idx, None])
        integral = (
            np.einsum("ps,ps->p", clipped_excess, excess)
            - np.einsum("ps,ps->p", clipped_excess, clipped_excess) / 2
        )
        return expected_value(integral) / (lot_size * demand.shape[1])

    def fill_rate(point: np.ndarray) -> np.ndarray:
        return 1 - (
            shortfall(lead_review_demand, point) - shortfall(lead_demand, point)
        ) / np.where(weekly_demand > 0, weekly_demand, 1)

    weekly_demand = expected_value((lead_review_demand - lead_demand).mean(axis=1))
    low = np.full(len(lot_size), -1.0)
    high = np.zeros(len(lot_size))
    np.maximum.at(high, product_idx, np.ceil(lead_review_demand.max(axis=1)))
    for _ in range(int(high.max() + 1).bit_length()):
        mid = np.ceil((low + high) / 2)
        meets_target = fill_rate(mid) >= target
        low = np.where(meets_target, low, mid)
        high = np.where(meets_target, mid, high)
    forecast = outlook.pace * np.diff(outlook.reached).mean(axis=1).clip(min=0)
    return pd.DataFrame(
        {
            "weekly_demand": forecast,
            "tuned_safety_stock": np.ceil(
                np.maximum(high - forecast * expected_value(lead_weeks), 0)
            ).astype("int64"),
            "tuned_reorder_point": high.astype("int64"),
            "tuned_fill_pct": 100 * fill_rate(high),
            "current_fill_pct": 100 * np.maximum(fill_rate(current_point), 0),
        }
    )


def backtest_reorder_points(
    units: np.ndarray,
    lead_times: LeadTimeHistograms,
    lot_size: np.ndarray,
    point: np.ndarray,
    weeks: int,
) -> pd.DataFrame:
    """Backtest reorder points on the last `weeks` of demand, returning `units`, `fill_pct` and mean `stock`.

    A week's opening stock is the inventory position one lead time earlier, minus the demand since. Weeks within
    the first lead time are excluded because they depend on orders placed under the previous policy.
    """
    demand = units[lead_times.product, units.shape[1] - weeks :]
    lots = lot_size[lead_times.product, None]
    cum_demand = demand.cumsum(axis=1) - demand
    order_week = np.arange(weeks) - np.rint(lead_times.weeks).astype(np.int64)[:, None]
    cum_at_order = np.take_along_axis(cum_demand, order_week.clip(min=0), axis=1)
    opening_stock = (
        point[lead_times.product, None]
        + lots
        - (lots / 2 + cum_at_order) % lots
        - (cum_demand - cum_at_order)
    ).clip(min=0)
    week_count, total_demand, total_filled, total_stock = (
        np.bincount(
            lead_times.product,
            lead_times.share * (values * (order_week >= 0)).sum(axis=1),
            len(lot_size),
        )
        for values in (
            1,
            demand,
            np.minimum(opening_stock, demand),
            (opening_stock - demand).clip(min=0),
        )
    )
    with np.errstate(invalid="ignore"):
        return pd.DataFrame(
            {
                "units": total_demand,
                "fill_pct": 100 * total_filled / total_demand,
                "stock": total_stock / week_count,
            }
        )
