"""Built-in univariate forecasting models. Any function with the ``Solver`` signature can be used instead."""

from collections.abc import Callable
from itertools import product

import numpy as np

# (history, season length, horizon) -> the next ``horizon`` values. May raise if the fit fails.
Solver = Callable[[np.ndarray, int, int], np.ndarray]

_LEVEL_RATES = (0.01, 0.04, 0.15, 0.5)
_SEASON_RATES = (0.0, 0.1, 0.3)


def naive(history: np.ndarray, season: int, horizon: int) -> np.ndarray:
    """Repeat the last value."""
    return np.full(horizon, history[-1])


def drift(history: np.ndarray, season: int, horizon: int) -> np.ndarray:
    """Extrapolate the line through the first and last values."""
    return history[-1] + np.diff(history).mean() * np.arange(1, horizon + 1)


def seasonal_naive(history: np.ndarray, season: int, horizon: int) -> np.ndarray:
    """Repeat the last season."""
    return np.resize(history[-season:], horizon)


def seasonal_median(history: np.ndarray, season: int, horizon: int) -> np.ndarray:
    """Forecast the median of each phase over recent seasons, which is robust to occasional days with no activity."""
    cycles = min(max(3, 63 // season), len(history) // season)
    return np.resize(
        np.median(
            history[len(history) - cycles * season :].reshape(cycles, season), axis=0
        ),
        horizon,
    )


def _seasonal_profile(history: np.ndarray, season: int, horizon: int) -> np.ndarray:
    """Return each phase's mean deviation from the overall mean, tiled over the history and horizon."""
    if len(history) < 2 * season:
        raise ValueError("fewer than two seasons")
    phase = np.arange(len(history)) % season
    return np.resize(
        np.bincount(phase, history - history.mean()) / np.bincount(phase),
        len(history) + horizon,
    )


def _smooth(
    values: np.ndarray, season: int, horizon: int, season_rates: tuple[float, ...]
) -> tuple[np.ndarray, float]:
    """Fit additive exponential smoothing by minimising one-step error, and return the forecast and level rate.

    The series is the convolution of its one-step errors with weights determined by the smoothing rates,
    so one damped FFT deconvolution recovers the errors for all rates without looping over time.
    """
    length = len(values)
    initial_level = values[: max(season, 28)].mean()
    lags = np.arange(length + horizon)
    rates = np.array(list(product(_LEVEL_RATES, season_rates)))
    weights = np.where(
        lags == 0, 1.0, rates[:, :1] + rates[:, 1:] * (lags % season == 0)
    )
    fft_size = 2 ** length.bit_length()
    damping = 1e-8 ** (lags[:length] / fft_size)
    spectrum = np.fft.rfft((values - initial_level) * damping, fft_size) / np.fft.rfft(
        weights[:, :length] * damping, fft_size
    )
    errors = np.fft.irfft(spectrum, fft_size)[:, :length] / damping
    best_index = (errors**2).sum(axis=1).argmin()
    return (
        initial_level
        + np.convolve(weights[best_index, 1:], errors[best_index], "valid"),
        rates[best_index, 0],
    )


def ets(history: np.ndarray, season: int, horizon: int) -> np.ndarray:
    """Forecast using exponential smoothing with additive level and seasonal components."""
    profile = _seasonal_profile(history, season, horizon)
    return (
        _smooth(history - profile[:-horizon], season, horizon, _SEASON_RATES)[0]
        + profile[-horizon:]
    )


def theta(history: np.ndarray, season: int, horizon: int) -> np.ndarray:
    """Apply simple exponential smoothing plus half the linear trend (Hyndman and Billah, 2003), with fixed seasonality."""
    profile = _seasonal_profile(history, season, horizon)
    adjusted = history - profile[:-horizon]
    level, rate = _smooth(adjusted, season, horizon, (0.0,))
    slope = np.polyfit(np.arange(len(history)), adjusted, 1)[0]
    return (
        level
        + slope / 2 * (np.arange(horizon) + (1 - (1 - rate) ** len(history)) / rate)
        + profile[-horizon:]
    )


def croston(history: np.ndarray, season: int, horizon: int) -> np.ndarray:
    """Forecast intermittent demand as the smoothed non-zero demand divided by the smoothed inter-demand interval."""
    nonzero_indices = np.flatnonzero(history)
    if not len(nonzero_indices):
        return np.zeros(horizon)
    weights = 0.9 ** np.arange(len(nonzero_indices))[::-1]
    return np.full(
        horizon,
        weights
        @ history[nonzero_indices]
        / (weights @ np.diff(nonzero_indices, prepend=-1)),
    )


def autoregression(history: np.ndarray, season: int, horizon: int) -> np.ndarray:
    """Forecast with a least-squares seasonal autoregression, differencing the series if it appears non-stationary."""
    needs_differencing = np.diff(history).var() < 0.1 * history.var()
    values = np.diff(history) if needs_differencing else history
    lags = np.unique([1, 2, 3, season, season + 1, 2 * season])
    train_indices = np.arange(lags[-1], len(values))
    if len(train_indices) < 3 * len(lags):
        raise ValueError("too short for its lags")
    demeaned = np.concatenate([values - values.mean(), np.zeros(horizon)])
    coefficients = np.linalg.lstsq(
        demeaned[train_indices[:, None] - lags], demeaned[train_indices]
    )[0]
    for t in range(len(values), len(demeaned)):
        demeaned[t] = demeaned[t - lags] @ coefficients
    forecast = demeaned[len(values) :] + values.mean()
    return history[-1] + forecast.cumsum() if needs_differencing else forecast


SOLVERS: dict[str, Solver] = {
    # Represents the ARIMA family in model selection, although it has no moving-average term.
    "arima": autoregression,
    "autoregression": autoregression,
    "croston": croston,
    "drift": drift,
    "ets": ets,
    "naive": naive,
    "seasonal_median": seasonal_median,
    "seasonal_naive": seasonal_naive,
    "theta": theta,
}
