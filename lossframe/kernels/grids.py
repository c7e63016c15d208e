"""Loss distributions discretised on uniform grids, and their convolution by fast Fourier transform (FFT)."""

from __future__ import annotations

import heapq
from bisect import bisect_left
from collections.abc import Iterable
from statistics import NormalDist

import numpy as np
import pyarrow as pa

GRID_SCHEMA = "origin double, step double, masses array<double>"
CELLS_SCHEMA = "low double, high double, below double, up_to double"

_POINTS_PER_STDDEV = 32
_MAX_POINTS = 1 << 19

# Up to the max sigma, a loss never clipped at 0 has a stddev below its mean. Below the min, rounding error matters.
_MIN_SHAPE_SIGMA, _MAX_SHAPE_SIGMA = 0.01, 0.83
_REFERENCE_CENTER = 8.0
_MAX_CACHED_SHAPES = 512

# Probability mass trimmed from each tail and added to the outermost retained grid point.
_TAIL_PROBABILITY = 1e-9
_TAIL_Z_SCORE = -NormalDist().inv_cdf(_TAIL_PROBABILITY)

_Z_GRID = np.linspace(-6.5, 8.5, 8_192)
_Z_MASSES = np.exp(-_Z_GRID * _Z_GRID / 2) / np.exp(-_Z_GRID * _Z_GRID / 2).sum()

# Lengths with only small prime factors, for which the FFT is as fast as for powers of two.
_FAST_FFT_LENGTHS = sorted(
    odd << bits
    for odd in (1, 3, 5, 9, 15, 25, 27, 45)
    for bits in range(_MAX_POINTS.bit_length())
)


class Grid:
    """Discrete distribution in which the loss ``origin + i * step`` has probability ``masses[i]``."""

    def __init__(self, origin: float, step: float, masses: np.ndarray):
        self.origin = origin
        self.step = step
        self.masses = masses
        self.values = origin + step * np.arange(len(masses))
        self.mean, self.deviation = _mean_and_stddev(self.values, masses)

    def __lt__(self, other: Grid) -> bool:
        return self.deviation < other.deviation

    def __add__(self, other: Grid) -> Grid:
        """Convolve two independent losses. The step scales with the stddev, so large sums need no extra points."""
        width = (self.values[-1] - self.values[0]) + (
            other.values[-1] - other.values[0]
        )
        step = _choose_step(
            self.mean + other.mean, np.hypot(self.deviation, other.deviation), width
        )
        pmfs = [
            _discretize(grid.values, grid.masses, step)
            for grid in ([self] if other is self else [self, other])
        ]
        n_points = len(pmfs[0]) + len(pmfs[-1]) - 1
        fft_length = _FAST_FFT_LENGTHS[bisect_left(_FAST_FFT_LENGTHS, n_points)]
        spectra = [np.fft.rfft(pmf, fft_length) for pmf in pmfs]
        masses = np.fft.irfft(spectra[0] * spectra[-1], fft_length)[:n_points]
        return _trim_tails(self.origin + other.origin, step, np.maximum(masses, 0))


def lognormal(center: float, sigma: float) -> Grid:
    """Discretise the distribution of max(exp(center + sigma * z) - 1, 0) for a standard normal z."""
    values = np.maximum(np.expm1(center + sigma * _Z_GRID), 0)
    clipped = np.minimum(values, max(np.expm1(center + sigma * _TAIL_Z_SCORE), 0))
    step = _choose_step(*_mean_and_stddev(clipped, _Z_MASSES), np.ptp(clipped))
    return _trim_tails(
        clipped[0] + _Z_MASSES @ (values - clipped),
        step,
        _discretize(clipped, _Z_MASSES, step),
    )


def convolve_power(grid: Grid, n: int) -> Grid:
    """Compute the ``n``-fold convolution of ``grid`` by repeated squaring."""
    parts = [grid] if n & 1 else []
    while n := n >> 1:
        grid += grid
        parts += [grid] if n & 1 else []
    return convolve_grids(parts)


def compute_class_total(
    center: float, sigma: float, n: int, shape_cache: dict[tuple[float, int], Grid]
) -> Grid:
    """Compute the distribution of the sum of ``n`` i.i.d. :func:`lognormal` losses.

    If no loss is clipped at 0 and the standard deviation determines every step, ``center`` only scales and shifts the
    grid. A reference grid in ``shape_cache`` is then reused for all classes with the same ``sigma`` and ``n``.
    """
    if (
        min(center, _REFERENCE_CENTER) + sigma * _Z_GRID[0] <= 0
        or not _MIN_SHAPE_SIGMA <= sigma <= _MAX_SHAPE_SIGMA
    ):
        return convolve_power(lognormal(center, sigma), n)
    if (sigma, n) not in shape_cache:
        if len(shape_cache) >= _MAX_CACHED_SHAPES:
            shape_cache.clear()
        shape_cache[sigma, n] = convolve_power(lognormal(_REFERENCE_CENTER, sigma), n)
    shape = shape_cache[sigma, n]
    scale = np.exp(center - _REFERENCE_CENTER)
    return Grid((shape.origin + n) * scale - n, shape.step * scale, shape.masses)


def convolve_grids(grids: Iterable[Grid]) -> Grid:
    """Convolve all grids, lowest variance first, so that few are resampled at a step that is too coarse for them."""
    heap = sorted(grids)
    while len(heap) > 1:
        heapq.heappush(heap, heapq.heappop(heap) + heapq.heappop(heap))
    return heap[0]


def convolve_classes(
    classes: pa.Table, shape_cache: dict[tuple[float, int], Grid]
) -> pa.Table:
    """Convolve classes from one ``group`` into a grid. Each class has ``n`` claims with a ``center`` and ``sigma``."""
    rows = classes.select(["center", "sigma", "n"]).to_pylist()
    total = convolve_grids(
        compute_class_total(row["center"], row["sigma"], row["n"], shape_cache)
        for row in rows
    )
    grid_columns = {
        "origin": [total.origin],
        "step": [total.step],
        "masses": [total.masses],
    }
    return pa.table({"group": classes["group"][:1], **grid_columns})


def convolve_to_cells(parts: pa.Table) -> pa.Table:
    """Convolve a ``group``'s grids and return one cell per grid point, with the CDF at its lower and upper edges."""
    columns = (
        parts["origin"].to_pylist(),
        parts["step"].to_pylist(),
        [m.values.to_numpy() for m in parts["masses"]],
    )
    total = convolve_grids(map(Grid, *columns))
    cdf = np.append(total.masses.cumsum()[:-1].clip(max=1), 1)
    edges = {
        "low": (total.values - total.step / 2).clip(0),
        "high": total.values + total.step / 2,
    }
    group = pa.repeat(parts["group"][0], len(cdf))
    return pa.table(
        {"group": group, **edges, "below": np.append(0, cdf[:-1]), "up_to": cdf}
    )


def _mean_and_stddev(values: np.ndarray, masses: np.ndarray) -> tuple[float, float]:
    mean = masses @ values
    return mean, np.sqrt(masses @ np.square(values - mean))


def _choose_step(mean: float, stddev: float, width: float) -> float:
    """Choose the grid step. A heavy tail can make the stddev far exceed most outcomes; the mean is then used."""
    return (
        max(min(stddev, mean) / _POINTS_PER_STDDEV, width / _MAX_POINTS)
        if width
        else 0.0
    )


def _discretize(values: np.ndarray, masses: np.ndarray, step: float) -> np.ndarray:
    """Bin ascending values linearly, splitting each mass between its two adjacent grid points to preserve the mean."""
    if not step:
        return np.ones(1)
    positions = (values - values[0]) / step
    lower_indices = positions.astype(np.int64)
    upper_masses = np.bincount(lower_indices, masses * (positions - lower_indices))
    pmf = np.bincount(lower_indices, masses, len(upper_masses) + 1)
    pmf[:-1] -= upper_masses
    pmf[1:] += upper_masses
    return pmf


def _trim_tails(origin: float, step: float, masses: np.ndarray) -> Grid:
    """Trim both tails and shift to preserve the mean, whose error would otherwise scale with the number of claims."""
    masses = masses / masses.sum()
    cdf = masses.cumsum()
    first, last = cdf.searchsorted([_TAIL_PROBABILITY, 1 - _TAIL_PROBABILITY])
    trimmed_cdf = np.concatenate([[0], cdf[first:last], [1]])
    trimmed_pmf = trimmed_cdf[1:] - trimmed_cdf[:-1]
    return Grid(
        origin
        + step
        * (masses @ np.arange(len(masses)) - trimmed_pmf @ np.arange(len(trimmed_pmf))),
        step,
        trimmed_pmf,
    )
