"""Monte Carlo simulation of claim losses with normally distributed errors on the log scale.

Each claim has its own random number generator, seeded by its ``stream`` value. Its draws are therefore independent
of partitioning, other rows and task retries.
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa


def draw_standard_normals(seed: int, trials: int) -> np.ndarray:
    return np.random.Generator(np.random.SFC64(seed % 2**64)).standard_normal(trials)


def log_to_dollars(log_losses: np.ndarray) -> np.ndarray:
    """Compute max(exp(x) - 1, 0) in place."""
    np.exp(log_losses, out=log_losses)
    log_losses -= 1
    return np.maximum(log_losses, 0, out=log_losses)


def simulate_claim_losses(
    seeds: pa.Array, centers: pa.Array, sigmas: pa.Array, trials: int
) -> Iterator[np.ndarray]:
    """Yield an array for each claim with its simulated loss in every trial."""
    for seed, center, sigma in zip(
        seeds.to_pylist(), centers.to_pylist(), sigmas.to_pylist()
    ):
        yield log_to_dollars(center + sigma * draw_standard_normals(seed, trials))


def loss_percentiles(
    seeds: pa.Array,
    centers: pa.Array,
    sigmas: pa.Array,
    trials: int,
    percentiles: Sequence[float],
) -> pa.ListArray:
    values = [
        np.percentile(losses, percentiles)
        for losses in simulate_claim_losses(seeds, centers, sigmas, trials)
    ]
    return pa.array(values, pa.list_(pa.float64()))


def scenario_rows(
    batches: Iterable[pa.RecordBatch], trials: int
) -> Iterator[pa.RecordBatch]:
    """Expand (claim, stream, center, sigma) into (claim, trial, amount), holding one claim in memory at a time."""
    trial_ids = np.arange(1, trials + 1)
    for batch in batches:
        for i, losses in enumerate(
            simulate_claim_losses(
                batch["stream"], batch["center"], batch["sigma"], trials
            )
        ):
            yield pa.record_batch(
                {
                    "claim": pa.repeat(batch["claim"][i], trials),
                    "trial": trial_ids,
                    "amount": losses,
                }
            )


def partial_totals(
    batches: Iterable[pa.RecordBatch],
    schema: pa.Schema,
    trials: int,
    correlations: Sequence[float],
    shared_stream: int,
) -> Iterator[pa.RecordBatch]:
    """Aggregate (group, stream, center, sigma) rows, sorted by group, into (group, correlation, n_claims, totals).

    Correlated errors follow a one-factor model: each combines an idiosyncratic draw with a factor common to all claims.
    """
    rho = np.array(correlations, float)[:, np.newaxis]
    systematic_error = np.sqrt(rho) * draw_standard_normals(shared_stream, trials)
    idiosyncratic_scale = np.sqrt(1 - rho)
    rows = (row for batch in batches for row in batch.to_pylist())
    for group, claims in groupby(rows, key=itemgetter("group")):
        totals, n_claims = np.zeros((len(rho), trials)), 0
        for claim in claims:
            errors = (
                idiosyncratic_scale * draw_standard_normals(claim["stream"], trials)
                + systematic_error
            )
            totals += log_to_dollars(claim["sigma"] * errors + claim["center"])
            n_claims += 1
        yield pa.record_batch(
            [[group] * len(rho), rho[:, 0], [n_claims] * len(rho), list(totals)],
            schema=schema,
        )


def merged_totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum the partial totals of a single group, one batch at a time."""
    totals, n_claims = 0.0, 0
    for batch in batches:
        totals = totals + batch["totals"].flatten().to_numpy().reshape(
            len(batch), -1
        ).sum(axis=0)
        n_claims += batch["n_claims"].to_numpy().sum()
    key = {name: batch[name][:1] for name in ("group", "correlation")}
    yield pa.record_batch(
        {
            **key,
            "n_claims": [n_claims],
            "totals": pa.array([totals], batch["totals"].type),
        }
    )
