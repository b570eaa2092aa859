"""Cube method sampling (Deville and Tillé, 2004), balanced on word and document totals.

Each unit has an inclusion probability. The flight phase moves the probabilities in a random walk
that preserves both expected totals, until nearly all are 0 or 1. Each step preserves every unit's
probability in expectation. The landing phase then resolves the few remaining units jointly.
"""

import numpy as np

LANDING_UNITS = 12
_EPSILON = 1e-9


def is_undecided(probs: np.ndarray) -> np.ndarray:
    """Return a mask of the units whose inclusion probability is strictly between 0 and 1."""
    return (probs > 0) & (probs < 1)


def run_flight_phase(
    sizes: np.ndarray, probs: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Return probabilities with the same expected totals and at most `LANDING_UNITS` undecided.

    Three units are enough for a direction in the null space of two constraints, so many disjoint
    triples are updated at once. The largest units and a log-spaced selection of smaller ones are
    reserved so that the landing phase can make both coarse and fine adjustments.
    """
    probs = probs.copy()
    units = np.argsort(-sizes, kind="stable")
    units = units[is_undecided(probs[units])]
    units = np.delete(units, _log_spaced_ranks(len(units), LANDING_UNITS - 2))
    while num_triples := len(units := units[is_undecided(probs[units])]) // 3:
        triples = units[: 3 * num_triples].reshape(num_triples, 3)
        direction = (
            np.roll(sizes[triples], 1, 1) - np.roll(sizes[triples], -1, 1)
        ).astype(float)
        direction[~direction.any(axis=1)] = (1, -1, 0)
        forward = _max_step_size(probs[triples], direction)
        backward = _max_step_size(probs[triples], -direction)
        step = np.where(
            rng.random(num_triples) * (forward + backward) < backward,
            forward,
            -backward,
        )
        updated = probs[triples] + step[:, None] * direction
        probs[triples] = np.where(
            abs(updated - updated.round()) < _EPSILON, updated.round(), updated
        )
    return probs


def land(
    sizes: np.ndarray, probs: np.ndarray, tolerance: float, rng: np.random.Generator
) -> np.ndarray:
    """Run the landing phase, resolving the remaining undecided units by enumerating all outcomes.

    Keep the outcomes whose word count error is within `tolerance`, or the closest ones if none
    qualify. Of those, keep the outcomes with the smallest document count error and sample one,
    weighted by likelihood.
    """
    units = np.flatnonzero(is_undecided(probs))
    outcomes = np.arange(2 ** len(units))[:, None] >> np.arange(len(units)) & 1
    word_count_error = abs((outcomes - probs[units]) @ sizes[units])
    outcomes = outcomes[
        word_count_error <= max(tolerance, word_count_error.min() + _EPSILON)
    ]
    doc_count_error = np.floor(abs((outcomes - probs[units]).sum(axis=1)) + _EPSILON)
    outcomes = outcomes[doc_count_error == doc_count_error.min()]
    likelihood = np.where(outcomes, probs[units], 1 - probs[units]).prod(axis=1)
    probs = probs.copy()
    probs[units] = outcomes[rng.choice(len(outcomes), p=likelihood / likelihood.sum())]
    return probs


def _log_spaced_ranks(size: int, num_ranks: int) -> np.ndarray:
    """Return up to `num_ranks` distinct, roughly log-spaced ranks below `size`, starting at 0."""
    if size <= num_ranks:
        return np.arange(size)
    return np.arange(num_ranks) + np.geomspace(0.1, size - num_ranks, num_ranks).astype(
        int
    )


def _max_step_size(probs: np.ndarray, direction: np.ndarray) -> np.ndarray:
    """Return each triple's maximum step along `direction` before a probability reaches 0 or 1."""
    distance = np.where(direction > 0, 1 - probs, probs)
    step_limits = np.full(probs.shape, np.inf)
    return np.divide(
        distance, abs(direction), out=step_limits, where=direction != 0
    ).min(axis=1)
