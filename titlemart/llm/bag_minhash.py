"""BagMinHash signatures (Ertl, 2018) over count-weighted word shingles.

Each element has one rate-1 Poisson process per unit of weight, and each arrival is assigned to a
random signature component. A component stores the earliest arrival time among the bag's units, so
the probability that two bags match on a component is exactly their weighted Jaccard similarity.

Weight units are never enumerated. They form a tree of intervals with roots (0, 1], (1, 2], (2, 4]
and so on. Each interval has one process whose rate equals its length, and is split only if its next
arrival is within the time horizon. The computation is vectorized across all bags in a batch.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from titlemart.llm.arrays import SPLITMIX_GAMMA, random_bits, enumerate_runs, mix64
from titlemart.llm.words import TokenizedTexts

# With this margin, about one bag in twelve has an unfilled component and needs a longer horizon.
HORIZON_MARGIN = 2.5


class Bags(NamedTuple):
    """Flattened weighted sets, with a bag index, 64-bit element and integer weight per entry."""

    count: int
    bag: np.ndarray
    element: np.ndarray
    weight: np.ndarray

    def totals(self) -> np.ndarray:
        """Return the total weight of each bag."""
        return np.bincount(self.bag, self.weight, self.count).astype(np.int64)

    def units(self) -> np.ndarray:
        """Expand each bag into one distinct hash per weight unit, preserving overlap of bags."""
        entry_idx, unit_idx = enumerate_runs(self.weight)
        return random_bits(self.element[entry_idx], unit_idx)


class _PoissonProcesses(NamedTuple):
    """Poisson processes over intervals of ``span`` units; the bag holds the first ``covered``."""

    bag: np.ndarray
    seed: np.ndarray
    span: np.ndarray
    covered: np.ndarray
    time: np.ndarray

    def where(self, mask: np.ndarray) -> _PoissonProcesses:
        indices = np.flatnonzero(mask)
        return _PoissonProcesses(*(field[indices] for field in self))


def build_shingle_bags(texts: pa.Array, shingle_size: int) -> Bags:
    """Count word shingles per text. A text too short for a shingle yields one, or none if empty."""
    words = TokenizedTexts(texts)
    text_idx, position = enumerate_runs(words.counts)
    # Zero-pad each text so that shingles do not cross text boundaries.
    padded_idx = np.arange(len(text_idx)) + text_idx * shingle_size
    padded = np.zeros(len(text_idx) + (len(texts) + 1) * shingle_size, np.uint64)
    padded[padded_idx] = words.hashes()
    rolling_hashes = np.zeros(len(padded) - shingle_size, np.uint64)
    for offset in range(shingle_size):
        rolling_hashes *= SPLITMIX_GAMMA
        rolling_hashes += padded[offset : offset - shingle_size]
    is_valid = position <= np.maximum(words.counts - shingle_size, 0)[text_idx]
    text_idx = text_idx[is_valid]
    shingles = mix64(rolling_hashes[padded_idx[is_valid]])

    for text_shingles in np.split(shingles, np.flatnonzero(np.diff(text_idx)) + 1):
        text_shingles.sort()
    is_first = np.ones(len(text_idx), bool)
    is_first[1:] = (shingles[1:] != shingles[:-1]) | (text_idx[1:] != text_idx[:-1])
    starts = np.flatnonzero(is_first)
    return Bags(
        len(texts),
        text_idx[starts],
        shingles[starts],
        np.diff(starts, append=len(text_idx)),
    )


def compute_signatures(bags: Bags, num_components: int) -> np.ndarray:
    """Return ``num_components`` earliest arrival times per bag, all infinite for an empty bag.

    The horizon only limits how far each pass searches; it does not affect the result.
    """
    earliest = np.full((bags.count, num_components), np.inf)
    horizon = (
        num_components
        * (np.log(num_components) + HORIZON_MARGIN)
        / np.maximum(bags.totals(), 1)
    )
    pending = _init_root_processes(bags)
    while len(pending.bag):
        active = pending.where(pending.time <= horizon[pending.bag])
        while len(active.bag):
            _update_signatures(active.where(active.span == 1), horizon, earliest)
            active = _split_processes(active.where(active.span > 1))
            active = active.where(
                (active.covered > 0) & (active.time <= horizon[active.bag])
            )
        pending = pending.where((earliest.max(axis=1) > horizon)[pending.bag])
        horizon *= 2
    return earliest


def compute_band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Hash each LSH band of each signature to a 64-bit key."""
    num_rows, num_components = signatures.shape
    hashes = random_bits(signatures.view(np.uint64), np.arange(num_components))
    return (
        hashes.reshape(num_rows, num_bands, num_components // num_bands)
        .sum(axis=2)
        .view(np.int64)
    )


def _sample_exponential(bits: np.ndarray) -> np.ndarray:
    return -np.log(((bits >> 12).view(np.int64) + 0.5) * 2.0**-52)


def _init_root_processes(bags: Bags) -> _PoissonProcesses:
    _, max_interval_idx = np.frexp(bags.weight - 1)
    entry_idx, interval_idx = enumerate_runs(max_interval_idx + 1)
    lower_bound = (1 << interval_idx) >> 1
    span = np.maximum(lower_bound, 1)
    seed = random_bits(bags.element[entry_idx], interval_idx + 1)
    covered = bags.weight[entry_idx] - lower_bound
    return _PoissonProcesses(
        bags.bag[entry_idx], seed, span, covered, _sample_exponential(seed) / span
    )


def _split_processes(parents: _PoissonProcesses) -> _PoissonProcesses:
    """Bisect each interval: one child inherits the next arrival, the other samples a later one."""
    bag, seed, span, covered, time = (np.repeat(field, 2) for field in parents)
    child_idx = np.arange(len(bag)) % 2
    inherits_arrival = random_bits(seed, 1) >> 63 == child_idx
    seed = random_bits(seed, 2 + child_idx)
    span = span // 2
    time = np.where(inherits_arrival, time, time + _sample_exponential(seed) / span)
    return _PoissonProcesses(bag, seed, span, covered - child_idx * span, time)


def _update_signatures(
    leaves: _PoissonProcesses, horizon: np.ndarray, earliest: np.ndarray
) -> None:
    """Update ``earliest`` in place with leaf arrivals up to the horizon, in growing batches."""
    num_components, num_sampled = earliest.shape[1], 0
    while len(leaves.bag):
        steps = 2 * np.arange(num_sampled, num_sampled + 1 + num_sampled // 2)[:, None]
        times = np.vstack(
            [leaves.time, _sample_exponential(random_bits(leaves.seed, steps + 1))]
        ).cumsum(axis=0)
        component_idx = (
            (random_bits(leaves.seed, steps + 2) >> 32).view(np.int64) * num_components
        ) >> 32
        flat_idx = leaves.bag * num_components + component_idx
        np.minimum.at(earliest.ravel(), flat_idx.ravel(), times[:-1].ravel())
        leaves = leaves._replace(time=times[-1]).where(times[-1] <= horizon[leaves.bag])
        num_sampled += len(steps)
