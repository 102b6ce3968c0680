"""SuperMinHash signatures: the share of equal places in two signatures estimates the Jaccard similarity of their sets.

Each element visits the places of the signature in an order of its own and offers one random value per
visit, the `j`-th from `[j, j + 1)`; every place keeps the smallest offer. As an element visits each place
once, the places depend on each other in a way that makes the estimate vary less than independent hash
functions would. Once all places are taken, later visits offer only larger values, so a set stops early:
large sets after one or two visits per element.
"""

from __future__ import annotations

import numpy as np

from scrubframe.llm.shingles import mix64

_FREE = np.uint64(0xFFFFFFFFFFFFFFFF)
_STEP = np.uint64(0x9E3779B97F4A7C15)
# An offer is the number of the visit, then 56 random bits.
_VISIT_SHIFT, _RANDOM_SHIFT = np.uint64(56), np.uint64(8)


def signatures(sets: list[np.ndarray], places: int) -> np.ndarray:
    """One row of `places` (255 at most) 64-bit values per set of 64-bit hashes; sets may be empty."""
    out = np.full((len(sets), places), _FREE)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    element = np.concatenate([np.zeros(0, np.uint64), *sets])
    order = None
    for visit in range(places):
        if not len(element):
            break
        element = mix64(element + _STEP)
        picked = visit + (mix64(element ^ _STEP) % np.uint64(places - visit)).astype(np.int64)
        if visit:
            row = np.arange(len(element))
            place = order[row, picked]
            order[row, picked] = order[:, visit]
        else:
            place = picked
        offer = (np.uint64(visit) << _VISIT_SHIFT) | (element >> _RANDOM_SHIFT)
        np.minimum.at(out.reshape(-1), owner * places + place, offer)
        going = (out == _FREE).any(axis=1)[owner]
        element, owner = element[going], owner[going]
        if visit:
            order = order[going]
        else:
            # The place visited first has changed places with the first one.
            order = np.tile(np.arange(places, dtype=np.uint8), (len(element), 1))
            order[np.arange(len(element)), picked[going]] = 0
    return out


def band_keys(rows: np.ndarray, bands: int) -> np.ndarray:
    """A 64-bit key for each of `bands` equal parts of every signature; equal parts have equal keys."""
    parts = rows.reshape(len(rows), bands, -1)
    key = np.broadcast_to(np.arange(1, bands + 1, dtype=np.uint64) * _STEP, parts.shape[:2])
    for i in range(parts.shape[2]):
        key = mix64(key ^ parts[:, :, i]) + _STEP
    return key
