"""Near copies among documents that are held together: MinHash signatures of their word shingles."""

from __future__ import annotations

import numpy as np

_VALUES = 128
_BAND = 4  # values that two signatures share in a row to be compared: at a similarity of 0.8, fewer than 1 of 10 million pairs share none of the 32 bands
_ALIKE = 0.7  # share of equal values; at a similarity of 0.8, about 1 of 400 pairs has fewer
_rng = np.random.default_rng(7)
_MASKS, _FACTORS = _rng.integers(0, 1 << 32, (2, _VALUES), np.uint32)
_FACTORS |= np.uint32(1)


def signature(hashes: np.ndarray) -> bytes | None:
    """128 bytes for the hashes of a text's shingles; two texts share about as large a part of them as of their shingles.  None without shingles."""
    if not len(hashes):
        return None
    low, least = hashes.astype(np.uint32), np.full(_VALUES, 0xFFFFFFFF, np.uint32)
    for at in range(0, len(low), 1 << 12):
        least = np.minimum(least, ((low[at : at + (1 << 12), None] ^ _MASKS) * _FACTORS).min(axis=0))
    return ((least * np.uint32(2_654_435_761)) >> np.uint32(24)).astype(np.uint8).tobytes()


def links(signatures: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """Links between the places of near copies: as few as keep them connected."""
    known = np.array([at for at, own in enumerate(signatures) if own is not None], np.int64)
    if not len(known):
        return known, known
    places: dict[bytes, int] = {}
    a, b = [known], [np.array([places.setdefault(signatures[at], at) for at in known.tolist()], np.int64)]
    first = np.array(list(places.values()), np.int64)
    values = np.frombuffer(b"".join(places), np.uint8).reshape(len(first), _VALUES)
    for band in values.view(f"<u{_BAND}").T:
        order = np.argsort(band, kind="stable")
        starts = np.flatnonzero(np.concatenate(([True], np.diff(band[order]) != 0, [True])))
        for start, size in zip(starts, np.diff(starts), strict=False):
            left = order[start : start + size]
            while len(left) > 1:  # what is reached is compared with all that is left, then leaves as well
                wave, left = [left[0]], left[1:]
                while wave and len(left):
                    row = wave.pop()
                    near = (values[left] == values[row]).mean(axis=1) >= _ALIKE
                    reached = left[near]
                    a.append(first[reached])
                    b.append(np.full(len(reached), first[row]))
                    wave.extend(reached.tolist())
                    left = left[~near]
    return np.concatenate(a), np.concatenate(b)
