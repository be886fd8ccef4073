"""Hilbert curves over shifted, low-dimensional projections of a vector space."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_KEY_BITS = 62
_MAX_BITS_PER_AXIS = 30
_INLIER_FRACTION = 0.99
# A row is an outlier if its distance from the median exceeds this multiple of the inlier radius.
_OUTLIER_FACTOR = 4


@dataclass(frozen=True)
class HilbertCurve:
    """Maps vectors into the unit cube with ``vector @ projection + shift``, then to Hilbert curve indices."""

    projection: np.ndarray
    shift: np.ndarray

    @classmethod
    def fit(
        cls, sample: np.ndarray, num_axes: int, rng: np.random.Generator
    ) -> HilbertCurve:
        """Fit a random orthogonal projection biased towards the sample's high-variance directions, with a random shift.

        The sample spans half the cube's width, so each curve's major discontinuities split it in different places.
        Outliers are excluded from the fit, since a single one could collapse all other rows into one cell; they are
        clipped to the cube's faces.
        """
        sample = _remove_outliers(sample)
        centre = sample.mean(axis=0)
        centred = sample - centre
        random_directions = rng.standard_normal(
            (len(centre), min(num_axes, len(centre)))
        )
        directions = np.linalg.qr(centred.T @ (centred @ random_directions)).Q
        projection = directions / (4 * np.abs(centred @ directions).max() or 1)
        return cls(
            projection,
            rng.uniform(0.25, 0.75, projection.shape[1]) - centre @ projection,
        )

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        bits = min(_KEY_BITS // len(self.shift), _MAX_BITS_PER_AXIS)
        coords = np.clip(
            (vectors @ self.projection + self.shift) * 2**bits, 0, 2**bits - 1
        )
        return compute_hilbert_keys(coords.astype(np.int64), bits)


def compute_hilbert_keys(coords: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of grid coordinates. Coordinates must be below ``2**bits``.

    See Skilling, "Programming the Hilbert curve" (2004).
    """
    axes = coords.T.copy()
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_bit_set = (axis >> level) & 1 == 1
            swap_mask = np.where(is_bit_set, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_bit_set, low_mask, swap_mask)
            axis ^= swap_mask
    # The interleaved bits are now the Gray code of the key.
    keys, bit = np.zeros((2, len(coords)), np.int64)
    for level in reversed(range(bits)):
        for axis in axes:
            bit ^= (axis >> level) & 1
            keys = (keys << 1) | bit
    return keys


def _remove_outliers(sample: np.ndarray) -> np.ndarray:
    """Drop outliers, computing the cutoff on distinct rows so a heavily duplicated row cannot exclude all the others."""
    distinct = np.unique(sample, axis=0)
    median = np.median(distinct, axis=0)
    inlier_radius = np.quantile(
        np.abs(distinct - median).max(axis=1), _INLIER_FRACTION, method="higher"
    )
    return sample[
        np.abs(sample - median).max(axis=1) <= _OUTLIER_FACTOR * inlier_radius
    ]
