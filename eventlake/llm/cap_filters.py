"""Spherical-cap filters from random product codes.

See Becker, Ducas, Gama and Laarhoven, "New directions in nearest neighbor searching with applications to lattice
sieving" (2016). A filter is a direction, and a vector passes it if their cosine similarity exceeds a threshold
(``bar``). Similar vectors tend to pass the same filters. A code's directions are all sums of one short codeword from
each of three orthogonal blocks, so billions of them can be searched by scoring a few thousand codewords.
"""

import math
from dataclasses import dataclass

import numpy as np

BLOCKS = 3
FILTERS_PER_CODE = 3

# Target average number of unrelated vectors per filter.
OCCUPANCY = 0.1

# Shorter vectors are padded, because low-dimensional caps are too small for neighbours to share.
_MIN_DIMENSION = 48
# Minimum angular radius of a cap, as a multiple of the largest angle between matching vectors.
_MIN_CAP_RADIUS = 1.75
_TRIAL_PAIRS = 2000
_SCORES_PER_BATCH = 250_000


@dataclass(frozen=True)
class CapFilters:
    """Parameters for several independent product codes. Every task derives the same codewords from them."""

    dimension: int
    words: int
    bar: float
    codes: int
    seed: int

    @classmethod
    def design(
        cls,
        num_vectors: int,
        dimension: int,
        threshold: float,
        recall: float,
        seed: int,
    ) -> "CapFilters":
        """Choose filters that keep occupancy low for ``num_vectors`` and achieve ``recall`` at ``threshold``.

        Random codes are isotropic, so their recall is estimated on random pairs at the similarity threshold.
        """
        dimension = BLOCKS * math.ceil(max(dimension, _MIN_DIMENSION) / BLOCKS)
        cosines = np.linspace(1, -1, 20_001)
        cap_fractions = np.cumsum((1 - cosines**2) ** ((dimension - 3) / 2))
        cap_fractions /= cap_fractions[-1]
        min_radius = min(_MIN_CAP_RADIUS * math.acos(threshold), math.radians(85))
        is_large_enough = (cap_fractions >= OCCUPANCY / max(num_vectors, 1000)) & (
            cosines <= math.cos(min_radius)
        )
        cap_index = int(np.argmax(is_large_enough))
        num_codewords = math.ceil(
            (FILTERS_PER_CODE / cap_fractions[cap_index]) ** (1 / BLOCKS)
        )
        recall_per_code = cls(
            dimension, num_codewords, float(cosines[cap_index]), 1, seed
        )._share_caught(threshold)
        num_codes = math.ceil(math.log1p(-recall) / math.log1p(-recall_per_code))
        return cls(dimension, num_codewords, float(cosines[cap_index]), num_codes, seed)

    def codebooks(self) -> list[np.ndarray]:
        """Return one randomly rotated codebook per code, with codewords as columns ordered by block."""
        return [
            self._codebook(np.random.default_rng([self.seed, code]))
            for code in range(self.codes)
        ]

    def decode(
        self, unit_vectors: np.ndarray, codebooks: list[np.ndarray]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of row indices and filter ids, with one entry for each filter a vector passes."""
        rows, filters = [], []
        batch_size = max(1, _SCORES_PER_BATCH // self.words)
        for start in range(0, len(unit_vectors), batch_size):
            for code, codebook in enumerate(codebooks):
                scores = (
                    unit_vectors[start : start + batch_size]
                    @ codebook[: unit_vectors.shape[1]]
                )
                row_ids, direction_ids = self._list_decode(
                    scores.reshape(-1, BLOCKS, self.words)
                )
                rows.append(start + row_ids)
                filters.append(direction_ids * self.codes + code)
        return np.concatenate(rows), np.concatenate(filters)

    def _list_decode(self, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Select codewords block by block, pruning candidates whose best possible score is below the threshold."""
        max_scores = scores.max(axis=2)
        row_ids = np.arange(len(scores))
        direction_ids = np.zeros(len(scores), np.int64)
        slack = max_scores.sum(axis=1) - self.bar
        for block in range(BLOCKS):
            score_gaps = max_scores[row_ids, block, None] - scores[row_ids, block]
            candidates, codeword_ids = np.nonzero(score_gaps <= slack[:, None])
            row_ids = row_ids[candidates]
            direction_ids = direction_ids[candidates] * self.words + codeword_ids
            slack = slack[candidates] - score_gaps[candidates, codeword_ids]
        return row_ids, direction_ids

    def _codebook(self, rng: np.random.Generator) -> np.ndarray:
        block_dim = self.dimension // BLOCKS
        codewords = np.zeros((BLOCKS, self.words, BLOCKS, block_dim))
        for block in range(BLOCKS):
            codewords[block, :, block] = _l2_normalise(
                rng.standard_normal((self.words, block_dim))
            ) / math.sqrt(BLOCKS)
        codewords = codewords.reshape(-1, self.dimension)
        # Random sign flips and Hartley transforms rotate as well as a dense matrix would, at far lower cost.
        for _ in range(3):
            spectrum = np.fft.fft(
                codewords * rng.choice([-1, 1], self.dimension), norm="ortho"
            )
            codewords = spectrum.real - spectrum.imag
        return codewords.T

    def _share_caught(self, cosine: float) -> float:
        rng = np.random.default_rng(self.seed)
        queries, orthogonal = rng.standard_normal((2, _TRIAL_PAIRS, self.dimension))
        queries = _l2_normalise(queries)
        orthogonal = _l2_normalise(
            orthogonal - queries * (orthogonal * queries).sum(axis=1, keepdims=True)
        )
        neighbours = cosine * queries + math.sqrt(1 - cosine**2) * orthogonal
        codebooks = self.codebooks()
        filter_hits = [
            set(zip(*self.decode(vectors, codebooks), strict=True))
            for vectors in (queries, neighbours)
        ]
        return (len({row for row, _ in filter_hits[0] & filter_hits[1]}) + 1) / (
            _TRIAL_PAIRS + 2
        )


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
