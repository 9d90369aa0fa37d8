"""Product quantizers, and an inverted multi-index over unit vectors built from two of them.

The coarse quantizer has one codebook for each half of a vector, and each pair of codewords
identifies an inverted list (Babenko and Lempitsky, 2012). A few thousand codewords therefore
address millions of lists, which keeps lists short as the table grows. The fine quantizer encodes
the residual from the list centroid, using one byte per subspace (Jégou, Douze and Schmid, 2011).
"""

from dataclasses import dataclass, replace
from math import acos, ceil, pi, sqrt
from typing import Self

import numpy as np

SAMPLES_PER_CODEWORD = 32
PQ_CODEBOOK_SIZE = 256
# Fixed-point representation of 1.0. Lookup tables use int16, which sums 3x faster than floats.
DISTANCE_SCALE = 1 << 12

_SUBSPACE_DIM = 6
_TRAINING_ITERATIONS = 6
_MAX_VALUES_PER_CHUNK = 1 << 20
_CALIBRATION_PAIRS = 2048
_CALIBRATION_NEIGHBOURS = 4
_MAX_GROUP_SIZE_WITHOUT_HUB = 3
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class ProductQuantizer:
    """One codebook per subspace, stored as an array of shape (subspaces, codewords, components)."""

    codebooks: np.ndarray
    dimensions: int

    @classmethod
    def fit(cls, sample: np.ndarray, num_subspaces: int, num_codewords: int) -> Self:
        """Run Lloyd's k-means in each subspace, initialized from the first sample vectors."""
        subvectors = _split_into_subspaces(sample, num_subspaces)
        quantizer = cls(subvectors[:, :num_codewords].copy(), sample.shape[1])
        for _ in range(_TRAINING_ITERATIONS):
            for codebook, points, codes in zip(
                quantizer.codebooks, subvectors, quantizer.encode(sample).T
            ):
                cluster_sizes = np.bincount(codes, minlength=len(codebook))[:, None]
                sums = np.stack(
                    [
                        np.bincount(codes, component, len(codebook))
                        for component in points.T
                    ],
                    1,
                )
                np.divide(
                    sums,
                    cluster_sizes,
                    out=codebook,
                    where=cluster_sizes > 0,
                    casting="unsafe",
                )
        return quantizer

    @property
    def rows_at_once(self) -> int:
        """Number of vectors per chunk that keeps the distance array within a few megabytes."""
        num_subspaces, num_codewords, _ = self.codebooks.shape
        return max(_MAX_VALUES_PER_CHUNK // (num_subspaces * num_codewords), 1)

    def distances(self, vectors: np.ndarray) -> np.ndarray:
        """Return squared distances to each codeword, with shape (subspaces, vectors, codewords)."""
        subvectors = _split_into_subspaces(vectors, len(self.codebooks))
        distances = (-2 * subvectors) @ self.codebooks.transpose(0, 2, 1)
        distances += np.square(self.codebooks).sum(axis=2)[:, None, :]
        distances += np.square(subvectors).sum(axis=2)[:, :, None]
        return distances

    def products(self, vectors: np.ndarray) -> np.ndarray:
        """Return inner products with each codeword, with shape (subspaces, codewords, vectors)."""
        return self.codebooks @ _split_into_subspaces(
            vectors, len(self.codebooks)
        ).transpose(0, 2, 1)

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        """Return the index of each vector's nearest codeword in every subspace."""
        chunks = _split_into_chunks(vectors, self.rows_at_once)
        return np.concatenate(
            [self.distances(chunk).argmin(axis=2).T for chunk in chunks]
        )

    def decode(self, codes: np.ndarray) -> np.ndarray:
        """Reconstruct approximate vectors from their codes."""
        codewords = self.codebooks[np.arange(len(self.codebooks)), codes]
        return codewords.reshape(len(codes), -1)[:, : self.dimensions]


@dataclass(frozen=True)
class InvertedIndex:
    """Coarse and fine quantizers, hubs (large-cluster centroids) and the lists-to-probe count."""

    coarse: ProductQuantizer
    fine: ProductQuantizer
    hubs: np.ndarray
    min_cosine: float
    probes: int = 1

    @classmethod
    def fit(
        cls,
        sample: np.ndarray,
        num_codewords: int,
        min_cosine: float,
        recall: float,
        hub_share: float = 1,
    ) -> Self:
        """Fit an index with up to ``num_codewords ** 2`` lists to a shuffled unit-vector sample.

        ``probes`` is set to the smallest value that achieves ``recall`` on worst-case pairs, whose
        cosine similarity is exactly ``min_cosine``. It is calibrated on held-out vectors. Each
        near-duplicate cluster larger than the fraction ``hub_share`` of the sample gets a hub at
        its centroid.
        """
        representatives = _find_first_near_duplicates(
            sample.astype(np.float32), min_cosine
        )
        hubs = _compute_centroids(
            sample,
            representatives,
            max(hub_share * len(sample), _MAX_GROUP_SIZE_WITHOUT_HUB),
        )
        # Deduplicate first: many codewords in one cluster would split it over more lists than are probed.
        sample = sample[representatives == np.arange(len(sample))].astype(np.float32)
        holdout = sample[-min(ceil(len(sample) / 4), _CALIBRATION_PAIRS) :]
        train = sample[: max(len(sample) - len(holdout), 1)]
        coarse = ProductQuantizer.fit(
            train, 2, min(num_codewords, ceil(len(train) / SAMPLES_PER_CODEWORD))
        )
        fine_train = train[: PQ_CODEBOOK_SIZE * SAMPLES_PER_CODEWORD]
        residuals = fine_train - coarse.decode(coarse.encode(fine_train))
        fine = ProductQuantizer.fit(
            residuals, ceil(sample.shape[1] / _SUBSPACE_DIM), PQ_CODEBOOK_SIZE
        )
        index = cls(coarse, fine, hubs, min_cosine)
        return replace(
            index,
            probes=index._probes_for(
                *_generate_calibration_pairs(holdout, min_cosine), recall
            ),
        )

    def nearest_lists(self, vectors: np.ndarray, num_lists: int) -> np.ndarray:
        """Return the IDs of each vector's ``num_lists`` nearest lists, its assigned list first."""
        num_codewords = self.coarse.codebooks.shape[1]
        # The list formed by the i-th and j-th nearest codewords is at best the (i * j)-th nearest.
        ranks = np.arange(1, min(num_codewords, num_lists) + 1)
        ranks = np.nonzero(np.outer(ranks, ranks) <= num_lists)
        nearest = []
        for chunk in _split_into_chunks(vectors, self.coarse.rows_at_once):
            list_ids = distances = 0
            for codeword_distances, rank in zip(self.coarse.distances(chunk), ranks):
                codeword_ids = _argsort_by_distance(codeword_distances)[:, rank]
                list_ids = list_ids * num_codewords + codeword_ids
                distances = distances + np.take_along_axis(
                    codeword_distances, codeword_ids, axis=1
                )
            nearest.append(
                np.take_along_axis(
                    list_ids, _argsort_by_distance(distances)[:, :num_lists], axis=1
                )
            )
        return np.concatenate(nearest)

    def residuals(self, vectors: np.ndarray, list_ids: np.ndarray) -> np.ndarray:
        """Subtract each vector's list centroid. A single list ID applies to all vectors."""
        return (vectors - self.coarse.decode(self._words_of(list_ids))).astype(
            np.float32
        )

    @property
    def code_type(self) -> np.dtype:
        """Structured dtype of a code: list codewords, residual codewords and ``reach`` bound."""
        num_subspaces = len(self.fine.codebooks)
        return np.dtype(
            [
                ("coarse", "<u2", (2,)),
                ("fine", "u1", (num_subspaces,)),
                ("reach", "<i4"),
            ]
        )

    def encode(self, vectors: np.ndarray, list_ids: np.ndarray) -> np.ndarray:
        """Encode unit vectors assigned to the given lists.

        ``reach`` is an upper bound on the distance from a vector's code to any near duplicate of
        that vector. It accounts for the ``min_cosine`` angle, the angle between the vector and its
        reconstruction, and the rounding error of each table lookup.
        """
        codes = np.empty(len(vectors), self.code_type)
        codes["coarse"] = self._words_of(list_ids)
        codes["fine"] = self.fine.encode(self.residuals(vectors, list_ids))
        decoded = self.decode(codes)
        parallel = (decoded * vectors).sum(axis=1)
        orthogonal = np.linalg.norm(decoded - parallel[:, None] * vectors, axis=1)
        max_angle = np.minimum(
            np.arctan2(orthogonal, parallel) + acos(self.min_cosine), pi
        )
        max_distance = np.ceil(
            DISTANCE_SCALE * (1 - np.hypot(parallel, orthogonal) * np.cos(max_angle))
        )
        codes["reach"] = (
            max_distance + len(self.coarse.codebooks) + len(self.fine.codebooks)
        )
        return codes

    def decode(self, codes: np.ndarray) -> np.ndarray:
        """Reconstruct approximate vectors from their codes."""
        return self.coarse.decode(codes["coarse"]) + self.fine.decode(codes["fine"])

    def tables(self, vectors: np.ndarray) -> list[np.ndarray]:
        """Build the (codewords, vectors) lookup tables for ``compute_asymmetric_distances``."""
        products = (
            quantizer.products(-DISTANCE_SCALE * vectors)
            for quantizer in (self.coarse, self.fine)
        )
        return [
            table
            for quantizer_products in products
            for table in quantizer_products.astype(np.int16)
        ]

    def hub_of(self, vectors: np.ndarray) -> np.ndarray:
        """Return the last hub within half the ``min_cosine`` angle of each vector, or -1 if none."""
        is_near = (
            vectors @ self.hubs.T
            >= sqrt((1 + self.min_cosine) / 2) + _ROUNDING_TOLERANCE
        )
        return np.where(is_near, np.arange(len(self.hubs)), -1).max(axis=1, initial=-1)

    def _words_of(self, list_ids: np.ndarray) -> np.ndarray:
        return np.stack(np.divmod(list_ids, self.coarse.codebooks.shape[1]), axis=1)

    def _probes_for(self, left: np.ndarray, right: np.ndarray, recall: float) -> int:
        max_probes = 16
        while True:
            left_lists = self.nearest_lists(left, max_probes)
            right_lists = self.nearest_lists(right, max_probes)
            hits = (left_lists == right_lists[:, :1]) | (
                right_lists == left_lists[:, :1]
            )
            meets_recall = np.logical_or.accumulate(hits, axis=1).mean(axis=0) >= recall
            if meets_recall.any():
                return int(meets_recall.argmax()) + 1
            max_probes *= 2


def compute_asymmetric_distances(
    codes: np.ndarray, tables: list[np.ndarray]
) -> np.ndarray:
    """Compute fixed-point ``1 - inner product`` for each code and query vector by table lookup."""
    distances = np.full((len(codes), tables[0].shape[1]), DISTANCE_SCALE, np.int16)
    for table, codeword_ids in zip(tables, [*codes["coarse"].T, *codes["fine"].T]):
        distances += table.take(codeword_ids, axis=0)
    return distances


def _argsort_by_distance(distances: np.ndarray) -> np.ndarray:
    """Argsort each row by distance, then index. Non-negative floats sort like their bit patterns."""
    bits = np.abs(distances).view(np.int32).astype(np.int64, order="C")
    return np.sort(bits << 32 | np.arange(bits.shape[1])) & 0xFFFFFFFF


def _generate_calibration_pairs(
    sample: np.ndarray, cosine: float
) -> tuple[np.ndarray, np.ndarray]:
    """Pair randomly sampled vectors with synthetic vectors at exactly the given cosine similarity.

    Each synthetic vector is offset towards one of the sampled vector's nearest neighbours, so that
    it follows the local variation in the data.
    """
    rng = np.random.default_rng(0)
    neighbours = np.argsort(-sample @ sample.T, axis=1)[
        :, : 1 + _CALIBRATION_NEIGHBOURS
    ]
    row_indices = rng.integers(len(sample), size=_CALIBRATION_PAIRS)
    ranks = np.minimum(
        rng.integers(_CALIBRATION_NEIGHBOURS, size=_CALIBRATION_PAIRS) + 1,
        len(sample) - 1,
    )
    anchors = sample[row_indices]
    directions = sample[neighbours[row_indices, ranks]]
    directions -= anchors * (directions * anchors).sum(axis=1, keepdims=True)
    directions /= np.maximum(np.linalg.norm(directions, axis=1, keepdims=True), 1e-6)
    return anchors, cosine * anchors + sqrt(1 - cosine**2) * directions


def _find_first_near_duplicates(sample: np.ndarray, min_cosine: float) -> np.ndarray:
    """Return the index of each vector's first near duplicate, which may be the vector itself."""
    first_matches = []
    for row_indices in _split_into_chunks(np.arange(len(sample)), 256):
        is_match = sample[row_indices] @ sample[: row_indices[-1] + 1].T >= min_cosine
        is_match[np.arange(len(row_indices)), row_indices] = True
        first_matches.append(is_match.argmax(axis=1))
    return np.concatenate(first_matches)


def _compute_centroids(
    sample: np.ndarray, group_ids: np.ndarray, size_threshold: float
) -> np.ndarray:
    """Return the normalized centroids of groups larger than ``size_threshold``, smallest first."""
    sizes = np.bincount(group_ids)
    sums = np.zeros_like(sample)
    np.add.at(sums, group_ids, sample)
    size_order = np.argsort(sizes, kind="stable")
    large_group_sums = sums[size_order[sizes[size_order] > size_threshold]]
    return large_group_sums / np.linalg.norm(large_group_sums, axis=1, keepdims=True)


def _split_into_subspaces(vectors: np.ndarray, num_subspaces: int) -> np.ndarray:
    padded = np.pad(
        vectors.astype(np.float32), ((0, 0), (0, -vectors.shape[1] % num_subspaces))
    )
    return np.ascontiguousarray(
        padded.reshape(len(vectors), num_subspaces, -1).transpose(1, 0, 2)
    )


def _split_into_chunks(rows: np.ndarray, chunk_size: int) -> list[np.ndarray]:
    return [
        rows[start : start + chunk_size] for start in range(0, len(rows), chunk_size)
    ]
