"""Default parameters of every stage, as frozen dataclasses.

The values are those of the recommender this library rebuilds: they are what a
user gets when no parameter is passed.
"""

from __future__ import annotations

from dataclasses import dataclass

# Fourteen days, in seconds: two ratings of one user further apart than this do
# not form a next-item transition.
MAX_GAP_SECONDS = 1_209_600


@dataclass(frozen=True)
class IngestConfig:
    min_rate: float = 3.1
    train_year: int = 2000


@dataclass(frozen=True)
class GraphConfig:
    max_gap: int = MAX_GAP_SECONDS
    # An item survives pruning when its weighted in-degree is strictly above this.
    min_in_weight: int = 3


@dataclass(frozen=True)
class HoldoutConfig:
    mask_rate: float = 0.2
    negative_multiplier: float = 1.0
    seed: int = 5566


@dataclass(frozen=True)
class WalkConfig:
    n_walk: int = 1_000_000
    stop_prob: float = 0.05
    uniform_ratio: float = 0.05
    max_length: int | None = None
    seed: int = 5566


@dataclass(frozen=True)
class EmbeddingConfig:
    vector_size: int = 128
    window: int = 7
    min_count: int = 1
    epochs: int = 5
    negative: int = 5
    ns_exponent: float = 0.0
    # Items are thinned when they hold well over this share of all tokens.
    sample: float = 0.001
    seed: int = 5566


@dataclass(frozen=True)
class IndexConfig:
    topn: int = 100
    nlist: int = 100
    nprobe: int = 20
    seed: int = 5566


VECTOR_SIZE = EmbeddingConfig.vector_size
