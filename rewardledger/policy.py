"""Scoring policy: weights, caps, eligibility threshold and token pool.

The engagement score is a weighted sum of capped activity counts,
``score = sum(weight_i * min(count_i, cap_i) / cap_i)``. Every term is a rational number, so the
policy is turned into integer *points*: multiplying by the least common denominator ``scale`` of
the ``weight_i / cap_i`` fractions gives ``points = sum(coef_i * min(count_i, cap_i))`` with integer
coefficients. Eligibility, totals and pro-rata shares are then exact integer arithmetic; the
decimal score is only a presentation of ``points / scale``.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction

# Activity metrics in the order the weights and caps are given.
METRICS = (
    "num_saves_by_user",             # saves made
    "num_reposts_by_user",           # reposts made
    "num_saves_of_users_playlists",  # saves received on the user's playlists and albums
    "num_streams_of_users_tracks",   # plays received on the user's tracks
    "num_users_following_user",      # followers
)

# The production program's policy: weights 0.05, 0.05, 0.05, 0.75, 0.10 over caps 100, 100, 100,
# 2,500, 1,000; eligible from score 0.0058; a pool of 50,000,000 tokens.
DEFAULT_WEIGHTS = ("0.05", "0.05", "0.05", "0.75", "0.10")
DEFAULT_CAPS = (100, 100, 100, 2500, 1000)
DEFAULT_THRESHOLD = "0.0058"
DEFAULT_POOL = 50_000_000


@dataclass(frozen=True)
class ScoringPolicy:
    policy_id: str = "default"
    weights: tuple = DEFAULT_WEIGHTS
    caps: tuple = DEFAULT_CAPS
    threshold: str = DEFAULT_THRESHOLD
    pool: int = DEFAULT_POOL

    def __post_init__(self):
        if len(self.weights) != len(METRICS) or len(self.caps) != len(METRICS):
            raise ValueError(f"a policy needs {len(METRICS)} weights and caps")
        if any(int(c) <= 0 for c in self.caps) or any(Fraction(str(w)) <= 0 for w in self.weights):
            raise ValueError("weights and caps must be positive")
        if int(self.pool) < 0:
            raise ValueError("pool must not be negative")

    @property
    def fractions(self) -> list[Fraction]:
        return [Fraction(str(w)) / int(c) for w, c in zip(self.weights, self.caps)]

    @property
    def scale(self) -> int:
        """Least common denominator of the per-unit weights: points per unit of score."""
        return math.lcm(*[f.denominator for f in self.fractions])

    @property
    def coefficients(self) -> list[int]:
        d = self.scale
        return [int(f * d) for f in self.fractions]

    @property
    def threshold_points(self) -> int:
        """Smallest integer point total whose score reaches the threshold (inclusive bound)."""
        return math.ceil(Fraction(str(self.threshold)) * self.scale)

    @property
    def max_points(self) -> int:
        return sum(k * int(c) for k, c in zip(self.coefficients, self.caps))


DEFAULT_POLICY = ScoringPolicy()
