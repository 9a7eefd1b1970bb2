"""Default parameters of the related-items computation."""

from __future__ import annotations

from dataclasses import dataclass

# Smallest and largest basket (distinct items per user) that takes part, both inclusive.
MIN_ITEMS = 2
MAX_ITEMS = 99
# Smallest pair score (users holding both items) that survives, inclusive.
MIN_SUPPORT = 3
# Partners kept per item.
TOP_K = 100
# Store key prefix and expiry of published records, in seconds.
KEY_PREFIX = "delivrela_"
TTL_SECONDS = 36000
# Day folders and day keys are named with this Spark datetime pattern.
DAY_PATTERN = "yyyyMMdd"
# Default day offset of a daily run: yesterday.
DAYS_AGO = 1


@dataclass(frozen=True)
class Thresholds:
    """Basket limits, support threshold and list length of one computation.

    ``hash_ids`` counts pairs on 64-bit item hashes.  Turn it off for a day that fails because two
    of its ids share a hash; the shuffle of pairs is then larger.
    """

    min_items: int = MIN_ITEMS
    max_items: int = MAX_ITEMS
    min_support: int = MIN_SUPPORT
    k: int = TOP_K
    hash_ids: bool = True

    def __post_init__(self) -> None:
        if self.min_items < 1 or self.max_items < self.min_items:
            raise ValueError(f"bad basket limits {self.min_items}..{self.max_items}")
        if self.min_support < 1:
            raise ValueError(f"min_support must be positive, got {self.min_support}")
        if self.k < 1:
            raise ValueError(f"k must be positive, got {self.k}")
