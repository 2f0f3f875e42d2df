"""Near-duplicate detection using MinHash signatures, a multi-index Hamming join and exact verification."""

from lexitally.llm.near_duplicates.grouping import (
    drop_near_duplicates,
    find_near_duplicates,
)
from lexitally.llm.near_duplicates.shingles import Similarity

__all__ = ["Similarity", "drop_near_duplicates", "find_near_duplicates"]
