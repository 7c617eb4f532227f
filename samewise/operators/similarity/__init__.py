"""Similarity joins based on the Jaccard distance between token sets."""

from samewise.operators.similarity.given_pairs import pair_distances
from samewise.operators.similarity.join import (
    EXACT,
    similar_sets,
    similarity_join,
    similarity_self_join,
)
from samewise.operators.similarity.keys import SearchMethod
from samewise.operators.similarity.matches import SetMatches
from samewise.operators.similarity.minhash import MinHash
from samewise.operators.similarity.pooled import pooled_similarity_join
from samewise.operators.similarity.scan import scan_join
from samewise.operators.similarity.token_sets import TokenSets

__all__ = [
    "EXACT",
    "MinHash",
    "SearchMethod",
    "SetMatches",
    "TokenSets",
    "pair_distances",
    "pooled_similarity_join",
    "scan_join",
    "similar_sets",
    "similarity_join",
    "similarity_self_join",
]
