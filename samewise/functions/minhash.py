"""MinHash signatures (Broder, "On the resemblance and containment of documents", 1997)."""

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 42

# The shifts and multipliers of the SplitMix64 mixing function.
MIX_STEPS = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB))


def minhash_signature(
    items: Column | str, length: int = 3, seed: int = DEFAULT_SEED
) -> Column:
    """Compute ``length`` independent MinHash values for an array, ignoring order and duplicates.

    Each value depends only on the seed, its position and the items, so signatures are comparable across
    sources and runs. The minima are computed in an Arrow UDF because Spark would interpret a lambda
    once per item and hash. The UDF is self-contained, so executors do not need to import this module.
    """
    digests = (
        hashlib.sha256(f"{seed}:{position}".encode()).digest()
        for position in range(length)
    )
    salts = [int.from_bytes(digest[:8]) for digest in digests]

    @F.arrow_udf("array<long>")
    def compute_signatures(hashes: pa.Array) -> pa.Array:
        sizes = hashes.value_lengths().fill_null(0).to_numpy()
        values = hashes.flatten().to_numpy().view(np.uint64)
        non_empty = sizes > 0
        starts = (np.cumsum(sizes) - sizes)[non_empty]
        signatures = np.full((length, len(sizes)), np.iinfo(np.int64).max)
        for min_hashes, salt in zip(signatures, salts):
            mixed = values ^ np.uint64(salt)
            for shift, multiplier in MIX_STEPS:
                mixed = (mixed ^ (mixed >> np.uint64(shift))) * np.uint64(multiplier)
            min_hashes[non_empty] = np.minimum.reduceat(mixed.view(np.int64), starts)
        return pa.ListArray.from_arrays(
            np.arange(len(sizes) + 1) * length, signatures.T.ravel()
        )

    return compute_signatures(F.transform(items, lambda item: F.xxhash64(item)))
