"""Test the document features produced by pooling word vectors."""

import numpy as np
import pyarrow as pa

from reelwise.llm.kernels.random_indexing import (
    DIMENSIONS,
    NUM_HASH_BUCKETS,
    pool_word_vectors,
)


def test_distinct_word_ratio_is_unaffected_by_hash_bucket_collisions():
    text = " ".join(f"w{i}" for i in range(100_000))
    texts = pa.array([text, f"{text} {text}", "", "a a a a"])
    features = pool_word_vectors(
        texts, np.zeros((NUM_HASH_BUCKETS, DIMENSIONS), dtype=np.float32)
    )
    assert features[:, -2].tolist() == [1, 0.5, 1, 0.25]
