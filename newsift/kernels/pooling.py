"""Mean pooling of word vectors over an Arrow column of tokenized texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Number of word vectors gathered at a time, which bounds their memory regardless of text length.
WORDS_PER_CHUNK = 2048


def mean_vectors(
    texts: pa.Array, vocabulary: pa.Array, embeddings: np.ndarray
) -> pa.Array:
    """Return ``word_count``, ``known_count`` and the mean in-vocabulary embedding for each text."""
    word_ids = pc.index_in(texts.flatten(), vocabulary)
    word_counts = texts.value_lengths().to_numpy().astype(np.int64)
    doc_indices = np.repeat(np.arange(len(texts)), word_counts)[
        word_ids.is_valid().to_numpy(False)
    ]
    word_ids = word_ids.drop_null().to_numpy()

    sums = np.zeros((len(texts), embeddings.shape[1]))
    for start in range(0, len(word_ids), WORDS_PER_CHUNK):
        chunk = slice(start, start + WORDS_PER_CHUNK)
        rows, offsets = np.unique(doc_indices[chunk], return_index=True)
        sums[rows] += np.add.reduceat(
            embeddings[word_ids[chunk]].astype(np.float64), offsets
        )
    known_counts = np.bincount(doc_indices, minlength=len(texts))
    sums /= np.maximum(known_counts, 1)[:, None]

    means = pa.FixedSizeListArray.from_arrays(sums.ravel(), embeddings.shape[1])
    columns = [word_counts, known_counts, means.cast(pa.list_(pa.float64()))]
    return pa.StructArray.from_arrays(columns, ["word_count", "known_count", "vector"])
