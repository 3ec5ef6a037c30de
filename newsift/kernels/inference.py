"""ONNX sequence model inference over an Arrow column of token id lists."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import onnxruntime
import pyarrow as pa

# Maximum number of tokens per inference call, including padding.
MAX_TOKENS_PER_CALL = 8192


def create_inference_session(model: bytes | str) -> onnxruntime.InferenceSession:
    """Create a single-threaded session, since Spark already runs one task per core."""
    options = onnxruntime.SessionOptions()
    options.intra_op_num_threads = options.inter_op_num_threads = 1
    return onnxruntime.InferenceSession(
        model, options, providers=["CPUExecutionProvider"]
    )


def pad_sequences(sequences: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Right-pad the sequences with zeros and return the id matrix and its attention mask."""
    lengths = sequences.value_lengths().to_numpy()
    mask = np.arange(lengths.max()) < lengths[:, None]
    ids = np.zeros(mask.shape, np.int64)
    ids[mask] = sequences.flatten().to_numpy()
    return ids, mask.astype(np.int64)


def _run(
    session: onnxruntime.InferenceSession, sequences: pa.Array, output: str
) -> np.ndarray:
    ids, mask = pad_sequences(sequences)
    tensors = {
        "input_ids": ids,
        "attention_mask": mask,
        "token_type_ids": np.zeros_like(ids),
    }
    inputs = {spec.name: tensors[spec.name] for spec in session.get_inputs()}
    if output == "first_token" and all(
        spec.name != output for spec in session.get_outputs()
    ):
        return session.run(["last_hidden_state"], inputs)[0][:, 0].copy()
    return session.run([output], inputs)[0]


def run_batches(
    batches: Iterator[pa.Array], model: bytes | str, output: str
) -> Iterator[pa.Array]:
    """Compute the named model output for each sequence. Null or empty sequences produce null.

    ``model`` is a serialized ONNX model or its path. Sequences are batched by descending length
    to minimize padding.
    """
    session = create_inference_session(model)
    for sequences in batches:
        lengths = sequences.value_lengths().fill_null(0).to_numpy()
        order = np.argsort(-lengths, kind="stable")
        pending = order[: np.count_nonzero(lengths)]
        results = []
        while len(pending):
            chunk, pending = np.split(
                pending, [max(1, MAX_TOKENS_PER_CALL // lengths[pending[0]])]
            )
            results.append(_run(session, sequences.take(chunk), output))
        values = np.concatenate(results) if results else np.empty((0, 1))
        vectors = pa.FixedSizeListArray.from_arrays(values.ravel(), values.shape[1])
        inverse_order = pa.array(np.argsort(order), mask=lengths == 0)
        yield vectors.cast(pa.list_(pa.float32())).take(inverse_order)
