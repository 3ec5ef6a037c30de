"""Per-partition logistic loss, gradient and Hessian."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def partition_sums(
    batches: Iterator[pa.RecordBatch], point: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield ``slot, value`` rows with the loss, gradient and Hessian upper triangle, in that order.

    ``point`` is the parameter vector: the weights followed by the intercept.
    """
    num_params = len(point)
    loss = 0.0
    gradient = np.zeros(num_params)
    hessian = np.zeros((num_params, num_params))
    for batch in batches:
        features = np.ones((batch.num_rows, num_params))
        features[:, :-1] = (
            batch["vector"].flatten().to_numpy().reshape(-1, num_params - 1)
        )
        labels = batch["label"].to_numpy()
        margins = features @ point
        softplus = np.logaddexp(0.0, margins)
        p_real = np.exp(margins - softplus)
        loss += np.sum(softplus - labels * margins)
        gradient += features.T @ (p_real - labels)
        features *= np.sqrt(p_real * (1.0 - p_real))[:, None]
        hessian += features.T @ features
    values = np.concatenate([[loss], gradient, hessian[np.triu_indices(num_params)]])
    yield pa.record_batch(
        {"slot": np.arange(len(values), dtype=np.int32), "value": values}
    )
