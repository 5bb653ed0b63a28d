"""Fit the initial mixer weights used at the start of every text.

Counts overfit their training texts, especially for the highest-order context, so each nibble in the
corpus is predicted from leave-one-out counts. That prediction depends only on the nibble's
highest-order key, so one weighted example represents all occurrences of the key. The fit therefore
covers every training bit while reading only the context table, never the text.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, inline

from starcast.llm.arrays import list_array, lengths_to_offsets
from starcast.llm.contexts import (
    HISTORY_BYTES,
    LOGIT_SCALE,
    ORDERS,
    NIBBLE_VALUES,
    decode_contexts,
    leave_one_out_paths,
)
from starcast.llm.mixer import EQUAL_WEIGHTS, is_confident
from starcast.llm.newton import maximise
from starcast.llm.tasks import Batches, map_batches
from starcast.operators.lookup import lookup_all
from starcast.sources.scratch import materialize, materialize_all, temporary_scratch

EVIDENCE_SCHEMA = (
    "width TINYINT, half TINYINT, shorter ARRAY<BIGINT>,"
    " seen ARRAY<STRUCT<value: TINYINT, times: BIGINT, path: INT>>"
)

_PRIOR_STRENGTH = 10.0

# Round the weights so that scores do not depend on the order in which task results are summed.
_DECIMALS = 4


def context_evidence(contexts: np.ndarray, counts: np.ndarray) -> tuple:
    """Build the `EVIDENCE_SCHEMA` columns from context hashes and their 16 counts each."""
    orders, nibble_indices, lower_order_hashes = decode_contexts(contexts)
    is_max_order = orders == HISTORY_BYTES
    rows, values = np.nonzero(counts)
    fields = (
        values.astype(np.int8),
        counts[rows, values],
        leave_one_out_paths(counts, rows, values),
    )
    observations = pa.StructArray.from_arrays(fields, ["value", "times", "path"])
    return (
        orders,
        nibble_indices,
        list_array(
            lower_order_hashes[is_max_order].ravel(),
            lengths_to_offsets(is_max_order * lower_order_hashes.shape[1]),
        ),
        list_array(observations, lengths_to_offsets(np.count_nonzero(counts, axis=1))),
    )


@temporary_scratch()
def learn_first_weights(contexts: DataFrame) -> np.ndarray:
    """Fit the weights that minimise log loss on the training bits, by (nibble, gate, order).

    `contexts` is a materialized table with `context` and the `EVIDENCE_SCHEMA` columns. If it is
    empty, all orders get equal weight.
    """
    examples = _build_training_examples(contexts)

    def compute_derivatives(weights: np.ndarray) -> np.ndarray:
        def sum_derivatives(batches: Batches) -> Iterator[tuple]:
            sums = sum(
                (_derivatives(weights, batch) for batch in batches), np.zeros(size)
            )
            yield np.arange(size), sums

        size = 1 + len(weights) + len(weights) ** 2
        partial_sums = map_batches(examples, sum_derivatives, "place INT, value DOUBLE")
        total = np.zeros(size)
        for idx, value in partial_sums.groupBy("place").sum("value").collect():
            total[idx] = value
        return total

    fitted_weights = maximise(
        compute_derivatives, EQUAL_WEIGHTS.ravel(), _PRIOR_STRENGTH
    )
    return fitted_weights.reshape(EQUAL_WEIGHTS.shape).round(_DECIMALS)


def _build_training_examples(contexts: DataFrame) -> DataFrame:
    """Return each highest-order key's nibble index (`half`), count (`times`) and path per order."""
    keys = contexts.select("context", "width", "half", "shorter", inline("seen"))
    lookup_tables = {
        f"key{order}": keys.where(col("width") == order).selectExpr(
            f"context * {NIBBLE_VALUES} + value AS key{order}", f"path AS path{order}"
        )
        for order in ORDERS[:-1]
    }
    max_order_keys = keys.where(col("width") == HISTORY_BYTES).selectExpr(
        "half",
        "times",
        f"path AS path{HISTORY_BYTES}",
        *(
            f"shorter[{idx}] * {NIBBLE_VALUES} + value AS {key}"
            for idx, key in enumerate(lookup_tables)
        ),
    )
    output_columns = ["half", "times", *(f"path{order}" for order in ORDERS)]
    return materialize(
        lookup_all(
            max_order_keys, materialize_all(lookup_tables), select=output_columns
        )
    )


def _derivatives(weights: np.ndarray, examples: pa.RecordBatch) -> np.ndarray:
    """Return the log-likelihood, gradient and Hessian for a batch of examples."""
    nibble_indices, counts, *paths = map(np.asarray, examples.columns)
    quantized_logits = np.stack(paths).view(np.int8)
    counts = np.repeat(counts, 4)
    weight_set_ids = 2 * np.repeat(nibble_indices, 4) + is_confident(
        quantized_logits[-1]
    )
    log_likelihood = 0.0
    gradient = np.zeros(len(weights))
    hessian = np.zeros((len(weights),) * 2)
    for set_id, weight_indices in enumerate(
        np.arange(len(weights)).reshape(-1, len(ORDERS))
    ):
        bit_indices = np.flatnonzero(weight_set_ids == set_id)
        inputs = quantized_logits.take(bit_indices, axis=1) / LOGIT_SCALE
        bit_counts = counts.take(bit_indices)
        log_loss = np.logaddexp(0, -weights[weight_indices] @ inputs)
        probs = np.exp(-log_loss)
        log_likelihood -= bit_counts @ log_loss
        gradient[weight_indices] = inputs @ (errors := bit_counts * (1 - probs))
        hessian[np.ix_(weight_indices, weight_indices)] = (
            -(inputs * (errors * probs)) @ inputs.T
        )
    return np.concatenate([[log_likelihood], gradient, hessian.ravel()])
