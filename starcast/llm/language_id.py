"""Language identification with a byte-level convolutional network.

Each text is lowercased and split into overlapping fixed-length windows. `byte_network` predicts
language probabilities per window, and the language with the highest weighted mean is selected.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    col,
    row_number,
    xxhash64,
)

from starcast.errors import DataCheckError
from starcast.llm.arrays import lengths_to_offsets, offsets_to_run_ids, string_buffers
from starcast.llm.byte_network import (
    PADDING,
    STRIDE,
    WINDOW,
    ByteNetwork,
    train_network,
)
from starcast.llm.tasks import document_id, apply_text_udf, text_hash, sanitized_text
from starcast.sources.tables import create_small_table

UNDETERMINED = "und"
SAMPLE_SIZE = 60_000

_PREDICTION_SCHEMA = "lang_pred STRING, score DOUBLE"
_WINDOWS_PER_BATCH = 1 << 14

# Bytes that count toward a window's weight: ASCII letters and all non-ASCII bytes.
_LETTER_BYTES = np.array([chr(byte).isalpha() or byte >= 0x80 for byte in range(256)])
_LETTER_BYTES[PADDING] = False


@dataclass(frozen=True)
class LanguageIdentifier:
    """A network and its class labels, `languages`. The default instance is untrained."""

    languages: tuple[str, ...] = ()
    network: ByteNetwork | None = None

    def identify(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, the predicted language `lang_pred` and its `score` for each row.

        The score is the language's mean probability over all windows of the text, weighted by
        letter count. Ties are broken alphabetically. Null texts and texts without letters get 'und'
        with a score of 0, as do all texts if the model is untrained. Predictions depend only on the
        text, including for duplicate rows and rows with a null `doc_id`. Empty input returns an
        empty result, and other columns are ignored.
        """
        predictions = docs.select(document_id(), self._verdict().alias("verdict"))
        return predictions.select("doc_id", "verdict.*")

    def _verdict(self) -> Column:
        network = self.network
        labels = pa.array([UNDETERMINED, *self.languages])

        def identify_languages(texts: pa.Array) -> pa.Array:
            probs = np.zeros((len(texts), len(labels)))
            has_letters = pc.match_substring_regex(texts, r"\pL").to_numpy(
                zero_copy_only=False
            )
            if network is not None:
                lowered = pc.utf8_lower(texts)
                probs[has_letters, 1:] = _predict_language_probabilities(
                    network, lowered.filter(has_letters)
                )
            fields = [labels.take(probs.argmax(axis=1)), probs.max(axis=1)]
            return pa.StructArray.from_arrays(fields, ["lang_pred", "score"])

        return apply_text_udf(identify_languages, _PREDICTION_SCHEMA)


def fit_language_identifier(
    docs: DataFrame,
    *,
    sample_size: int = SAMPLE_SIZE,
    filters: int = 24,
    epochs: float = 1.0,
) -> LanguageIdentifier:
    """Train a classifier for `lang` on at most `sample_size` labelled windows.

    `filters` is the number of filters per kernel width. Windows are sampled from all texts and
    positions, stratified by language with an equal quota for each. Rows with a null `lang` or no
    letters are dropped, and texts are deduplicated. Returns an untrained model if there are no
    labelled rows. Raises `DataCheckError` if there are more languages than `sample_size`.
    """
    sample = _sample_windows(docs, sample_size)
    if not len(sample):
        return LanguageIdentifier()
    languages = sample["lang"].combine_chunks().dictionary_encode()
    windows = string_buffers(sample["window"].combine_chunks())[0].reshape(-1, WINDOW)
    network = train_network(
        windows, np.asarray(languages.indices), filters=filters, epochs=epochs
    )
    return LanguageIdentifier(tuple(languages.dictionary.to_pylist()), network)


def _predict_language_probabilities(
    network: ByteNetwork, texts: pa.Array
) -> np.ndarray:
    """Return weighted mean probabilities by (text, language). Each text must contain a letter."""
    data, byte_offsets = string_buffers(texts)
    all_windows = sliding_window_view(
        np.append(data, np.zeros(WINDOW, np.uint8)), WINDOW
    )
    window_offsets = lengths_to_offsets(-(-np.diff(byte_offsets) // STRIDE))
    text_ids = offsets_to_run_ids(window_offsets)
    starts = byte_offsets[text_ids] + STRIDE * (
        np.arange(len(text_ids)) - window_offsets[text_ids]
    )
    prob_sums = np.zeros((len(texts), len(network.output_bias)))
    for batch_start in range(0, len(text_ids), _WINDOWS_PER_BATCH):
        batch = slice(batch_start, batch_start + _WINDOWS_PER_BATCH)
        windows = all_windows[starts[batch]]
        bytes_left = byte_offsets[text_ids[batch] + 1] - starts[batch]
        windows[np.arange(WINDOW) >= bytes_left[:, None]] = PADDING
        weights = _LETTER_BYTES[windows[:, :STRIDE]].sum(axis=1, keepdims=True)
        np.add.at(
            prob_sums,
            text_ids[batch],
            weights * np.exp(network.log_probabilities(windows)),
        )
    return prob_sums / prob_sums.sum(axis=1, keepdims=True)


def _sample_windows(docs: DataFrame, limit: int) -> pa.Table:
    """Sample the windows with the lowest hashes in each `lang`, sorted by language."""
    labelled = docs.select(col("lang").cast("string"), sanitized_text(), text_hash())
    windows = (
        labelled.where(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
        .selectExpr("lang", "binary(lower(text)) AS bytes", "text_hash")
        .selectExpr("*", f"explode(sequence(1, length(bytes), {STRIDE})) AS start")
        .withColumn("lot", xxhash64("text_hash", "start"))
    )
    window_counts = (
        windows.groupBy("lang").agg(approx_count_distinct("lot")).take(limit + 1)
    )
    if len(window_counts) > limit:
        raise DataCheckError(f"A sample of {limit} windows cannot hold all languages")
    quota = limit // max(len(window_counts), 1)
    # Downsample first so the number of windows extracted and ranked stays near the limit,
    # regardless of corpus size.
    rates = [(lang, 2 * (quota + 16) / count) for lang, count in window_counts]
    downsampled = windows.join(
        broadcast(
            create_small_table(docs.sparkSession, rates, "lang STRING, rate DOUBLE")
        ),
        "lang",
    ).where(col("lot") / 2.0**64 + 0.5 <= col("rate"))
    window_expr = (
        f"rpad(substring(bytes, start, {WINDOW}), {WINDOW}, X'{PADDING:X}') AS window"
    )
    candidates = downsampled.selectExpr("lang", "lot", window_expr).distinct()
    rank = row_number().over(Window.partitionBy("lang").orderBy("lot"))
    sample = candidates.withColumn("place", rank).where(col("place") <= quota)
    return sample.toArrow().sort_by([("lang", "ascending"), ("place", "ascending")])
