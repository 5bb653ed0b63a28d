"""Hard negative mining: find rows with a different label that score almost as high as a positive.

The positive and negative searches are both top-k queries per anchor over score ranges (windows).
Both scan `vector_blocks` in two steps:

1. Interval arithmetic on the zone maps bounds an anchor's scores in each block. A block is read
   only if those bounds overlap one of the anchor's windows and its labels can match.
2. One task loads the selected blocks of each shelf (a group of blocks) and streams the anchors that
   need them. As a window fills, its score threshold rises and more blocks are pruned.

The result is exact. Pruning depends on the data: most blocks are skipped for clustered or
low-dimensional vectors, and none for uniformly distributed high-dimensional vectors.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    broadcast,
    col,
    collect_list,
    collect_set,
    desc,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    sort_array,
    struct,
    transform,
    xxhash64,
    zeroifnull,
)

from starcast.llm.arrays import list_array, to_padded_matrix
from starcast.llm.tasks import Batches, map_batches, map_buckets
from starcast.llm.vector_blocks import (
    ZONE_MAP_COLUMNS,
    Block,
    inner_products,
    compute_score_bounds,
)
from starcast.operators.sizing import fits_broadcast
from starcast.sources.scratch import materialize

# Larger in magnitude than any real score.
_SCORE_SENTINEL = 1 << 62

# Approximate number of anchors per planning bucket. Every bucket receives all zone maps.
_ANCHORS_PER_LOT = 1 << 13

# Limits on the (anchor, block) pairs and anchors that a task processes at once.
_PAIRS_PER_BATCH = 1 << 20
_ANCHORS_PER_BATCH = 2048


def mine_hard_negatives(
    blocks: DataFrame,
    is_anchor: Callable[[Column], Column],
    *,
    positives: int = 5,
    negatives: int = 3,
    band: tuple[int, int] = (50, 95),
) -> DataFrame:
    """Return (`anchor_id`, `positive_id`, `negative_id`) triplets with a `rank` and both scores.

    `blocks` comes from `write_vector_blocks`, and `is_anchor` is a predicate on `vec_id`. Rows are
    scored by inner product with the anchor and ranked by descending score, then ascending id. An
    anchor's `positives` are its top rows with the same label and a different id. Each is paired
    with the top `negatives` rows that have a different label and a score within `band`, an
    inclusive percentage range of the positive's score. If fewer rows qualify, all are returned.
    A score below zero has an empty band.

    Each stored row is a separate anchor or candidate, even if the row or its id is duplicated.
    Empty input returns no rows.
    """
    if positives < 1 or negatives < 1:
        raise ValueError("At least one positive and one negative must be asked for")
    anchors = _anchors(blocks, is_anchor, positives)
    top_positives = search_top_k(blocks, anchors, positives, same_label=True)
    positive_list = sort_array(collect_list(struct("rank", "vec_id", "score"))).alias(
        "positives"
    )

    def band_bounds(rounding: str, percent: int) -> Column:
        bound_sql = f"{rounding}(CAST(score AS DECIMAL(20)) * {percent} / 100)"
        return expr(f"transform(positives.score, score -> bigint({bound_sql}))")

    with_positives = materialize(
        anchors.join(top_positives.groupBy("anchor").agg(positive_list), "anchor")
    )
    windows = with_positives.withColumns(
        {"lows": band_bounds("ceil", band[0]), "highs": band_bounds("floor", band[1])}
    )
    top_negatives = search_top_k(
        blocks, windows.drop("positives"), negatives, same_label=False
    )
    anchor_lookup = with_positives.selectExpr(
        "anchor", "vec_id AS anchor_id", "positives"
    )
    return top_negatives.join(anchor_lookup, "anchor").selectExpr(
        "anchor_id",
        "positives[window].vec_id AS positive_id",
        "rank",
        "vec_id AS negative_id",
        "positives[window].score AS positive_score",
        "score AS negative_score",
    )


def search_top_k(
    blocks: DataFrame, anchors: DataFrame, k: int, *, same_label: bool
) -> DataFrame:
    """Return the `vec_id`, `score` and `rank` of the top `k` rows per `anchor` and `window`.

    Each row of `anchors` has a unique numeric key `anchor`, a `vec_id`, `label` and `vector`, and
    its window bounds in `lows` and `highs`. Window indices are zero-based.
    """
    plan = plan_reads(blocks, anchors, same_label).withColumnRenamed("shelf", "bucket")
    block_ids = materialize(
        plan.groupBy("bucket").agg(collect_set("block").alias("chosen"))
    )
    selected_blocks = (
        blocks.withColumnRenamed("shelf", "bucket")
        .join(
            broadcast(block_ids) if fits_broadcast(block_ids) else block_ids, "bucket"
        )
        .where(array_contains("chosen", col("block")))
        .drop("chosen")
    )
    # Force a sort-merge join: the plan compresses so well that Spark might otherwise broadcast it.
    bucketed_anchors = anchors.join(
        plan.select("anchor", "bucket").hint("merge"), "anchor"
    )
    n_shelves = block_ids.agg(zeroifnull(F.max("bucket"))).first()[0] + 1

    def search_shelf(shelf: pa.RecordBatch, batches: Batches) -> Iterator[tuple]:
        for anchor_batch in _rebatch_anchors(batches, len(shelf)):
            top_k = _WindowedTopK(anchor_batch, shelf, k, same_label)
            for block_idx in top_k.best_blocks_first():
                if len(active_anchors := np.flatnonzero(top_k.need(block_idx))):
                    top_k.offer(Block.at(shelf, block_idx), active_anchors)
            yield top_k.found()

    schema = "anchor BIGINT, window INT, vec_id BIGINT, score BIGINT"
    candidates = map_buckets(
        selected_blocks, bucketed_anchors, n_shelves, search_shelf, schema
    )
    rank_window = Window.partitionBy("anchor", "window").orderBy(
        desc("score"), "vec_id"
    )
    return candidates.withColumn("rank", row_number().over(rank_window)).where(
        col("rank") <= k
    )


def plan_reads(blocks: DataFrame, anchors: DataFrame, same_label: bool) -> DataFrame:
    """Build a materialized read plan using only the zone maps.

    Each `shelf` has two kinds of rows: one per `anchor` that must read from it, with its block
    count in `n_blocks`, and one per `block` that at least one anchor must read.
    """
    n_buckets = anchors.count() // _ANCHORS_PER_LOT + 1
    zone_maps = (
        blocks.groupBy("shelf")
        .agg(collect_list(struct("block", *ZONE_MAP_COLUMNS)).alias("zones"))
        .withColumn("bucket", explode(sequence(lit(0), lit(n_buckets - 1))))
    )

    def select_blocks(
        bucket_anchors: pa.RecordBatch, batches: Batches
    ) -> Iterator[tuple]:
        for shelf, zone_list in (
            row for b in batches for row in zip(b["shelf"], b["zones"])
        ):
            zones = pa.RecordBatch.from_struct_array(zone_list.values)
            selected = np.zeros(len(zones), bool)
            for anchor_batch in _rebatch_anchors([bucket_anchors], len(zones)):
                top_k = _WindowedTopK(anchor_batch, zones, 1, same_label)
                read_mask = np.column_stack(
                    [top_k.need(block_idx) for block_idx in range(len(zones))]
                )
                selected |= read_mask.any(axis=0)
                n = len(active_anchors := np.flatnonzero(read_mask.any(axis=1)))
                anchor_reads = anchor_batch["anchor"].take(active_anchors), read_mask[
                    active_anchors
                ].sum(axis=1)
                yield pa.repeat(shelf, n), *anchor_reads, pa.nulls(n)
            n = selected.sum()
            yield pa.repeat(shelf, n), pa.nulls(n), pa.nulls(n), zones["block"].filter(
                selected
            )

    bucketed_anchors = anchors.withColumn(
        "bucket", pmod(xxhash64("anchor"), lit(n_buckets))
    )
    schema = "shelf INT, anchor BIGINT, n_blocks BIGINT, block INT"
    return materialize(
        map_buckets(bucketed_anchors, zone_maps, n_buckets, select_blocks, schema)
    )


class _WindowedTopK:
    """Running top `k` rows per score window for a batch of anchors on one shelf.

    Empty slots hold a score just below the window's lower bound, so the last slot is always the
    threshold that a new row must beat.
    """

    def __init__(
        self, anchors: pa.RecordBatch, shelf: pa.RecordBatch, k: int, same_label: bool
    ) -> None:
        self._numbers = anchors["anchor"]
        self._same_label = same_label
        vec_ids = np.asarray(anchors["vec_id"])
        labels = np.asarray(anchors["label"])
        self._anchors = Block(vec_ids, labels, to_padded_matrix(anchors["vector"], 0))
        self._lows = to_padded_matrix(anchors["lows"], _SCORE_SENTINEL)
        self._highs = to_padded_matrix(anchors["highs"], -_SCORE_SENTINEL)
        self._scores = np.repeat(self._lows[..., None] - 1, k, axis=2)
        self._ids = np.full_like(self._scores, np.iinfo(np.int64).min)

        corners = (to_padded_matrix(shelf[name], 0) for name in ("low", "high"))
        self._least, self._most = compute_score_bounds(self._anchors.vectors, *corners)
        min_label = np.asarray(shelf["least_label"])
        max_label = np.asarray(shelf["greatest_label"])
        label = labels[:, None]
        in_range = (min_label <= label) & (label <= max_label)
        all_match = (min_label == label) & (label == max_label)
        self._labels_fit = in_range if same_label else ~all_match

    def best_blocks_first(self) -> np.ndarray:
        """Return block indices by descending estimated score, to help raise thresholds early."""
        return np.argsort(
            -(self._least / 2 + self._most / 2).mean(axis=0), kind="stable"
        )

    def need(self, block_idx: int) -> np.ndarray:
        """Return a mask of the anchors that cannot prune this block based on its zone map."""
        thresholds = np.maximum(self._lows, self._scores[..., -1])
        lower = np.maximum(thresholds, self._least[:, block_idx, None])
        upper = np.minimum(self._highs, self._most[:, block_idx, None])
        return (lower <= upper).any(axis=1) & self._labels_fit[:, block_idx]

    def offer(self, block: Block, active_anchors: np.ndarray) -> None:
        """Score a block against the anchors at the given indices and update their top-k rows."""
        scores = inner_products(self._anchors.vectors[active_anchors], block.vectors)
        thresholds = self._scores[..., -1]
        last_ids = self._ids[..., -1]
        in_range = scores >= thresholds[active_anchors].min(axis=1, keepdims=True)
        in_range &= scores <= self._highs[active_anchors].max(axis=1, keepdims=True)
        active_idx, row = np.nonzero(in_range)
        anchor = active_anchors[active_idx]
        score = scores[active_idx, row, None]
        vec_id = block.vec_ids[row, None]
        label_matches = self._anchors.labels[anchor] == block.labels[row]
        id_differs = self._anchors.vec_ids[anchor] != block.vec_ids[row]
        eligible = label_matches & id_differs if self._same_label else ~label_matches
        outranks_last = (score > thresholds[anchor]) | (score == thresholds[anchor]) & (
            vec_id < last_ids[anchor]
        )
        hit, window = np.nonzero(
            eligible[:, None] & outranks_last & (score <= self._highs[anchor])
        )
        self._admit(
            anchor[hit] * thresholds.shape[1] + window, score[hit, 0], vec_id[hit, 0]
        )

    def found(self) -> tuple:
        """Return the anchor, window, id and score of every filled slot."""
        filled = self._scores >= self._lows[..., None]
        anchor, window, _ = np.nonzero(filled)
        return (
            self._numbers.take(anchor),
            window,
            self._ids[filled],
            self._scores[filled],
        )

    def _admit(self, windows: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        k = self._scores.shape[2]
        affected = np.unique(windows)
        top_scores = self._scores.reshape(-1, k)
        top_ids = self._ids.reshape(-1, k)
        windows = np.append(windows, np.repeat(affected, k))
        scores = np.append(scores, top_scores[affected])
        ids = np.append(ids, top_ids[affected])
        order = np.lexsort((ids, -scores, windows))
        top_idx = order[
            np.searchsorted(windows[order], affected)[:, None] + np.arange(k)
        ]
        top_scores[affected], top_ids[affected] = scores[top_idx], ids[top_idx]


def _anchors(
    blocks: DataFrame, is_anchor: Callable[[Column], Column], k: int
) -> DataFrame:
    """Extract the anchors, each with a single score window.

    The window's lower bound is the score of the `k`th best positive in the anchor's own block.
    """

    def extract_anchors(batches: Batches) -> Iterator[tuple]:
        for batch, row in (
            (batch, row) for batch in batches for row in range(len(batch))
        ):
            block = Block.at(batch, row)
            anchor_mask = (
                batch["marks"][row]
                .values.fill_null(False)
                .to_numpy(zero_copy_only=False)
            )
            vec_ids, labels, vectors = (column[anchor_mask] for column in block)
            is_positive = (labels[:, None] == block.labels) & (
                vec_ids[:, None] != block.vec_ids
            )
            scores = np.where(
                is_positive, inner_products(vectors, block.vectors), -_SCORE_SENTINEL
            )
            lows = np.sort(
                np.pad(scores, ((0, 0), (k, 0)), constant_values=-_SCORE_SENTINEL)
            )[:, -k]
            offsets = np.arange(len(lows) + 1)
            bounds = (
                list_array(bound, offsets)
                for bound in (lows, np.full(len(lows), _SCORE_SENTINEL))
            )
            yield vec_ids, labels, list_array(
                vectors.ravel(), offsets * vectors.shape[1]
            ), *bounds

    anchor_mask = transform("vec_ids", lambda vec_id: is_anchor(vec_id)).alias("marks")
    anchor_blocks = blocks.select(*Block._fields, anchor_mask).where(
        array_contains("marks", True)
    )
    schema = (
        f"vec_id BIGINT, label BIGINT, vector {dict(blocks.dtypes)['vectors']},"
        " lows ARRAY<BIGINT>, highs ARRAY<BIGINT>"
    )
    anchors = map_batches(anchor_blocks, extract_anchors, schema)
    return materialize(anchors.withColumn("anchor", monotonically_increasing_id()))


def _rebatch_anchors(batches: Iterable[pa.RecordBatch], blocks: int) -> Batches:
    """Split anchor batches to bound task memory, given the number of blocks to search."""
    batch_size = min(_PAIRS_PER_BATCH // blocks + 1, _ANCHORS_PER_BATCH)
    for batch in batches:
        yield from (
            batch[start : start + batch_size]
            for start in range(0, len(batch), batch_size)
        )
