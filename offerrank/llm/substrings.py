"""Remove passages that already appear in an earlier document, using MinHash LSH banding on paragraphs.

1. A single scan buckets every passage (see ``passages``). Only passages that collide across documents are candidates.
2. Identical paragraphs are deduplicated. Distinct ones in a bucket are verified by exact shingle Jaccard similarity.
3. Verified edges form connected components. Each cluster is kept in its first document and removed from all others.
4. Colliding non-paragraph passages are verified window by window to find the exact boundaries of text pasted into
   other lines.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerrank.llm.arrays import (
    Utf8,
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    find_run_offsets,
    split_text_batches,
)
from offerrank.llm.components import (
    EDGE_SCHEMA,
    union_roots,
    build_spanning_edges,
    with_cluster_id,
)
from offerrank.llm.frames import (
    DOC_KEY_SQL,
    lookup_join,
    store,
    select_texts,
    with_group_aggregates,
)
from offerrank.llm.passages import PASSAGE_FIELDS, PassageDedupConfig
from offerrank.llm.tiles import assign_blocks, replicate_to_tiles, with_majority_flag
from offerrank.operators.joins import find_hot_keys, salted_join
from offerrank.sources.scratch import drop_materialized

BLOCK_PARAGRAPHS = 512
SHINGLES_PER_BLOCK = 400_000

_SHINGLES_PER_MATMUL = 4_096
_IS_LATER_OCCURRENCE = "kept_in IS DISTINCT FROM doc_id"


def remove_repeated_passages(
    docs: DataFrame, config: PassageDedupConfig = PassageDedupConfig()
) -> DataFrame:
    """Deduplicate passages across documents, keeping the earliest occurrence.

    Returns ``doc_id``, the remaining ``text``, the original ``n_words``, ``n_removed_words`` and ``removed`` for every
    row. ``removed`` lists spans of the original text in code points, each with ``kept_in``: the smallest id of an
    earlier document that contains part of the span. Words are compared exactly, ignoring the whitespace between them.

    Repeats within a document are kept. Rows that share an id count as one document, as do all rows with a null id.
    Nothing is removed from texts that are null, empty or shorter than ``config.min_words``.
    """
    texts = select_texts(docs, f"{DOC_KEY_SQL} AS doc_key")
    buckets = store(_compute_passage_buckets(texts, config))
    hot_keys = find_hot_keys(buckets, "doc_key")
    collisions = _find_colliding_passages(buckets)
    drop_materialized(buckets)
    candidates = store(
        _extract_passage_fields(
            salted_join(texts, collisions, "doc_key", hot_keys), config
        )
    )

    edges = build_paragraph_edges(candidates.filter("is_paragraph"), config.similarity)
    clustered = with_cluster_id(candidates.drop("buckets", "hashes"), "digest", edges)
    duplicate_passages = _with_first_doc_id(clustered, "cluster").filter(
        _IS_LATER_OCCURRENCE
    )
    removals = duplicate_passages.select("doc_key", "start", "stop", "kept_in").union(
        _find_repeated_windows(candidates)
    )
    drop_materialized(candidates)
    spans = store(
        removals.groupBy("doc_key").agg(
            F.collect_set(F.struct("start", "stop", "kept_in")).alias("spans")
        )
    )
    return salted_join(texts, spans, "doc_key", hot_keys, "left").mapInArrow(
        _remove_spans,
        "doc_id bigint, text string, n_words bigint, n_removed_words bigint,"
        " removed array<struct<start: int, stop: int, kept_in: bigint>>",
    )


def build_paragraph_edges(paragraphs: DataFrame, threshold: float) -> DataFrame:
    """Build edges connecting digests whose paragraphs share a bucket and have Jaccard similarity >= ``threshold``.

    Oversized buckets are first verified block by block. This merges most near-duplicates into one cluster, whose
    members need no further comparison with each other. Only the remaining paragraphs are then compared with the whole
    bucket, in tiles.
    """

    def verify_tile(tile: pa.Table) -> pa.Table:
        left, right = np.nonzero(
            np.triu(jaccard_matrix(tile["hashes"].combine_chunks()) >= threshold, 1)
        )
        return build_spanning_edges(
            tile["digest"].to_numpy(), union_roots(np.arange(len(tile)), left, right)
        )

    def build_verified_edges(members: DataFrame, *tile_cols: str) -> DataFrame:
        with_shingles = members.select("digest", "bucket", *tile_cols).join(
            distinct_paragraphs.drop("buckets"), "digest"
        )
        return store(
            with_shingles.groupBy("bucket", *tile_cols).applyInArrow(
                verify_tile, EDGE_SCHEMA
            )
        )

    distinct_paragraphs = store(
        paragraphs.select("digest", "buckets", "hashes").dropDuplicates(["digest"])
    )
    blocked = store(
        assign_blocks(
            _find_bucket_members(distinct_paragraphs), "bucket", "digest", "load"
        )
    )
    edges = build_verified_edges(blocked, "block")
    oversized_buckets = blocked.filter("all_blocks > 1").select(
        "bucket", "digest", "load"
    )
    if oversized_buckets.isEmpty():
        return edges
    flagged = store(
        with_majority_flag(
            with_cluster_id(oversized_buckets, "digest", edges), "bucket", "cluster"
        )
    )
    return edges.union(
        build_verified_edges(
            replicate_to_tiles(
                assign_blocks(flagged, "bucket", "digest", "load", "settled")
            ),
            "low",
            "high",
        )
    )


def jaccard_matrix(sets: pa.ListArray) -> np.ndarray:
    """Compute exact pairwise Jaccard similarities of non-empty lists, treated as sets. The diagonal is undefined."""
    values = sets.flatten().to_numpy()
    set_ids = pc.list_parent_indices(sets).to_numpy()
    order = np.argsort(values, kind="stable")
    unique_indices = order[find_run_offsets(values[order], set_ids[order])[:-1]]
    values = values[unique_indices]
    set_ids = set_ids[unique_indices]
    set_sizes = np.bincount(set_ids, minlength=len(sets))
    value_counts = np.diff(find_run_offsets(values))
    set_ids = set_ids[np.repeat(value_counts > 1, value_counts)]
    value_counts = value_counts[value_counts > 1]
    offsets = lengths_to_offsets(value_counts)
    intersections = np.zeros((len(sets), len(sets)))
    for start in range(0, len(value_counts), _SHINGLES_PER_MATMUL):
        chunk = value_counts[start : start + _SHINGLES_PER_MATMUL]
        incidence = np.zeros((len(sets), len(chunk)), np.float32)
        incidence[
            set_ids[offsets[start] : offsets[start + len(chunk)]],
            np.repeat(np.arange(len(chunk)), chunk),
        ] = 1
        intersections += incidence @ incidence.T
    return intersections / (set_sizes[:, None] + set_sizes - intersections)


def _compute_passage_buckets(texts: DataFrame, config: PassageDedupConfig) -> DataFrame:
    """Return each passage's ``doc_key``, its ``passage`` id within the document and its LSH ``buckets``."""

    def bucket_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            passages = config.passages(batch["text"])
            doc_keys = batch["doc_key"].take(passages["text"])
            yield pa.record_batch(
                {
                    "doc_key": doc_keys,
                    "passage": _compute_passage_ids(passages),
                    "buckets": passages["buckets"],
                }
            )

    return texts.mapInArrow(
        bucket_batches, "doc_key bigint, passage bigint, buckets array<bigint>"
    )


def _compute_passage_ids(passages: pa.RecordBatch) -> np.ndarray:
    return 2 * np.array(passages["start"], np.int64) + np.array(
        passages["is_paragraph"]
    )


def _find_colliding_passages(passages: DataFrame) -> DataFrame:
    """For each ``doc_key``, collect the ``passages`` that share a bucket with another document."""
    entries = passages.selectExpr("doc_key", "passage", "explode(buckets) AS bucket")
    collisions = with_group_aggregates(
        entries, "bucket", low=F.min("doc_key"), high=F.max("doc_key")
    ).filter("low != high")
    return store(
        collisions.groupBy("doc_key").agg(F.collect_set("passage").alias("passages"))
    )


def _extract_passage_fields(texts: DataFrame, config: PassageDedupConfig) -> DataFrame:
    """Return ``doc_id``, ``doc_key`` and the ``PASSAGE_FIELDS`` for each id in a row's ``passages`` column."""

    def extract_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            passages, requested_ids = config.passages(batch["text"]), batch["passages"]
            requested_keys = (
                pc.list_parent_indices(requested_ids).to_numpy() << 32
                | requested_ids.flatten().to_numpy()
            )
            passages = passages.filter(
                np.isin(
                    passages["text"].to_numpy() << 32 | _compute_passage_ids(passages),
                    requested_keys,
                )
            )
            doc_columns = {
                name: batch[name].take(passages["text"])
                for name in ("doc_id", "doc_key")
            }
            yield pa.record_batch(
                doc_columns
                | {
                    name: passages[name]
                    for name in passages.column_names
                    if name != "text"
                }
            )

    return texts.mapInArrow(
        extract_batches, f"doc_id bigint, doc_key bigint, {PASSAGE_FIELDS}"
    )


def _find_bucket_members(distinct_paragraphs: DataFrame) -> DataFrame:
    """Return ``bucket``, ``digest`` and ``load`` for multi-paragraph buckets, deduplicating buckets by member set."""
    load_sql = f"greatest(1D / {BLOCK_PARAGRAPHS}, size(hashes) / {SHINGLES_PER_BLOCK}) AS load"
    entries = distinct_paragraphs.selectExpr(
        "digest", load_sql, "explode(buckets) AS bucket"
    )
    bucket_stats = entries.groupBy("bucket").agg(
        F.count("*").alias("size"), F.expr("bit_xor(xxhash64(digest)) AS members")
    )
    distinct_buckets = store(
        bucket_stats.filter("size > 1")
        .groupBy("members")
        .agg(F.min("bucket").alias("bucket"))
    )
    return store(lookup_join(entries, distinct_buckets, "bucket", "left_semi"))


def _with_first_doc_id(passages: DataFrame, group_col: str) -> DataFrame:
    return with_group_aggregates(passages, group_col, kept_in=F.min("doc_id"))


def _find_repeated_windows(candidates: DataFrame) -> DataFrame:
    """Find windows that appear in an earlier document, within non-paragraph passages that are not exact duplicates."""
    non_paragraphs = candidates.filter("NOT is_paragraph").drop("buckets")
    first_occurrences = _with_first_doc_id(non_paragraphs, "digest").filter(
        f"NOT ({_IS_LATER_OCCURRENCE})"
    )
    window_hashes = store(
        first_occurrences.selectExpr(
            "doc_id", "doc_key", "start", "stop - size(hashes) + 1 AS stop", "hashes"
        )
    )
    windows = window_hashes.selectExpr(
        "doc_id", "doc_key", "start", "stop", "posexplode(hashes) AS (shift, window)"
    )
    repeated_windows = _with_first_doc_id(windows, "window").filter(
        _IS_LATER_OCCURRENCE
    )
    return repeated_windows.selectExpr(
        "doc_key", "start + shift", "stop + shift", "kept_in"
    )


def _remove_spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge each row's overlapping word ``spans`` and remove them from its text."""
    for batch in split_text_batches(batches):
        utf8 = Utf8.of(batch["text"])
        words = utf8.words()
        row_indices, word_starts, word_stops, kept_in = _merge_spans(
            batch["spans"], words.bounds
        )
        byte_starts = words.starts[word_starts]
        byte_stops = words.stops[word_stops - 1]
        span_offsets = np.searchsorted(row_indices, np.arange(len(batch) + 1))
        remaining_text = to_binary_array(
            utf8.bounds - lengths_to_offsets(byte_stops - byte_starts)[span_offsets],
            np.delete(utf8.data, concat_ranges(byte_starts, byte_stops)),
        )
        removed_spans = pa.record_batch(
            utf8.character_spans(row_indices, byte_starts, byte_stops)
            | {"kept_in": kept_in}
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "text": remaining_text.view(pa.string()),
                "n_words": np.diff(words.bounds),
                "n_removed_words": np.diff(
                    lengths_to_offsets(word_stops - word_starts)[span_offsets]
                ),
                "removed": to_list_array(span_offsets, removed_spans.to_struct_array()),
            }
        )


def _merge_spans(
    spans: pa.ListArray, word_offsets: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each merged span's row index, start, exclusive stop and ``kept_in``, using batch-wide word indices."""
    row_indices = pc.list_parent_indices(spans).to_numpy()
    starts, stops, kept_in = (field.to_numpy() for field in spans.flatten().flatten())
    order = np.lexsort((starts, row_indices))
    row_indices = row_indices[order]
    kept_in = kept_in[order]
    starts = starts[order] + word_offsets[row_indices]
    max_stops = np.maximum.accumulate(stops[order] + word_offsets[row_indices])
    run_offsets = find_run_offsets(
        row_indices, np.cumsum(starts > np.roll(max_stops, 1))
    )
    run_starts = run_offsets[:-1]
    return (
        row_indices[run_starts],
        starts[run_starts],
        max_stops[run_offsets[1:] - 1],
        np.minimum.reduceat(kept_in, run_starts),
    )
