"""Near-duplicate detection using SimHash fingerprints and Gray-order indexes.

Fingerprints are deduplicated before the search. With the bits partitioned into ``max_distance + 1`` sets, any two
fingerprints within that Hamming distance match on at least one full set and therefore share a bucket. Buckets are
grouped into shards, each shard is searched with its own ``GrayIndex``, and the resulting edges are merged into
connected components. The result is exact.
"""

from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from offerrank.llm.arrays import split_text_batches
from offerrank.llm.components import (
    EDGE_SCHEMA,
    union_roots,
    build_spanning_edges,
    with_cluster_id,
)
from offerrank.llm.frames import (
    DOC_KEY_SQL,
    ROW_COLUMN,
    lookup_join,
    packed,
    store,
    select_texts,
    unpacked,
    with_group_aggregates,
    exclude_documents,
)
from offerrank.llm.gray_index import BITS, GrayIndex, move_mask_bits_to_top
from offerrank.operators.joins import union_all
from offerrank.session import get_shuffle_partitions

HASH_SEED = 42
FINGERPRINTS_PER_SHARD = 500_000

_SHINGLES_PER_STEP = 65_535


def simhash(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash of ASCII-lowercased text: the bits set in more than half of its shingle hashes.

    A text with fewer than ``shingle_words`` words is a single shingle. A text with no words has fingerprint 0.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(words[offset:] for offset in range(min(shingle_words, len(words)))),
            strict=False,
        ),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), ">u8")
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_STEP):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_STEP].view(np.uint8))
        bit_counts += bits.reshape(-1, BITS).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(np.packbits(2 * bit_counts > len(hashes)).tobytes())


def compute_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return ``doc_id``, ``doc_key`` and the SimHash ``fingerprint`` (as a signed integer) for every row."""

    def fingerprint_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            fingerprints = [
                simhash(text, shingle_words)
                for text in batch["text"].cast(pa.binary()).to_pylist()
            ]
            signed_fingerprints = pa.array(
                np.array(fingerprints, np.uint64).view(np.int64)
            )
            yield batch.drop_columns("text").append_column(
                "fingerprint", signed_fingerprints
            )

    texts = select_texts(docs, f"{DOC_KEY_SQL} AS doc_key")
    return texts.mapInArrow(
        fingerprint_batches, "doc_id bigint, doc_key bigint, fingerprint bigint"
    )


def build_fingerprint_edges(
    df: DataFrame, max_distance: int, shard_size: int = FINGERPRINTS_PER_SHARD
) -> DataFrame:
    """Build edges that connect exactly the ``fingerprint`` values transitively within ``max_distance`` bits."""

    def search_shard(shard: pa.Table) -> pa.Table:
        fingerprints = shard["fingerprint"].to_numpy()
        codes, equal_bits = move_mask_bits_to_top(
            fingerprints.view(np.uint64), shard["fixed"][0].as_py() % 2**BITS
        )
        roots = np.arange(len(fingerprints))
        for left, right in GrayIndex(codes).close_pairs(max_distance, equal_bits):
            roots = union_roots(roots, left, right)
        return build_spanning_edges(fingerprints, roots)

    distinct_fingerprints = store(df.select("fingerprint").distinct())
    num_shards = max(
        get_shuffle_partitions(df.sparkSession),
        distinct_fingerprints.count() // shard_size,
    )
    sharded = _assign_buckets(
        distinct_fingerprints, max_distance, shard_size
    ).withColumn("shard", F.pmod("bucket", F.lit(num_shards)))
    return (
        sharded.drop("bucket")
        .groupBy("fixed", "shard")
        .applyInArrow(search_shard, EDGE_SCHEMA)
    )


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return fingerprints with ``component_id``: the smallest ``doc_id`` transitively within ``max_distance`` bits.

    Null, empty and blank texts have fingerprint 0 and are matched like any other. Rows that share an id are grouped
    only by their text, so use ``cluster`` to tell their groups apart. ``component_id`` is null only if every id in the
    group is null.
    """
    fingerprints = store(compute_fingerprints(docs, shingle_words))
    clustered = with_cluster_id(
        fingerprints, "fingerprint", build_fingerprint_edges(fingerprints, max_distance)
    )
    return with_group_aggregates(clustered, "cluster", component_id=F.min("doc_id"))


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one row per group from ``find_near_duplicate_groups``: the one with the smallest ``doc_id``.

    Ties are broken by the smallest hash of id and text, then by the row's JSON representation.
    """
    groups = store(find_near_duplicate_groups(docs, shingle_words, max_distance))
    min_id_rows = groups.filter("doc_id <=> component_id")
    cluster_stats = min_id_rows.groupBy("cluster").agg(
        F.count("*").alias("rows"), F.min("doc_key").alias("winner")
    )
    tied_clusters = store(cluster_stats.filter("rows > 1"))
    duplicates = groups.filter("NOT doc_id <=> component_id")
    if tied_clusters.isEmpty():
        return exclude_documents(docs, duplicates)
    untied_docs = exclude_documents(
        docs,
        duplicates.unionByName(
            lookup_join(min_id_rows, tied_clusters, "cluster", "left_semi")
        ),
    )
    tied_docs = lookup_join(
        packed(docs, winner=F.expr(DOC_KEY_SQL)), tied_clusters, "winner", "left_semi"
    )
    return untied_docs.union(
        unpacked(
            tied_docs.groupBy("winner").agg(
                F.min_by(ROW_COLUMN, F.to_json(ROW_COLUMN)).alias(ROW_COLUMN)
            )
        )
    )


def _assign_buckets(
    fingerprints: DataFrame, max_distance: int, max_bucket_size: int
) -> DataFrame:
    """Bucket distinct fingerprints by their ``fixed`` bits, so that every pair within ``max_distance`` shares a bucket.

    Buckets larger than ``max_bucket_size`` are split recursively on the bits that are not yet fixed.
    """
    pending, masks, assigned = (
        fingerprints.selectExpr("fingerprint", "0L AS fixed"),
        {0},
        [],
    )
    while True:
        refined_masks = {mask: _refine_masks(mask, max_distance + 1) for mask in masks}
        map_entries_sql = ", ".join(
            f"{mask}L, array({', '.join(f'{child}L' for child in refined_masks[mask])})"
            for mask in refined_masks
        )
        members = pending.selectExpr(
            "fingerprint", f"explode(map({map_entries_sql})[fixed]) AS finer"
        ).selectExpr(
            "fingerprint",
            "finer AS fixed",
            "xxhash64(finer, fingerprint & finer) AS bucket",
        )
        bucket_sizes = (
            members.filter(f"bit_count(~fixed) > {max_distance}")
            .groupBy("bucket")
            .count()
        )
        oversized_buckets = store(bucket_sizes.filter(f"count > {max_bucket_size}"))
        if oversized_buckets.isEmpty():
            return union_all([*assigned, members])
        assigned.append(lookup_join(members, oversized_buckets, "bucket", "left_anti"))
        pending = store(
            lookup_join(members, oversized_buckets, "bucket", "left_semi")
            .drop("bucket")
            .distinct()
        )
        masks = {child for children in refined_masks.values() for child in children}


def _refine_masks(mask: int, num_parts: int) -> list[int]:
    """Split a signed mask's unset bits round-robin into ``num_parts`` sets and return the mask extended by each set."""
    free_bits = [1 << bit for bit in range(BITS - 1) if not mask >> bit & 1] + (
        [-(1 << BITS - 1)] if mask >= 0 else []
    )
    return [mask | sum(free_bits[part::num_parts]) for part in range(num_parts)]
