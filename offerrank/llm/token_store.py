"""Store token ids as raw binary shards, with a minimal perfect hash index for constant-time lookup by key.

Directory layout::

    shards/*.bin    raw little-endian unsigned token ids, with documents in ascending doc_id order
    index/*.idx     one file per hash partition of the keys: the pilots, then one INDEX_RECORD_DTYPE record per slot
    keys/           Parquet table of all keys
    manifest.json   the token id dtype and the ordered file lists, written last

A key is a ``doc_id`` and a ``copy`` number, the zero-based position among rows with that id. The index stores
fingerprints instead of keys. Each task attempt writes to a unique file name and only the manifest commits a file to the
store, so failed and retried tasks are safe. File I/O uses ``pyarrow.fs``; the directory must be on storage shared by
all executors.
"""

import math
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

from offerrank.llm.arrays import (
    SLICE_BYTES,
    to_binary_array,
    lengths_to_offsets,
    find_run_offsets,
    split_text_batches,
)
from offerrank.llm.chunk_encoder import ChunkEncoder, prepare_tokenizer
from offerrank.llm.frames import store, select_texts
from offerrank.llm.perfect_hash import (
    PILOT_DTYPE,
    bucket_count,
    compute_buckets,
    find_pilots,
    compute_slots,
)
from offerrank.session import get_task_slots
from offerrank.sources.files import resolve_hadoop_path, read_json, write_json

SHARD_TEXT_BYTES = 64 * 2**20
KEYS_PER_INDEX_PART = 500_000
INDEX_RECORD_DTYPE = np.dtype(
    [("fingerprint", "<i8"), ("offset", "<i8"), ("n_tokens", "<i4"), ("shard", "<i4")]
)

# The key hash and fingerprint are both XXH64 hashes of the key string. The seed matches Spark's xxhash64, so readers
# can compute them without Spark.
_HASH_SEED = 42
_KEY_TEXT_SQL = "concat(coalesce(STRING(doc_id), 'None'), '/', copy)"
_KEY_HASH_EXPRS = (
    f"xxhash64({_KEY_TEXT_SQL}) AS key_hash",
    f"xxhash64(concat('#', {_KEY_TEXT_SQL})) AS fingerprint",
)
_MAX_COALESCE_GAP_BYTES = 64 * 2**10


@dataclass(frozen=True)
class TokenStore:
    """Reader for a token store.

    ``shards`` lists (file, token count) by shard id, and ``index_parts`` lists (file, key count) by partition id.
    """

    folder: str
    id_type: str
    shards: list[tuple[str | None, int]]
    index_parts: list[tuple[str | None, int]]

    def get(self, doc_id: int | None, copy: int = 0) -> np.ndarray | None:
        """Return a document's token ids, or None for an unknown key. Needs three small reads and no Spark job."""
        key_strings = (f"{doc_id}/{copy}", f"#{doc_id}/{copy}")
        key_hash, fingerprint = np.array(
            [[xxh64_intdigest(key.encode(), _HASH_SEED)] for key in key_strings],
            np.uint64,
        )
        partition_id = int(key_hash.view(np.int64)[0]) % len(self.index_parts)
        _, records = self.look_up(partition_id, key_hash, fingerprint.view(np.int64))
        return (
            self.read_ids(records["shard"][0], records["offset"], records["n_tokens"])
            if len(records)
            else None
        )

    def look_up(
        self, partition_id: int, key_hashes: np.ndarray, fingerprints: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Look up keys in one index partition and return a mask of the keys found, along with their records."""
        file_name, n_keys = self.index_parts[partition_id]
        if not n_keys:
            return np.zeros(len(key_hashes), bool), np.zeros(0, INDEX_RECORD_DTYPE)
        hashes = key_hashes.view(np.uint64)
        counts = np.ones(len(key_hashes), np.int64)
        with _open_input_file(f"{self.folder}/{file_name}") as file:
            pilots = _read_items(
                file, PILOT_DTYPE, compute_buckets(hashes, n_keys), counts
            )
            records_offset = bucket_count(n_keys) * PILOT_DTYPE.itemsize
            records = _read_items(
                file,
                INDEX_RECORD_DTYPE,
                compute_slots(hashes, pilots, n_keys),
                counts,
                records_offset,
            )
        is_found = records["fingerprint"] == fingerprints
        return is_found, records[is_found]

    def read_ids(
        self, shard_id: int, offsets: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        """Read and concatenate the token ids of several documents from one shard."""
        with _open_input_file(f"{self.folder}/{self.shards[shard_id][0]}") as file:
            return _read_items(file, np.dtype(self.id_type), offsets, counts)


def write_token_store(
    docs_df: DataFrame,
    store_dir: str,
    tokenizer_path: str,
    end_id: int,
    shard_text_bytes: int = SHARD_TEXT_BYTES,
    keys_per_part: int = KEYS_PER_INDEX_PART,
) -> TokenStore:
    """Tokenize every row, append ``end_id`` to each and write a store to ``store_dir``, which must not exist.

    A null or empty text is stored as ``end_id`` alone. Rows with the same id are all stored, ordered by text hash, with
    copy numbers 0, 1, ... Null ids sort last and are valid keys. Special tokens that appear literally in a text are
    encoded to their special ids, matching ``Tokenizer.encode``.
    """
    spark = docs_df.sparkSession
    file_system, hadoop_path = resolve_hadoop_path(spark, store_dir)
    if file_system.exists(hadoop_path):
        raise FileExistsError(
            f"{store_dir} exists and is left alone; choose a new folder"
        )
    store_dir = file_system.makeQualified(hadoop_path).toString()
    tokenizer = Tokenizer.from_file(tokenizer_path)
    id_type = "<u2" if max(end_id, *tokenizer.get_vocab().values()) < 2**16 else "<u4"

    texts_df = select_texts(docs_df)
    text_bytes = texts_df.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_shards = max(get_task_slots(spark), math.ceil(text_bytes / shard_text_bytes))
    locations_df = store(
        _write_shards(
            _range_partition_by_id(texts_df, n_shards),
            store_dir,
            prepare_tokenizer(tokenizer),
            end_id,
            id_type,
        )
    )
    shard_files_df = locations_df.groupBy("shard", "file").sum("n_tokens")

    entries_df = store(_with_copy_numbers(locations_df.drop("file")))
    n_partitions = max(
        get_task_slots(spark), math.ceil(entries_df.count() / keys_per_part)
    )
    index_files_df = _write_index(_with_key_hashes(entries_df, n_partitions), store_dir)
    entries_df.select("doc_id", "copy").write.parquet(f"{store_dir}/keys")

    token_store = TokenStore(
        store_dir,
        id_type,
        _collect_file_list(shard_files_df, n_shards),
        _collect_file_list(index_files_df, n_partitions),
    )
    manifest = {
        name: value for name, value in asdict(token_store).items() if name != "folder"
    }
    write_json(spark, f"{store_dir}/manifest.json", manifest)
    return token_store


def open_token_store(spark: SparkSession, store_dir: str) -> TokenStore:
    file_system, hadoop_path = resolve_hadoop_path(spark, store_dir)
    return TokenStore(
        file_system.makeQualified(hadoop_path).toString(),
        **read_json(spark, f"{store_dir}/manifest.json"),
    )


def read_stored_keys(spark: SparkSession, token_store: TokenStore) -> DataFrame:
    return spark.read.parquet(f"{token_store.folder}/keys")


def fetch_documents(token_store: TokenStore, keys_df: DataFrame) -> DataFrame:
    """Fetch one document per distinct key (``doc_id``, ``copy``) using the index. Unknown keys are dropped.

    ``start`` is the document's token offset in the whole store, ``n_tokens`` includes the end token, and ``payload``
    holds the token ids as little-endian unsigned 32-bit integers.
    """
    store_broadcast = keys_df.sparkSession.sparkContext.broadcast(asdict(token_store))

    def look_up_partition(keys: pa.Table) -> pa.Table:
        hashes = keys["key_hash"].to_numpy(), keys["fingerprint"].to_numpy()
        is_found, records = TokenStore(**store_broadcast.value).look_up(
            keys["part"][0].as_py(), *hashes
        )
        locations = {
            name: records[name].astype(np.int64)
            for name in ("shard", "offset", "n_tokens")
        }
        return pa.table(
            {name: keys[name].filter(is_found) for name in ("doc_id", "copy")}
            | locations
        )

    def read_payloads(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = TokenStore(**store_broadcast.value)
        shard_offsets = lengths_to_offsets([size for _, size in reader.shards])
        for batch in batches:
            shard_ids, offsets, counts = (
                batch[name].to_numpy() for name in ("shard", "offset", "n_tokens")
            )
            metadata = batch.select(["doc_id", "copy", "n_tokens"]).append_column(
                "start", shard_offsets[shard_ids] + offsets
            )
            for start, stop in pairwise(
                find_run_offsets(shard_ids, np.cumsum(counts) // SLICE_BYTES)
            ):
                token_ids = reader.read_ids(
                    shard_ids[start], offsets[start:stop], counts[start:stop]
                ).astype("<u4")
                payloads = to_binary_array(
                    lengths_to_offsets(counts[start:stop]) * token_ids.itemsize,
                    token_ids,
                )
                yield metadata.slice(start, stop - start).append_column(
                    "payload", payloads
                )

    distinct_keys_df = keys_df.selectExpr(
        "BIGINT(doc_id) AS doc_id", "BIGINT(copy) AS copy"
    ).distinct()
    keys_by_partition = _with_key_hashes(
        distinct_keys_df, len(token_store.index_parts)
    ).groupBy("part")
    locations_df = keys_by_partition.applyInArrow(
        look_up_partition,
        "doc_id bigint, copy bigint, shard bigint, offset bigint, n_tokens bigint",
    )
    # Use one task per shard, because the size of these narrow rows does not reflect the payloads they will fetch.
    by_shard_df = locations_df.repartitionById(
        len(token_store.shards), F.col("shard").cast("int")
    )
    return by_shard_df.sortWithinPartitions("offset").mapInArrow(
        read_payloads,
        "doc_id bigint, copy bigint, n_tokens bigint, start bigint, payload binary",
    )


def _range_partition_by_id(texts_df: DataFrame, n_shards: int) -> DataFrame:
    """Range-partition and sort by id. The input partition id breaks ties, so identical rows can span shards."""
    sort_keys = [F.col("doc_id").asc_nulls_last(), "digest", "origin"]
    keyed_df = texts_df.selectExpr(
        "*", "xxhash64(text) AS digest", "spark_partition_id() AS origin"
    )
    return (
        keyed_df.repartitionByRange(n_shards, *sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select("doc_id", "text")
    )


def _write_shards(
    texts_df: DataFrame, store_dir: str, tokenizer: Tokenizer, end_id: int, id_type: str
) -> DataFrame:
    """Write each partition as one shard and return the location of each document."""
    tokenizer_broadcast = texts_df.sparkSession.sparkContext.broadcast(tokenizer)

    def write_shard(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        text_batches = split_text_batches(batches)
        if (first_batch := next(text_batches, None)) is None:
            return
        shard_id = TaskContext.get().partitionId()
        encoder = ChunkEncoder(tokenizer_broadcast.value)
        tokens_written = 0
        file_name = f"shards/{shard_id:06d}-{uuid.uuid4().hex}.bin"
        with _open_output_stream(f"{store_dir}/{file_name}") as file:
            for batch in chain([first_batch], text_batches):
                token_ids = encoder.encode(batch["text"])
                list_offsets = token_ids.offsets.to_numpy()
                file.write(
                    np.insert(
                        token_ids.values.to_numpy().astype(id_type),
                        list_offsets[1:],
                        end_id,
                    ).tobytes()
                )
                doc_offsets = tokens_written + lengths_to_offsets(
                    np.diff(list_offsets) + 1
                )
                tokens_written = doc_offsets[-1]
                shard_columns = {
                    "shard": pa.repeat(shard_id, len(batch)),
                    "file": pa.repeat(file_name, len(batch)),
                }
                range_columns = {
                    "offset": doc_offsets[:-1],
                    "n_tokens": np.diff(doc_offsets),
                }
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"]} | range_columns | shard_columns
                )

    return texts_df.mapInArrow(
        write_shard,
        "doc_id bigint, offset bigint, n_tokens bigint, shard bigint, file string",
    )


def _with_copy_numbers(locations_df: DataFrame) -> DataFrame:
    """Number the rows of each id in storage order.

    To limit skew, each window partition holds at most one shard's rows, or one row per shard.
    """
    locations_df = locations_df.withColumn("run", F.struct("doc_id", "shard"))
    run_counts_df = locations_df.groupBy("run").count()
    run_offsets_df = run_counts_df.selectExpr(
        "run",
        "sum(count) OVER (PARTITION BY run.doc_id ORDER BY run.shard) - count AS earlier",
    )
    copy_number = F.expr(
        "earlier + row_number() OVER (PARTITION BY run ORDER BY offset) - 1"
    )
    return (
        locations_df.join(run_offsets_df, "run")
        .withColumn("copy", copy_number)
        .drop("run", "earlier")
    )


def _with_key_hashes(keys_df: DataFrame, n_partitions: int) -> DataFrame:
    return keys_df.selectExpr("*", *_KEY_HASH_EXPRS).withColumn(
        "part", F.pmod("key_hash", F.lit(n_partitions))
    )


def _write_index(entries_df: DataFrame, store_dir: str) -> DataFrame:
    def write_partition(keys: pa.Table) -> pa.Table:
        partition_id = keys["part"][0].as_py()
        hashes = keys["key_hash"].to_numpy().view(np.uint64)
        pilots = find_pilots(hashes)
        records = np.zeros(len(keys), INDEX_RECORD_DTYPE)
        slots = compute_slots(
            hashes, pilots[compute_buckets(hashes, len(keys))], len(keys)
        )
        for field in INDEX_RECORD_DTYPE.names:
            records[field][slots] = keys[field].to_numpy()
        file_name = f"index/{partition_id:06d}-{uuid.uuid4().hex}.idx"
        with _open_output_stream(f"{store_dir}/{file_name}") as file:
            file.write(pilots.tobytes() + records.tobytes())
        return pa.table(
            {"part": [partition_id], "file": [file_name], "n_keys": [len(keys)]}
        )

    return entries_df.groupBy("part").applyInArrow(
        write_partition, "part bigint, file string, n_keys bigint"
    )


def _collect_file_list(
    files_df: DataFrame, min_length: int
) -> list[tuple[str | None, int]]:
    """Collect one (id, file, size) row per file into a list indexed by id, padded to at least ``min_length``."""
    files_by_id = {
        file_id: (file_name, size) for file_id, file_name, size in files_df.collect()
    }
    return [
        files_by_id.get(file_id, (None, 0))
        for file_id in range(max(min_length, max(files_by_id, default=0) + 1))
    ]


def _resolve_uri(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop URI to an Arrow file system and path."""
    if uri.startswith("file:"):
        return LocalFileSystem(), uri.removeprefix("file:")
    return FileSystem.from_uri(uri.replace("s3a://", "s3://"))


def _open_output_stream(uri: str) -> pa.NativeFile:
    file_system, path = _resolve_uri(uri)
    file_system.create_dir(path.rpartition("/")[0])
    return file_system.open_output_stream(path)


def _open_input_file(uri: str) -> pa.NativeFile:
    file_system, path = _resolve_uri(uri)
    return file_system.open_input_file(path)


def _read_items(
    file: pa.NativeFile,
    dtype: np.dtype,
    offsets: np.ndarray,
    counts: np.ndarray,
    base_offset: int = 0,
) -> np.ndarray:
    """Read and concatenate item ranges from an array starting at byte ``base_offset``, coalescing nearby reads."""
    starts = base_offset + offsets * dtype.itemsize
    stops = base_offset + (offsets + counts) * dtype.itemsize
    order = np.argsort(starts)
    gaps = np.flatnonzero(
        starts[order[1:]] - stops[order[:-1]] > _MAX_COALESCE_GAP_BYTES
    )
    chunks = [b""] * len(order)
    for read_group in np.split(order, gaps + 1):
        read_start = int(starts[read_group[0]])
        data = file.read_at(int(stops[read_group].max()) - read_start, read_start)
        for i in read_group:
            chunks[i] = data[starts[i] - read_start : stops[i] - read_start]
    return np.frombuffer(b"".join(chunks), dtype)
