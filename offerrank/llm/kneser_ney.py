"""An interpolated modified Kneser-Ney language model (Chen and Goodman, 1998) with distributed counts.

Counts are sharded by the word preceding the predicted word. This co-locates everything an n-gram needs above the
unigram level: its count, its context total, and the continuation counts of all lower orders. The lexicon, which holds
the unigram counts, is sharded the same way. Scoring is therefore a join of the corpus n-grams with the shards. Only
the discounts and two totals are shipped in task closures.

During scoring, each shard is replicated to one or more shuffle partitions ("lanes") according to its estimated load.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass
from functools import reduce
from itertools import islice, pairwise, product

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerrank.llm.arrays import (
    SLICE_BYTES,
    to_list_array,
    lengths_to_offsets,
    release_free_memory,
    find_run_offsets,
    split_text_batches,
)
from offerrank.llm.frames import TEXT_SQL, WORD_COUNT_SQL, trigger_executor_gc, store
from offerrank.llm.ngrams import (
    GramCounts,
    Grams,
    KeyIndex,
    blocks,
    downcast_counts,
    pack_arrays,
    unpack_arrays,
)
from offerrank.schema import SEED
from offerrank.sources.files import read_json, write_json
from offerrank.sources.scratch import drop_materialized, write_parquet

MIN_SHARDS = 24
GRAMS_PER_SHARD = 1_000_000
GRAMS_PER_LANE = 2_000_000
# Large inputs are shuffled in several passes to limit peak disk usage. Each pass handles one group of shards and, when
# scoring, one group of texts. Together the passes cover all n-grams.
GRAMS_PER_PASS = 16_000_000
MAX_COUNTING_GROUPS = 3
MAX_SHARD_GROUPS = 2
MAX_TEXT_GROUPS = 4
# Fallback for orders whose counts are too sparse to estimate discounts.
DEFAULT_DISCOUNTS = (0.5, 1.0, 1.5)

# Log probabilities are summed as fixed-point integers, so results do not depend on summation order.
_UNITS_PER_NAT = 2**16
_LOAD_SAMPLE_FRACTION = 0.02
_PACKED_SCHEMA = "shard int, data array<binary>"
_COUNTS, _LEXICON, _REQUEST = range(3)


@dataclass(frozen=True)
class SmoothingParams:
    """Global model parameters. ``discounts[n - 1]`` holds the order-``n`` discounts for counts of 0, 1, 2 and 3+.

    ``even_share`` is the uniform share of the discounted unigram probability mass given to every word, seen or unseen.
    """

    n_shards: int
    discounts: list[list[float]]
    n_bigrams: int
    even_share: float

    @property
    def order(self) -> int:
        return len(self.discounts)

    def taken(self, length: int, counts: np.ndarray) -> np.ndarray:
        return np.take(self.discounts[length - 1], np.minimum(counts, 3))

    def unigrams(self, continuations: np.ndarray) -> np.ndarray:
        return (continuations - self.taken(1, continuations)) / max(
            self.n_bigrams, 1
        ) + self.even_share


@dataclass(frozen=True)
class KneserNey:
    """A fitted model. ``shards`` and ``lexicon`` are materialized tables of ``shard`` ids and their packed ``data``."""

    smoothing: SmoothingParams
    lexicon: DataFrame
    shards: DataFrame

    @classmethod
    def fit(cls, training_df: DataFrame, order: int = 3) -> "KneserNey":
        """Fit the model by counting all words and n-grams in ``text``. Empty input gives a uniform distribution."""
        if order < 2:
            raise ValueError("The order must be 2 or more")
        texts_df = store(_select_keyed_texts(training_df))
        n_grams = texts_df.selectExpr(f"sum({WORD_COUNT_SQL} + 1)").first()[0] or 0
        n_shards = max(MIN_SHARDS, math.ceil(n_grams / GRAMS_PER_SHARD))
        shard_masks = _build_shard_group_masks(
            n_shards, _compute_num_passes(n_grams, MAX_COUNTING_GROUPS)
        )
        shards_df = reduce(
            DataFrame.union,
            [store(_count_ngrams(texts_df, order, mask)) for mask in shard_masks],
        )
        drop_materialized(texts_df)
        lexicon_df = store(_count_words(shards_df))
        trigger_executor_gc(training_df.sparkSession)
        return cls(
            _fit_smoothing(shards_df, lexicon_df, order, n_shards),
            lexicon_df,
            shards_df,
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        write_parquet(self.shards, f"{folder}/shards")
        write_parquet(self.lexicon, f"{folder}/lexicon")
        write_json(spark, f"{folder}/smoothing.json", asdict(self.smoothing))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "KneserNey":
        smoothing = SmoothingParams(**read_json(spark, f"{folder}/smoothing.json"))
        return cls(
            smoothing,
            spark.read.parquet(f"{folder}/lexicon"),
            spark.read.parquet(f"{folder}/shards"),
        )

    def perplexities(self, docs: DataFrame) -> DataFrame:
        """Return ``text_key`` (the xxhash64 of ``text``) and per-token ``perplexity`` for each distinct text.

        The end-of-text token is included. To stop repetition of a common word from lowering perplexity, a word is
        scored as if seen once after ``MAX_RUN_LENGTH`` consecutive occurrences: its probability is divided by its
        count. The result is already materialized.
        """
        texts_df = _select_keyed_texts(docs)
        shard_loads = _estimate_shard_loads(texts_df, self.smoothing)
        shard_masks = _build_shard_group_masks(
            len(shard_loads),
            _compute_num_passes(
                self.smoothing.n_bigrams * self.smoothing.order, MAX_SHARD_GROUPS
            ),
        )
        n_buckets = _compute_num_passes(
            shard_loads.sum() / len(shard_masks), MAX_TEXT_GROUPS
        )
        lanes_per_shard = np.ceil(shard_loads / n_buckets / GRAMS_PER_LANE).astype(
            np.int64
        )
        bucket_dfs = (
            texts_df.filter(f"pmod(text_key, {n_buckets}) = {bucket}")
            for bucket in range(n_buckets)
        )
        cost_dfs = [
            store(
                self._text_costs(bucket_df, lengths_to_offsets(lanes_per_shard * mask))
            )
            for bucket_df, mask in product(bucket_dfs, shard_masks)
        ]
        perplexity = F.expr(
            f"exp(sum(cost) / sum(tokens) / {_UNITS_PER_NAT}) AS perplexity"
        )
        perplexities_df = store(
            reduce(DataFrame.union, cost_dfs).groupBy("text_key").agg(perplexity)
        )
        drop_materialized(*cost_dfs)
        trigger_executor_gc(docs.sparkSession)
        return perplexities_df

    def _text_costs(self, texts_df: DataFrame, lane_offsets: np.ndarray) -> DataFrame:
        """Sum ``cost`` (quantized negative log probability) and ``tokens`` per ``text_key``.

        Shard ``s`` is scored in partitions ``lane_offsets[s]:lane_offsets[s + 1]``, or skipped if that range is empty.
        """
        smoothing = self.smoothing
        offsets_col = F.lit(lane_offsets.tolist())

        def build_requests(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            # Choose the lane by partition id, so a retried task routes n-grams identically regardless of row order.
            partition_id = TaskContext.get().partitionId()
            for batch in _shard_ngrams(
                batches, smoothing.order, np.diff(lane_offsets) > 0
            ):
                shard_ids = batch["shard"].to_numpy()
                yield batch.set_column(
                    0,
                    "lane",
                    pa.array(
                        lane_offsets[shard_ids]
                        + partition_id % np.diff(lane_offsets)[shard_ids],
                        pa.int32(),
                    ),
                )

        def score_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            counts = shard_model = None
            for batch in batches:
                for kind, data, text_keys, token_counts in zip(
                    *batch.columns, strict=True
                ):
                    if kind.as_py() == _COUNTS:
                        release_free_memory()
                        counts = GramCounts.unpacked(data)
                    elif kind.as_py() == _LEXICON:
                        counts, shard_model = None, _ShardModel(
                            smoothing, counts, *islice(unpack_arrays(data), 3)
                        )
                    else:
                        grams = Grams.unpacked(data)
                        token_counts = token_counts.values.to_numpy()
                        factors = (
                            shard_model.factors(grams)
                            if shard_model
                            else np.full(token_counts.sum(), smoothing.even_share)
                        )
                        costs = np.add.reduceat(
                            _quantize_neg_log(factors),
                            lengths_to_offsets(token_counts)[:-1],
                        )
                        yield pa.record_batch(
                            {
                                "text_key": text_keys.values,
                                "cost": costs,
                                "tokens": token_counts,
                            }
                        )

        requests_df = texts_df.mapInArrow(
            build_requests,
            "lane int, data array<binary>, text_keys array<bigint>, tokens array<bigint>",
        )
        combined_df = requests_df.withColumn("kind", F.lit(_REQUEST))
        start = offsets_col[F.col("shard")]
        stop = offsets_col[F.col("shard") + 1]
        lane = F.explode(F.sequence(start, stop - 1)).alias("lane")
        for kind, model_df in ((_COUNTS, self.shards), (_LEXICON, self.lexicon)):
            replicated_df = model_df.filter(start < stop).select(
                lane, "data", F.lit(kind).alias("kind")
            )
            combined_df = combined_df.unionByName(
                replicated_df, allowMissingColumns=True
            )
        # Sort so that each task reads one shard's counts first, then streams the n-grams to score against them.
        partitioned_df = combined_df.repartitionById(
            int(lane_offsets[-1]), "lane"
        ).sortWithinPartitions("kind")
        partial_costs_df = partitioned_df.select(
            "kind", "data", "text_keys", "tokens"
        ).mapInArrow(score_partition, "text_key bigint, cost bigint, tokens bigint")
        return partial_costs_df.groupBy("text_key").agg(
            F.sum("cost").alias("cost"), F.sum("tokens").alias("tokens")
        )


def estimate_discounts(*counts_of_counts: int) -> np.ndarray:
    """Estimate the discounts for counts 0, 1, 2 and 3+ from the numbers of n-grams seen one to four times."""
    if all(counts_of_counts):
        base_discount = counts_of_counts[0] / (
            counts_of_counts[0] + 2 * counts_of_counts[1]
        )
        discounts = [
            count
            - (count + 1)
            * base_discount
            * counts_of_counts[count]
            / counts_of_counts[count - 1]
            for count in (1, 2, 3)
        ]
        if min(discounts) > 0:
            return np.array([0, *discounts])
    return np.array([0, *DEFAULT_DISCOUNTS])


class _NgramLevel:
    """One shard's n-grams of a single order. Discounted probabilities are computed on demand."""

    def __init__(self, smoothing: SmoothingParams, counts: GramCounts, length: int):
        contexts, grams, gram_counts = counts.levels[length - 2]
        totals = np.zeros(len(contexts) + 1)
        discount_mass = np.zeros(len(contexts) + 1)
        for block in blocks(len(grams)):
            context_idx = counts.divided(grams[block])[0]
            np.add.at(totals, context_idx, gram_counts[block].astype(float))
            np.add.at(
                discount_mass, context_idx, smoothing.taken(length, gram_counts[block])
            )
        # Unseen contexts back off entirely to the lower order.
        totals[-1] = discount_mass[-1] = 1
        self._passed_down = np.divide(discount_mass, totals, out=discount_mass)
        self._totals = downcast_counts(totals)
        self._smoothing = smoothing
        self._length = length
        self._n = np.pad(gram_counts, (0, 1))
        self.contexts = KeyIndex(contexts)
        self.grams = KeyIndex(grams)

    def probabilities(
        self,
        context_idx: np.ndarray,
        gram_idx: np.ndarray,
        lower_order_probs: np.ndarray,
    ) -> np.ndarray:
        """Return probabilities for the given context and n-gram indices, interpolated with ``lower_order_probs``."""
        gram_counts = self._n.take(gram_idx)
        discounted_probs = (
            gram_counts - self._smoothing.taken(self._length, gram_counts)
        ) / self._totals.take(context_idx)
        return (
            discounted_probs + self._passed_down.take(context_idx) * lower_order_probs
        )


class _ShardModel:
    """Probabilities derived from one shard's counts. The last entry of each array is the default for missing keys."""

    def __init__(
        self,
        smoothing: SmoothingParams,
        counts: GramCounts,
        ids: np.ndarray,
        continuations: np.ndarray,
        word_counts: np.ndarray,
    ):
        self._levels = [
            _NgramLevel(smoothing, counts, length)
            for length in range(2, smoothing.order + 1)
        ]
        self._counts = GramCounts(counts.words, [])
        self._words = KeyIndex(counts.words)
        self._unigrams, self._seen = (
            np.full(len(counts.words) + 1, default)
            for default in (smoothing.even_share, 1)
        )
        self._unigrams[ids], self._seen[ids] = (
            smoothing.unigrams(continuations),
            word_counts,
        )

    def factors(self, grams: Grams) -> np.ndarray:
        """Return one factor per n-gram. The product of a text's factors is its probability.

        A shard lacks the unigram probability of any word that never followed a word it owns. In that case the unigram
        probability is just a multiplicative term of the n-gram's probability, so each n-gram defers it to the next
        n-gram, whose shard owns that word. The first n-gram of a text supplies the term for the end-of-text token.
        """
        counts = self._counts
        ids = self._words.places(grams.words).take(grams.ids)
        probs, context_idx = self._unigrams[ids[-1]], 0
        for context_word_ids, level in zip(ids[-2::-1], self._levels, strict=True):
            context_idx = level.contexts.places(
                counts.extended(context_idx, context_word_ids)
            )
            probs = level.probabilities(
                context_idx,
                level.grams.places(counts.extended(context_idx, ids[-1])),
                probs,
            )
        probs *= self._unigrams[ids[-2]] / self._unigrams[ids[-1]]
        return np.where(grams.repeats, probs / self._seen[ids[-1]], probs)


def _quantize_neg_log(factors: np.ndarray) -> np.ndarray:
    return np.rint(-np.log(factors) * _UNITS_PER_NAT).astype(np.int64)


def _select_keyed_texts(docs: DataFrame) -> DataFrame:
    return docs.selectExpr(f"{TEXT_SQL} AS text").withColumn(
        "text_key", F.xxhash64("text")
    )


def _compute_num_passes(n_grams: float, max_passes: int) -> int:
    return min(max_passes, max(1, math.ceil(n_grams / GRAMS_PER_PASS)))


def _build_shard_group_masks(n_shards: int, n_groups: int) -> list[np.ndarray]:
    """Return one boolean mask per group, selecting the shards in that group."""
    return [np.arange(n_shards) % n_groups == group_id for group_id in range(n_groups)]


def _shard_ngrams(
    batches: Iterable[pa.RecordBatch], order: int, shard_mask: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield a row per text slice and selected ``shard``: packed n-grams in ``data``, and ``tokens`` per ``text_keys``."""
    release_free_memory()
    for batch in split_text_batches(batches, 2 * SLICE_BYTES):
        yield from _shard_slice_ngrams(batch, order, shard_mask)


def _shard_slice_ngrams(
    batch: pa.RecordBatch, order: int, shard_mask: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield the rows for one slice, if any. Its arrays are freed before the next slice's are allocated."""
    grams, text_idx = Grams.of(batch["text"], order)
    shard_ids = grams.shards(len(shard_mask))
    indices = np.flatnonzero(shard_mask[shard_ids])
    if not len(indices):
        return
    indices = indices[np.argsort(shard_ids[indices], kind="stable")]
    text_idx = text_idx[indices]
    shard_ids = shard_ids[indices]
    shard_offsets = find_run_offsets(shard_ids)
    text_offsets = find_run_offsets(shard_ids, text_idx)
    list_offsets = np.searchsorted(text_offsets, shard_offsets)
    yield pa.record_batch(
        {
            "shard": shard_ids[shard_offsets[:-1]].astype(np.int32),
            "data": [
                grams.take(indices[start:stop]).packed()
                for start, stop in pairwise(shard_offsets)
            ],
            "text_keys": to_list_array(
                list_offsets, batch["text_key"].take(text_idx[text_offsets[:-1]])
            ),
            "tokens": to_list_array(list_offsets, np.diff(text_offsets)),
        }
    )


def _count_ngrams(texts_df: DataFrame, order: int, shard_mask: np.ndarray) -> DataFrame:
    def extract_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            batch.select(["shard", "data"])
            for batch in _shard_ngrams(batches, order, shard_mask)
        )

    def count_shard(table: pa.Table) -> pa.Table:
        release_free_memory()
        return pa.table(
            {
                "shard": table["shard"][:1],
                "data": [GramCounts.of(table["data"]).packed()],
            }
        )

    return (
        texts_df.mapInArrow(extract_ngrams, _PACKED_SCHEMA)
        .groupBy("shard")
        .applyInArrow(count_shard, _PACKED_SCHEMA)
    )


def _count_words(shards_df: DataFrame) -> DataFrame:
    """Build each shard's lexicon: owned or predicted word ids, global continuation and word counts, and ownership flags."""

    def extract_word_counts(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for shard, data in _iter_shard_rows(batches):
            counts = GramCounts.unpacked(data)
            (owned_ids, bigrams, _), (_, grams, gram_counts), vocab_size = (
                counts.levels[0],
                counts.levels[-1],
                len(counts.words),
            )
            continuations = np.bincount(
                counts.divided(bigrams)[1], minlength=vocab_size
            )
            word_counts = np.bincount(
                counts.divided(grams)[1], gram_counts, vocab_size
            ).astype(np.int64)
            is_owned = np.bincount(owned_ids, minlength=vocab_size).astype(np.int8)
            ids = np.flatnonzero(continuations + is_owned).astype(np.int32)
            word_columns = {
                "word": counts.words[ids],
                "continuations": continuations[ids],
                "n": word_counts[ids],
            }
            yield pa.record_batch(
                {
                    "shard": np.full_like(ids, shard),
                    "id": ids,
                    "is_own": is_owned[ids],
                    **word_columns,
                }
            )

    def pack_shard(table: pa.Table) -> pa.Table:
        table = table.sort_by("id")
        data = pack_arrays(
            *(table[name].to_numpy() for name in ("id", "continuations", "n", "is_own"))
        )
        return pa.table({"shard": table["shard"][:1], "data": [data]})

    schema = (
        "shard int, id int, is_own tinyint, word bigint, continuations bigint, n bigint"
    )
    total_exprs = (
        f"sum({name}) OVER (PARTITION BY word) AS {name}"
        for name in ("continuations", "n")
    )
    totals_df = shards_df.mapInArrow(extract_word_counts, schema).selectExpr(
        "shard", "id", "is_own", *total_exprs
    )
    return totals_df.groupBy("shard").applyInArrow(pack_shard, _PACKED_SCHEMA)


def _fit_smoothing(
    shards_df: DataFrame, lexicon_df: DataFrame, order: int, n_shards: int
) -> SmoothingParams:
    """Estimate smoothing parameters from the number of n-grams of each order with a count of 1, 2, 3, 4 and 5+."""

    def build_histogram(length: int, counts: np.ndarray) -> pa.RecordBatch:
        histogram = np.bincount(np.minimum(counts, 5), minlength=6)
        return pa.record_batch(
            {"length": np.full(6, length), "n": np.arange(6), "grams": histogram}
        )

    def build_word_histograms(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, data in _iter_shard_rows(batches):
            _, continuations, _, is_owned = unpack_arrays(data)
            yield build_histogram(1, continuations[is_owned > 0])

    def build_ngram_histograms(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, data in _iter_shard_rows(batches):
            yield from (
                build_histogram(length, gram_counts)
                for length, (*_, gram_counts) in enumerate(
                    GramCounts.unpacked(data).levels, 2
                )
            )

    schema = "length bigint, n bigint, grams bigint"
    counts_of_counts = np.zeros((order, 6), np.int64)
    histograms_df = lexicon_df.mapInArrow(build_word_histograms, schema).union(
        shards_df.mapInArrow(build_ngram_histograms, schema)
    )
    for length, count, n_grams in (
        histograms_df.groupBy("length", "n").sum("grams").collect()
    ):
        counts_of_counts[length - 1, count] = n_grams
    discounts = [estimate_discounts(*row[1:5]).tolist() for row in counts_of_counts]
    n_words, n_bigrams = counts_of_counts[:2].sum(axis=1).tolist()
    discount_mass = (
        counts_of_counts[0]
        @ np.take(discounts[0], np.arange(6), mode="clip")
        / n_bigrams
        if n_bigrams
        else 1
    )
    return SmoothingParams(
        n_shards, discounts, n_bigrams, float(discount_mass / (n_words + 1))
    )


def _iter_shard_rows(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, pa.ListScalar]]:
    for batch in batches:
        yield from zip(batch["shard"].to_pylist(), batch["data"], strict=True)


def _estimate_shard_loads(
    texts_df: DataFrame, smoothing: SmoothingParams
) -> np.ndarray:
    """Estimate the number of n-gram lookups per shard from a sample. Used only for load balancing."""

    def count_ngrams_per_shard(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            loads = np.bincount(
                Grams.of(batch["text"], smoothing.order)[0].shards(smoothing.n_shards)
            )
            yield pa.record_batch({"shard": np.arange(len(loads)), "n": loads})

    loads = np.ones(smoothing.n_shards)
    sample_loads_df = texts_df.sample(_LOAD_SAMPLE_FRACTION, SEED).mapInArrow(
        count_ngrams_per_shard, "shard bigint, n bigint"
    )
    for shard, load in sample_loads_df.groupBy("shard").sum("n").collect():
        loads[shard] += load / _LOAD_SAMPLE_FRACTION
    return loads
