"""Test the memory usage of the language model's tasks and the optimizations that limit it."""

import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh3_64_intdigest

import corpus_pipeline
from offerrank.llm import kneser_ney
from offerrank.llm.ngrams import (
    BOUNDARY_TOKEN,
    GramCounts,
    Grams,
    KeyIndex,
    factorize,
    search_sorted_keys,
    unpack_arrays,
)
from tests.llm import corpus

N_GRAMS = 400_000


def measure_peak_memory(func):
    """Call ``func`` and return its result and peak traced memory in bytes."""
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def get_major_gc_count(spark):
    """Return the number of full JVM garbage collections, which Spark reports as ``MajorGCCount``."""
    metrics = getattr(spark._jvm, "org.apache.spark.metrics.GarbageCollectionMetrics$")
    return getattr(metrics, "MODULE$").getMetricValues(None)[2]


@pytest.fixture(scope="module")
def crowded_texts():
    """Return skewed synthetic texts. Every other word is the same, so ``N_GRAMS`` of their n-grams share a shard."""
    word_ids = np.random.default_rng(1).integers(0, 2_000, (N_GRAMS // 1_000, 1_000))
    return [" ".join(f"the w{word_id}" for word_id in row) for row in word_ids]


def test_loading_skewed_shard_uses_under_45_bytes_per_ngram(spark, crowded_texts):
    model = kneser_ney.KneserNey.fit(
        corpus.documents(spark, corpus.make_documents(crowded_texts))
    )
    shard_rows = model.shards.join(
        model.lexicon.withColumnRenamed("data", "lexicon"), "shard"
    ).collect()
    largest_shard = max(shard_rows, key=lambda row: sum(map(len, row.data)))
    counts = pa.scalar(largest_shard.data)
    lexicon = list(unpack_arrays(pa.scalar(largest_shard.lexicon)))[:3]
    _, peak_bytes = measure_peak_memory(
        lambda: kneser_ney._ShardModel(
            model.smoothing, GramCounts.unpacked(counts), *lexicon
        )
    )
    assert peak_bytes < 45 * N_GRAMS


def test_fitting_scoring_and_encoding_each_trigger_major_gc(spark, small_dir):
    docs_df = corpus.documents(spark, corpus.make_documents(["one two three"]))
    initial_gc_count = get_major_gc_count(spark)
    model = kneser_ney.KneserNey.fit(docs_df)
    gc_count_after_fit = get_major_gc_count(spark)
    model.perplexities(docs_df)
    gc_count_after_scoring = get_major_gc_count(spark)
    corpus_pipeline.encode(spark, docs_df, small_dir)
    assert (
        initial_gc_count
        < gc_count_after_fit
        < gc_count_after_scoring
        < get_major_gc_count(spark)
    )


def test_counting_is_exact_and_uses_under_50_bytes_per_ngram(crowded_texts):
    batches = [Grams.of(pa.array(crowded_texts[start::8]), 3)[0] for start in range(8)]
    packed = pa.array([batch.packed() for batch in batches])
    counts, peak_bytes = measure_peak_memory(lambda: GramCounts.of(packed).packed())
    expected = Counter(
        ngram
        for batch in batches
        for ngram in zip(*batch.words[batch.ids].tolist(), strict=True)
    )
    bigram_counts, trigram_counts = (
        sorted(n.tolist()) for *_, n in GramCounts.unpacked(pa.scalar(counts)).levels
    )
    assert trigram_counts == sorted(expected.values())
    assert bigram_counts == sorted(Counter(ngram[1:] for ngram in expected).values())
    assert peak_bytes < 50 * expected.total()


def test_factorize_allocates_only_one_temporary_copy():
    keys = np.random.default_rng(2).integers(0, 5_000, N_GRAMS)
    actual, peak_bytes = measure_peak_memory(lambda: factorize(keys))
    np.testing.assert_equal(actual, np.unique(keys, return_inverse=True))
    assert peak_bytes < 2.25 * keys.nbytes


def test_building_large_key_index_avoids_full_temporary_copies():
    queries = np.random.default_rng(3).integers(-(2**63), 2**63, 2 * N_GRAMS)
    keys = np.sort(queries[:N_GRAMS])
    index, peak_bytes = measure_peak_memory(lambda: KeyIndex(keys))
    np.testing.assert_array_equal(
        index.places(queries), search_sorted_keys(keys, queries)
    )
    assert peak_bytes < 2.75 * keys.nbytes


@pytest.mark.parametrize("copies", [127, 128, 32_767, 32_768])
def test_counts_do_not_overflow_at_integer_dtype_boundaries(copies):
    packed = pa.array([Grams.of(pa.array(["word"] * copies), 2)[0].packed()])
    counts = GramCounts.unpacked(pa.scalar(GramCounts.of(packed).packed()))
    assert counts.levels[0][2].tolist() == [copies, copies]


@pytest.mark.parametrize("kind", [pa.string(), pa.large_string()])
def test_splits_words_on_ascii_whitespace_only(kind):
    # Synthetic texts with control characters and non-ASCII whitespace around and between words.
    texts = (
        ["", " ", "\n\r \t", "傷　🚗"]
        + ["{0}a{0}{0}b{0}c{0}".format(chr(code_point)) for code_point in range(256)]
        + [""]
    )
    ngrams, text_indices = Grams.of(pa.array(["cut off", *texts], kind)[1:], 2)
    expected = [
        (text_index, word_hash)
        for text_index, words in enumerate(map(corpus.words_in, texts))
        for word_hash in [
            *map(xxh3_64_intdigest, map(str.encode, words)),
            BOUNDARY_TOKEN,
        ]
    ]
    assert (
        list(
            zip(
                text_indices.tolist(),
                ngrams.words.view(np.uint64)[ngrams.ids[-1]].tolist(),
                strict=True,
            )
        )
        == expected
    )
