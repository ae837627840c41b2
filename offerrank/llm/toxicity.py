"""Toxicity scoring with multiple-instance learning: train on document labels and score individual sentences.

A sentence is toxic with probability ``sigmoid(bias + sum of its cue weights)``, where a cue is a word or word-prefix
feature. The document score is a noisy-OR over its sentences, with a ``leak`` term for causes the model cannot observe.
A sentence without cues has probability 0, so length alone never makes a document toxic.
"""

from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerrank.functions.values import sql_double
from offerrank.llm.arrays import (
    IS_SPACE,
    Utf8,
    to_list_array,
    build_byte_mask,
    offsets_to_group_ids,
    find_run_offsets,
    split_text_batches,
)
from offerrank.llm.frames import (
    select_labelled_texts,
    store,
    select_texts,
    deterministic_uniform_sql,
)
from offerrank.sources.files import read_json, write_json

PREFIX_LENGTHS = (4, 5, 6, 7)
# Cap each feature's count per document so that no single document dominates cue selection.
MAX_COUNT_PER_DOCUMENT = 3

_IS_WORD_BYTE = build_byte_mask(
    byte for byte in range(256) if byte > 0x7F or chr(byte).isalnum()
)
_IS_SENTENCE_END = build_byte_mask(b".!?")


@dataclass(frozen=True)
class ToxicityTrainingConfig:
    """Training hyperparameters. Up to roughly ``bytes_per_label`` bytes of text are sampled per label.

    Cues are the top ``max_cues`` features by G statistic, among those at least ``min_lift`` times as frequent in toxic
    documents and with a G statistic of at least ``min_evidence``. Each weight ``w`` has an elastic-net penalty of
    ``penalty * (w + w * w / 2)`` divided by its cue's G statistic, which favours significant cues over possibly
    spurious ones. The sentence ``bias`` is fixed, because a learned bias would absorb signal from the cue weights.
    """

    bytes_per_label: int = 64 * 2**20
    max_cues: int = 20_000
    min_lift: float = 4.0
    min_evidence: float = 10.8
    penalty: float = 0.5
    bias: float = -6.0
    steps: int = 300


@dataclass(frozen=True)
class ToxicityModel:
    """Noisy-OR model over weighted cues. A cue with a trailing space matches a whole word."""

    cues: list[str]
    weights: list[float]
    bias: float
    leak: float

    @classmethod
    def fit(
        cls,
        docs_df: DataFrame,
        labels_df: DataFrame,
        config: ToxicityTrainingConfig = ToxicityTrainingConfig(),
    ) -> "ToxicityModel":
        """Train on documents labelled 0 or 1 in ``labels_df.toxic``. Texts are deduplicated within each label.

        Null and conflicting labels are ignored. If either class is missing, the model has no cues and every score
        equals the leak probability.
        """
        sample_df, sample_fractions = _sample_training_data(
            docs_df, labels_df, config.bytes_per_label
        )
        class_counts = np.array(
            sample_df.agg(
                F.expr("count_if(label = 0)"), F.expr("count_if(label = 1)")
            ).first()
        )
        g_statistics = (
            _select_cues(sample_df, class_counts, config) if class_counts.all() else {}
        )
        penalties = config.penalty / np.array(list(g_statistics.values()))
        weights, leak = _fit_noisy_or(
            _collect_cue_hits(sample_df, list(g_statistics)),
            penalties,
            class_counts,
            1 / sample_fractions,
            config,
        )
        return cls(
            list(compress(g_statistics, weights)),
            weights[weights > 0].tolist(),
            config.bias,
            leak,
        )

    def score(self, docs_df: DataFrame, sentence_threshold: float = 0.5) -> DataFrame:
        """Return ``doc_id``, a ``score`` in [0, 1] and the ``offending`` sentences for each row, using only its text.

        A sentence is flagged if its score is at least ``sentence_threshold``, or if it is the highest-scoring sentence
        of a document that meets the threshold. Each is returned as a span in code points with its score. A null or
        empty text gets the leak probability as its score.
        """
        cues = pa.array(self.cues, pa.string())
        weights = np.array(self.weights)
        bias = self.bias
        leak = self.leak

        def score_batches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in split_text_batches(batches):
                sentences = _Sentences(batch["text"])
                hit_sentences, hit_cues = sentences.hits(cues)
                matched_sentences, inverse = np.unique(
                    hit_sentences, return_inverse=True
                )
                logits = bias + np.bincount(
                    inverse, weights[hit_cues], len(matched_sentences)
                )
                doc_idx = sentences.text[matched_sentences]
                scores = 1 - (1 - leak) * np.exp(
                    -np.bincount(doc_idx, np.logaddexp(0, logits), len(batch))
                )
                max_logits = np.full(len(batch), -np.inf)
                np.maximum.at(max_logits, doc_idx, logits)
                is_flagged = (
                    np.where(
                        logits == max_logits[doc_idx], scores[doc_idx], _sigmoid(logits)
                    )
                    >= sentence_threshold
                )
                spans = pa.record_batch(
                    sentences.spans(matched_sentences[is_flagged])
                    | {"score": _sigmoid(logits[is_flagged])}
                )
                offending = to_list_array(
                    np.searchsorted(doc_idx[is_flagged], np.arange(len(batch) + 1)),
                    spans.to_struct_array(),
                )
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"], "score": scores, "offending": offending}
                )

        schema = "doc_id bigint, score double, offending array<struct<start: int, stop: int, score: double>>"
        return select_texts(docs_df).mapInArrow(score_batches, schema)

    def save(self, spark: SparkSession, path: str) -> None:
        write_json(spark, path, asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ToxicityModel":
        return cls(**read_json(spark, path))


class _Sentences:
    """A batch of texts split into sentences at line breaks and at whitespace after ``.``, ``!`` or ``?``."""

    def __init__(self, texts: pa.Array):
        self._utf8 = utf8 = Utf8.of(texts)
        self.words = utf8.runs(_mark_word_bytes(utf8.data))
        lowercased = pc.binary_join_element_wise(
            pc.utf8_lower(self.words.distinct), "", " "
        )
        prefixes = (
            pc.utf8_slice_codeunits(lowercased, 0, length) for length in PREFIX_LENGTHS
        )
        self.features = [
            lowercased,
            *(
                pc.if_else(pc.equal(prefix, lowercased), "", prefix)
                for prefix in prefixes
            ),
        ]
        is_boundary = (utf8.data[1:] == ord("\n")) | _IS_SENTENCE_END[
            utf8.data[:-1]
        ] & IS_SPACE[utf8.data[1:]]
        self._edges = np.union1d(np.flatnonzero(is_boundary) + 1, utf8.bounds)
        self.text = np.searchsorted(utf8.bounds, self._edges[:-1], side="right") - 1

    def hits(self, cues: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (sentence index, cue index) matches in ascending order."""
        pairs = []
        for features in self.features:
            cue_idx = (
                pc.index_in(features, cues).fill_null(-1).to_numpy()[self.words.index]
            )
            matched_words = np.flatnonzero(cue_idx >= 0)
            pairs.append(
                (
                    np.searchsorted(
                        self._edges, self.words.starts[matched_words], side="right"
                    )
                    - 1
                )
                << 32
                | cue_idx[matched_words]
            )
        return np.divmod(np.unique(np.concatenate(pairs)), 2**32)

    def spans(self, sentence_idx: np.ndarray) -> dict[str, np.ndarray]:
        """Return each sentence's whitespace-trimmed span within its text. Each sentence must contain a word."""
        non_space_offsets = np.flatnonzero(~IS_SPACE[self._utf8.data])
        starts = non_space_offsets[
            np.searchsorted(non_space_offsets, self._edges[sentence_idx])
        ]
        stops = (
            non_space_offsets[
                np.searchsorted(non_space_offsets, self._edges[sentence_idx + 1]) - 1
            ]
            + 1
        )
        return self._utf8.character_spans(self.text[sentence_idx], starts, stops)


def _mark_word_bytes(data: np.ndarray) -> np.ndarray:
    """Return a byte mask of ASCII alphanumerics and all non-ASCII except punctuation (U+0080-00BF, U+2000-203F)."""
    is_word_byte = _IS_WORD_BYTE[data]
    is_word_byte[np.flatnonzero(data == 0xC2)[:, None] + np.arange(2)] = False
    is_word_byte[
        np.flatnonzero((data[:-1] == 0xE2) & (data[1:] == 0x80))[:, None] + np.arange(3)
    ] = False
    return is_word_byte


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _sample_training_data(
    docs_df: DataFrame, labels_df: DataFrame, bytes_per_label: int
) -> tuple[DataFrame, np.ndarray]:
    """Return a stratified sample of ``text``, ``label`` and ``bag`` hash, and the sampling fraction of each label."""
    labelled_df = select_labelled_texts(
        docs_df, labels_df, "toxic", "octet_length(text) AS n_bytes"
    )
    class_bytes = labelled_df.agg(
        *(F.expr(f"sum(IF(label = {label}, n_bytes, 0))") for label in (0, 1))
    ).first()
    fractions = np.array(
        [min(1.0, bytes_per_label / (n_bytes or 1)) for n_bytes in class_bytes]
    )
    sample_df = labelled_df.filter(
        f"{deterministic_uniform_sql('text')} < IF(label = 0, {sql_double(fractions[0])}, {sql_double(fractions[1])})"
    )
    return (
        store(
            sample_df.selectExpr(
                "text", "label", "xxhash64(text, label) AS bag"
            ).dropDuplicates(["bag"])
        ),
        fractions,
    )


def _select_cues(
    sample_df: DataFrame, class_counts: np.ndarray, config: ToxicityTrainingConfig
) -> dict[str, float]:
    """Select cues by a G-test on feature counts in clean and toxic documents, and return each cue's G statistic."""

    def count_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            sentences = _Sentences(batch["text"])
            encoded = pa.concat_arrays(sentences.features).dictionary_encode()
            word_features = encoded.indices.to_numpy().reshape(
                len(sentences.features), -1
            )
            occurrences = (
                offsets_to_group_ids(sentences.words.bounds) << 32
                | word_features[:, sentences.words.index]
            )
            pairs, pair_counts = np.unique(occurrences, return_counts=True)
            (doc_idx, feature_idx), pair_counts = np.divmod(pairs, 2**32), np.minimum(
                pair_counts, MAX_COUNT_PER_DOCUMENT
            )
            is_toxic = batch["label"].to_numpy()[doc_idx] == 1
            counts = [
                np.bincount(feature_idx, pair_counts * class_mask).astype(np.int64)
                for class_mask in (~is_toxic, is_toxic)
            ]
            yield pa.record_batch(
                [encoded.dictionary, *counts], ["feature", "clean", "toxic"]
            )

    priors = dict(
        zip(
            ("clean", "toxic"),
            map(sql_double, class_counts / class_counts.sum()),
            strict=True,
        )
    )
    g_statistic_sql = " + ".join(
        f"IF({column} > 0, 2 * {column} * ln({column} / (clean + toxic) / {priors[column]}), 0)"
        for column in priors
    )
    candidates_df = (
        sample_df.mapInArrow(
            count_features, "feature string, clean bigint, toxic bigint"
        )
        .groupBy("feature")
        .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
        .filter(
            f"feature != '' AND toxic / {priors['toxic']} >= {config.min_lift} * clean / {priors['clean']}"
        )
        .selectExpr("feature", f"{g_statistic_sql} AS evidence")
        .filter(F.col("evidence") >= config.min_evidence)
        .orderBy(F.desc("evidence"), "feature")
    )
    return {row.feature: row.evidence for row in candidates_df.head(config.max_cues)}


def _collect_cue_hits(sample_df: DataFrame, cues: list[str]) -> pa.Table:
    """Collect ``bag``, ``label``, ``sentence`` and ``cue`` for every match, in an order independent of shuffling."""
    cue_array = pa.array(cues, pa.string())

    def find_hits(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            sentences = _Sentences(batch["text"])
            sentence_idx, cue_idx = sentences.hits(cue_array)
            bags = batch.select(["bag", "label"]).take(sentences.text[sentence_idx])
            yield bags.append_column("sentence", pa.array(sentence_idx)).append_column(
                "cue", pa.array(cue_idx)
            )

    hits = sample_df.mapInArrow(
        find_hits, "bag bigint, label int, sentence bigint, cue bigint"
    ).toArrow()
    return hits.sort_by([(name, "ascending") for name in ("bag", "sentence", "cue")])


def _fit_noisy_or(
    hits: pa.Table,
    penalties: np.ndarray,
    class_counts: np.ndarray,
    class_weights: np.ndarray,
    config: ToxicityTrainingConfig,
) -> tuple[np.ndarray, float]:
    """Fit non-negative cue weights and the leak probability to the document labels using Adam."""
    bags, labels, sentences, cue_idx = (column.to_numpy() for column in hits.columns)
    sentence_offsets = find_run_offsets(bags, sentences)
    bag_offsets = find_run_offsets(bags)
    sentence_idx = offsets_to_group_ids(sentence_offsets)
    bag_idx = offsets_to_group_ids(bag_offsets)[sentence_offsets[:-1]]
    labels = labels[bag_offsets[:-1]]
    # Documents without cues collapse into one extra bag per class. A clean pseudo-count of 1 keeps the leak below 1.
    unmatched_counts = class_counts - np.bincount(labels, minlength=2) + [1, 0]
    is_toxic = np.append(labels, [0, 1]) == 1
    bag_weights = (
        np.append(class_weights[labels], class_weights * unmatched_counts)
        / class_weights.min()
    )

    def compute_gradient(weights: np.ndarray, leak_logit: float) -> np.ndarray:
        logits = config.bias + np.bincount(sentence_idx, weights[cue_idx], len(bag_idx))
        hazard = np.logaddexp(0, leak_logit) + np.bincount(
            bag_idx, np.logaddexp(0, logits), len(is_toxic)
        )
        bag_gradient = bag_weights * np.where(
            is_toxic, np.exp(-hazard) / np.expm1(-hazard), 1
        )
        cue_gradient = np.bincount(
            cue_idx,
            (bag_gradient[bag_idx] * _sigmoid(logits))[sentence_idx],
            len(penalties),
        ) + penalties * (1 + weights)
        return np.append(cue_gradient, bag_gradient.sum() * _sigmoid(leak_logit))

    params = np.append(np.full(len(penalties), -config.bias / 2), -4.0)
    first_moment = np.zeros_like(params)
    second_moment = np.zeros_like(params)
    for step in range(1, config.steps + 1):
        gradient = compute_gradient(params[:-1], params[-1])
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.99 * second_moment + 0.01 * gradient**2
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
        )
        params -= 0.3 * (1 - step / config.steps) * direction
        params[:-1] = np.maximum(params[:-1], 0)
    return params[:-1], float(_sigmoid(params[-1]))
