"""Test passage deduplication against a brute-force, all-pairs reference implementation."""

from collections import defaultdict
from itertools import combinations, groupby

import pytest

from offerrank.llm import jobs, substrings
from offerrank.llm.passages import Banding, PassageDedupConfig
from offerrank.llm.substrings import remove_repeated_passages
from offerrank.sources.tables import read_table
from tests.llm.corpus import (
    make_document,
    documents,
    replace_words,
    find_connected_components,
    make_documents,
    make_edge_case_rows,
    prose,
    words_in,
)
from tests.support import as_tuples, assert_same_rows


def split_paragraphs(text, min_words):
    for is_short, lines in groupby(
        map(words_in, (text or "").split("\n")), lambda line: 0 < len(line) < min_words
    ):
        yield from [[word for line in lines for word in line]] if is_short else lines


def compute_expected_remaining_words(rows, min_words=50):
    """Return each row's ID and words, excluding windows and near-duplicate paragraphs seen in an earlier document."""
    ranks = [float("inf") if row[0] is None else row[0] for row in rows]
    words = [words_in(row[1]) for row in rows]
    spans = defaultdict(list)
    paragraphs = []
    for row_idx, row in enumerate(rows):
        for offset in range(len(words[row_idx]) - min_words + 1):
            spans[tuple(words[row_idx][offset : offset + min_words])].append(
                (row_idx, range(offset, offset + min_words))
            )
        offset = 0
        for paragraph in split_paragraphs(row[1], min_words):
            if len(paragraph) >= min_words:
                paragraphs.append(
                    (
                        row_idx,
                        range(offset, offset + len(paragraph)),
                        set(zip(*(paragraph[shift:] for shift in range(5)))),
                    )
                )
            offset += len(paragraph)
    shingle_sets = enumerate(shingles for *_, shingles in paragraphs)
    similar_pairs = [
        (i, j)
        for (i, a), (j, b) in combinations(shingle_sets, 2)
        if not a.isdisjoint(b) and len(a & b) / len(a | b) >= 0.8
    ]
    for (row_idx, span, _), root in zip(
        paragraphs, find_connected_components(len(paragraphs), similar_pairs)
    ):
        spans[root].append((row_idx, span))
    removed_offsets = [set() for _ in rows]
    for occurrences in spans.values():
        min_rank = min(ranks[row_idx] for row_idx, _ in occurrences)
        for row_idx, span in occurrences:
            removed_offsets[row_idx].update(span if ranks[row_idx] > min_rank else ())
    return [
        (
            row[0],
            [
                word
                for offset, word in enumerate(words[i])
                if offset not in removed_offsets[i]
            ],
        )
        for i, row in enumerate(rows)
    ]


def assert_matches_brute_force(result_df, rows):
    actual = result_df.collect()
    assert_same_rows(
        [(row.doc_id, words_in(row.text)) for row in actual],
        compute_expected_remaining_words(rows),
    )
    assert all(
        row.n_words - row.n_removed_words == len(words_in(row.text)) for row in actual
    )


def test_banding_uses_longest_bands_that_meet_target_recall():
    banding = PassageDedupConfig().banding
    assert banding == Banding(14, 4) and banding.collision_chance(
        0.8
    ) >= 0.999 > Banding(13, 4).collision_chance(0.8)
    with pytest.raises(ValueError, match="recall"):
        Banding.tuned(0.1, 0.999, 8)


def test_removes_only_exact_and_near_duplicate_passages(spark):
    passage = prose("pasted", 50, line_words=20)
    short_passage = prose("short", 49)
    paragraph = prose("paragraph", 90)
    texts = [
        f"{prose(1)} {passage} {prose(2)} {short_passage} end\n{paragraph}",
        f"傷🚗 start {passage} stop",
        f"start {short_passage} stop",
        f"Title\n{replace_words(paragraph, 45)}\nEnd",
        f"Title\n{replace_words(paragraph, 10, 30, 60, 80)}\nEnd",
        f"{prose(3, 60)}\n{prose(3, 60)}",
    ]
    rows_by_id = {
        row.doc_id: row
        for row in remove_repeated_passages(
            documents(spark, make_documents(texts))
        ).collect()
    }
    assert [rows_by_id[doc_id].text for doc_id in range(6)] == [
        texts[0],
        "傷🚗 start  stop",
        texts[2],
        "Title\n\nEnd",
        *texts[4:],
    ]
    assert [
        (texts[1][span.start : span.stop], span.kept_in)
        for span in rows_by_id[1].removed
    ] == [(passage, 0)]
    assert [rows_by_id[doc_id].n_removed_words for doc_id in range(6)] == [
        0,
        50,
        0,
        90,
        0,
        0,
    ]


def test_removes_near_duplicates_regardless_of_line_wrapping(spark):
    def wrap_lines(text, words_per_line, separator="\n"):
        words = text.split()
        return separator.join(
            " ".join(words[start : start + words_per_line])
            for start in range(0, len(words), words_per_line)
        )

    paragraph = prose("paragraph", 90)
    texts = [
        wrap_lines(paragraph, 30),
        f"Title\n\n{wrap_lines(replace_words(paragraph, 45), 12)}\n \r\nEnd",
        f"{prose(1, 60)}\n{wrap_lines(replace_words(paragraph, 44), 49)}\n{prose(2, 60)}",
        replace_words(paragraph, 46),
        wrap_lines(replace_words(paragraph, 43), 30, "\n\n"),
    ]
    actual = sorted(
        remove_repeated_passages(documents(spark, make_documents(texts))).collect()
    )
    assert [row.n_removed_words for row in actual] == [0, 90, 90, 90, 0]
    assert actual[1].text == "Title\n\n\n \r\nEnd"


def test_finds_all_near_duplicates_in_oversized_bucket(spark, monkeypatch):
    monkeypatch.setattr(substrings, "BLOCK_PARAGRAPHS", 12)
    base_text = prose("crowd", 70)
    near_duplicates = [
        replace_words(base_text, 25 + i % 20, mark=f"near{i}") for i in range(50)
    ]
    dissimilar_texts = [
        replace_words(base_text, 10, 25, 40, 55, mark=f"far{i}") for i in range(12)
    ]
    rows = make_documents(
        [
            *dissimilar_texts,
            *near_duplicates,
            *(replace_words(text, 33) for text in dissimilar_texts),
        ]
    )
    assert_matches_brute_force(remove_repeated_passages(documents(spark, rows)), rows)


def test_edge_case_rows_match_brute_force(spark, without_broadcasts):
    rows = [
        *make_edge_case_rows(),
        make_document(None, prose("repeated")),
        *make_documents(["the " * 300, "a " + "the " * 60, prose("long", 3_000)]),
    ]
    assert_matches_brute_force(remove_repeated_passages(documents(spark, rows)), rows)


def test_empty_input_returns_empty_result(spark):
    assert remove_repeated_passages(documents(spark, [])).isEmpty()


def test_deduplicated_passages_job_matches_brute_force(spark, small_dir):
    rows = as_tuples(read_table(spark, small_dir, jobs.DOCUMENTS))
    assert_matches_brute_force(jobs.deduplicated_passages(spark, small_dir), rows)
