"""Test word and n-gram lookups in sorted key arrays."""

import numpy as np
import pytest

from offerrank.llm.ngrams import KeyIndex, factorize, search_sorted_keys


def test_searches_in_sorted_order_and_returns_results_in_input_order(monkeypatch):
    searched_values = []
    original_searchsorted = np.searchsorted
    monkeypatch.setattr(
        np,
        "searchsorted",
        lambda keys, values: searched_values.extend(values)
        or original_searchsorted(keys, values),
    )
    positions = search_sorted_keys(
        np.array([-5, 2, 9]), np.array([9, 3, -5, 12, 2, 9, -7])
    )
    assert positions.tolist() == [2, 3, 0, 3, 1, 2, 3]
    assert searched_values == [-7, -5, 2, 3, 9, 9, 12]


@pytest.mark.parametrize("size", [1, 127, 128, 30_000])
def test_key_index_finds_all_keys_and_rarely_falls_back_to_binary_search(
    size, monkeypatch
):
    queries = np.random.default_rng(size).integers(-(2**63), 2**63, 2 * size + 500)
    keys = np.sort(queries[:size])
    expected = search_sorted_keys(keys, queries)
    searched_values = []
    original_searchsorted = np.searchsorted
    monkeypatch.setattr(
        np,
        "searchsorted",
        lambda keys, values: searched_values.extend(values)
        or original_searchsorted(keys, values),
    )
    np.testing.assert_array_equal(KeyIndex(keys).places(queries), expected)
    assert len(searched_values) < len(queries) / 4


@pytest.mark.parametrize("step", [1, 2**46, 2**55])
def test_factorize_assigns_sorted_codes_for_any_key_magnitude(step):
    keys = np.random.default_rng(1).integers(0, 128, 1_000) * step
    np.testing.assert_equal(factorize(keys), np.unique(keys, return_inverse=True))
