from unittest.mock import patch

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.samples import generate_text
from tidewatch.llm import words
from tidewatch.llm.ragged import Ragged

BATCHES = st.lists(st.lists(st.text("aé\0", max_size=12), unique=True), max_size=8)


@settings(max_examples=100, deadline=None)
@given(BATCHES, st.sampled_from([8, 200, 5000]))
def test_lookup_returns_correct_rows_for_any_cache_size(batches, cache_bytes):
    with patch.object(words, "CACHE_BYTES", cache_bytes):
        cache = words.WordCache(Ragged.of_code_points)
        for batch in batches * 2:
            rows = cache.lookup(pa.array(batch, pa.string()))
            assert ["".join(map(chr, rows[row])) for row in range(len(rows))] == batch


def test_cache_hits_do_not_depend_on_word_order():
    computed = []

    def compute(new_words):
        computed.extend(new_words)
        return Ragged.of_code_points(new_words)

    cache = words.WordCache(compute)
    vocabulary = sorted(set(generate_text(1, 20_000).split()))
    cache.lookup(pa.array(vocabulary))
    cache.lookup(pa.array(vocabulary[::-1]))
    assert len(vocabulary) <= len(computed) < 1.01 * len(vocabulary)
