"""Memory that Python workers take for a part of a job, and keep after it."""

import os
import tracemalloc

import numpy as np
import pyarrow as pa

from stayledger.llm import bpe, passages


def test_search_of_a_shard_needs_little_memory():
    # Made-up words for the test: 2,000 passages cut from one long text.
    numbers = np.random.default_rng(1)
    text = numbers.integers(0, 1 << 63, 30_000).astype(np.uint64)
    words = [text[at:at + 90] for at in numbers.integers(0, 29_000, 2_000)]
    ids = np.arange(len(words))
    tracemalloc.start()
    try:
        of, offset, windows, first = passages.search_shard(ids, ids, ids, words, 50)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert windows.sum() == 2_000 * 41 and (first <= of).all() and (first < of).any()
    assert peak < 80 * sum(map(len, words))


class Caught:
    """Stands for a table; gives back the function that its tasks would run."""

    def select(self, *_):
        return self

    def mapInArrow(self, run, schema):
        return run


def test_other_jobs_free_the_token_cache():
    bpe.encoder(bpe.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))
    assert bpe._encoders
    batch = pa.record_batch([pa.array([1]), pa.array(["one two three"])], names=["doc_id", "text"])
    assert [b.num_rows for b in passages.all_passages(Caught(), 50)(iter([batch]))] == [0]
    assert not bpe._encoders


def test_small_token_cache_gives_the_same_ids():
    encoder = bpe.WordPairEncoder(bpe.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))
    # Made-up words for the test.
    texts = [" ".join(f"word{i * j % 997}" for j in range(200)) for i in range(50)]
    usual = [list(ids) for text in texts for ids in encoder.encode([text])]
    assert encoder._known_bytes > 100_000
    encoder.cached_bytes = 20_000
    assert [list(ids) for text in texts for ids in encoder.encode([text])] == usual
    assert encoder._known_bytes < 100_000
