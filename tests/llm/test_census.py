from collections import Counter

import pytest

from lanemark.llm.blocks import BlockStore
from lanemark.llm.census import DistributedHashCounter
from lanemark.llm.words import EncodedWords
from lanemark.sources.scratch import workspace
from tests.builders import create_df
from tests.llm.corpora import generate_words


def test_level_count_scales_with_corpus_size():
    counters = [
        DistributedHashCounter.sized_for(n_hashes)
        for n_hashes in (0, 10**9, 10**12, 10**14)
    ]
    assert counters == [
        DistributedHashCounter(1, 1),
        DistributedHashCounter(501, 1),
        DistributedHashCounter(708, 2),
        DistributedHashCounter(369, 3),
    ]


@pytest.mark.parametrize(
    "census",
    [
        DistributedHashCounter(1, 1),
        DistributedHashCounter(5, 1),
        DistributedHashCounter(3, 3),
    ],
    ids=repr,
)
def test_each_block_receives_global_hash_counts(spark, census):
    texts = [
        " ".join(["everywhere", *generate_words(seed, 40, "abc")]) for seed in range(60)
    ] + [" " * 900, ""]

    def hash_words(block):
        words = EncodedWords.split(block["text"])
        return words.hashes()[words.codes]

    def lookup_word_counts(block, lookup_results):
        words = EncodedWords.split(block["text"])
        return {
            "word": words.vocabulary.take(words.codes),
            "count": census.counts(hash_words(block), lookup_results),
        }

    with workspace(spark) as scratch:
        blocks = BlockStore.store(
            create_df(spark, "text string", [(text,) for text in texts]).repartition(3),
            scratch,
            400,
        )
        result = blocks.map_with(
            census.take(blocks, hash_words, scratch),
            lookup_word_counts,
            "word string, count long",
        ).collect()
    expected = Counter(" ".join(texts).split())
    assert Counter(map(tuple, result)) == {
        (word, count): count for word, count in expected.items()
    }
