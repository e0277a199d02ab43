"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

from itertools import combinations
from random import Random

import numpy as np
import pytest

from termwise.llm.jaccard_join import JaccardJoin, JoinOptions, drop_near_duplicates
from termwise.llm.signature_tree import SignatureTree
from tests.builders import rows
from tests.llm import brute_force
from tests.llm.corpora import collect_by_id, make_documents, mutate_text, prose


def families():
    """Build borderline near duplicates, exact duplicates, a chain of overlapping texts, and footer-dominated texts."""
    chain_words = prose(2, 400).split()
    footer = prose(3, 60)
    texts = [
        *(mutate_text(prose(1, 120), 1 + seed % 4, seed) for seed in range(60)),
        *[prose(4, 50)] * 40,
        *(" ".join(chain_words[start : start + 100]) for start in range(0, 300, 9)),
        *(f"{prose(100 + seed, seed)} {footer}" for seed in range(25)),
        *(prose(200 + seed, 30) for seed in range(10)),
    ]
    Random(0).shuffle(texts)
    return dict(enumerate(texts))


@pytest.mark.parametrize("percent", [30, 60, 100])
def test_signature_tree_does_not_prune_similar_pairs(percent):
    rng = Random(percent)
    sets = [set(rng.sample(range(9), rng.randint(1, 8))) for _ in range(75)]
    tokens = [np.array(sorted(token_set), np.uint64) for token_set in sets]
    tree = SignatureTree(
        tokens, list(map(len, sets)), range(len(sets)), percent, spanning=False
    )
    assert sorted(sorted(link[:2]) for link in tree.links()) == [
        [a, b]
        for a, b in combinations(range(len(sets)), 2)
        if 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    ]


def test_dense_cluster_yields_only_spanning_tree_links():
    tokens = [
        np.delete(np.arange(100, dtype=np.uint64), member % 100)
        for member in range(2_000)
    ]
    assert (
        sum(
            1
            for _ in SignatureTree(
                tokens, [100] * 2_000, range(2_000), 80, spanning=True
            ).links()
        )
        == 1_999
    )


@pytest.mark.parametrize(
    "options",
    [
        JoinOptions(),
        JoinOptions(shard_bytes=4_000, block_shingles=1_500),
        JoinOptions(percent=65, block_shingles=600),
    ],
    ids=["whole neighbourhoods", "small blocks", "tiny blocks and a lower threshold"],
)
def test_groups_links_and_membership_match_brute_force(spark, as_if_large, options):
    texts = families()
    join = JaccardJoin(make_documents(spark, texts), options)
    assert collect_by_id(
        join.groups(), "n_shingles", "component_id"
    ) == brute_force.find_duplicate_groups(texts, options.percent)

    first_ids = {}
    members = {
        doc_id: (first_ids.setdefault(brute_force.shingles(text), doc_id),)
        for doc_id, text in texts.items()
    }
    assert collect_by_id(join.membership(), "representative_id") == members
    links = brute_force.find_similar_pairs(
        {doc_id: texts[doc_id] for doc_id in first_ids.values()}, options.percent
    )
    assert rows(join.links()) == sorted(
        (*pair, similarity) for pair, similarity in links.items()
    )


@pytest.fixture
def shipped(monkeypatch):
    """Record the number of shingle sets that each join pass sends for comparison."""
    counts = []
    original_compare = JaccardJoin._compare

    def count_and_compare(join, tiles, **options):
        counts.append(tiles.count())
        return original_compare(join, tiles, **options)

    monkeypatch.setattr(JaccardJoin, "_compare", count_and_compare)
    return counts


@pytest.mark.parametrize(
    ("own_words", "groups"), [(2, 2), (18, 601)], ids=["near copies", "one template"]
)
def test_dense_cluster_is_not_replicated_to_every_block_pair(
    spark, shipped, own_words, groups
):
    template = prose(1, 100)
    texts = {
        n: " ".join([template, *(f"own{n}-{word}" for word in range(own_words))])
        for n in range(600)
    }
    texts[600] = " ".join(template.split()[:70])
    result = JaccardJoin(
        make_documents(spark, texts), JoinOptions(block_shingles=5_000)
    ).groups()
    assert rows(result, "count(DISTINCT component_id)") == [(groups,)]
    # Each text is sent for two partitionings and once against the truncated text, which is replicated to all 31 blocks.
    assert sum(shipped) <= 3 * len(texts) + 31


def test_similar_clusters_below_threshold_skip_blockwise_comparison(spark, shipped):
    body = prose(1, 100)
    footers = [prose(2, 18), prose(3, 18)]
    texts = {n: f"{body} {footers[n % 2]} own{n}" for n in range(600)}
    # The footers are more frequent than the body, so both clusters have the same rarest shingles.
    texts |= {n: footers[n % 2] for n in range(600, 3_000)}
    result = JaccardJoin(
        make_documents(spark, texts), JoinOptions(block_shingles=5_000)
    ).groups()
    assert collect_by_id(result, "component_id") == {
        n: (n % 2 + 600 * (n >= 600),) for n in texts
    }
    assert shipped[1:] == [0]


def test_deduplication_has_inclusive_threshold_and_keeps_one_row_per_group(spark):
    def make_numbered_text(prefix, n_words):
        return " ".join(f"{prefix}{n}" for n in range(n_words))

    texts = [
        (1, make_numbered_text("a", 104)),
        (2, make_numbered_text("A", 84)),
        (3, make_numbered_text("b", 104)),
        (4, make_numbered_text("b", 83)),
    ]
    docs = make_documents(
        spark,
        [*texts, texts[0], (5, ""), (6, ""), (7, "x y"), (8, "X\ty"), (None, "x y")],
    )
    assert rows(drop_near_duplicates(docs), "doc_id") == [
        (None,),
        (1,),
        (3,),
        (4,),
        (5,),
        (6,),
        (7,),
    ]
