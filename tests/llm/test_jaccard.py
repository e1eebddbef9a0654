"""Test the Jaccard similarity join against a brute-force comparison of all shingle set pairs."""

from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from lotwatch.llm import jaccard
from lotwatch.llm.jaccard import (
    drop_near_duplicates,
    find_near_duplicates,
    find_similar_pairs,
)
from lotwatch.llm.queries import near_copy_components
from lotwatch.llm.shingles import Similarity, build_bitmap, fold_bitmaps, shingle_sets
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    corpus,
    apply_random_edits,
    split_lowercase_words,
    generate_text,
    smallest_id,
    read_parquet_rows,
)
from tests.support import collect_sorted_rows

# Near-duplicate clusters of varying similarity, plus texts dominated by one shared passage.
NEAR_DUPLICATE_ROWS = list(
    enumerate(
        [
            apply_random_edits(generate_text(size, size), variant % 9, variant)
            for size in (12, 40, 150)
            for variant in range(70)
        ]
        + [
            f"{generate_text('passage', 60)} {generate_text(seed, seed % 25)}"
            for seed in range(90)
        ]
    )
)


def extract_shingles(text, width):
    words = split_lowercase_words(text)
    return frozenset(
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, 1))
        if words
    )


def all_links(rows, similarity):
    sets = [extract_shingles(text, similarity.width) for _, text in rows]
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(sets[a] & sets[b])
        if (
            overlap
            and (score := Fraction(overlap, len(sets[a]) + len(sets[b]) - overlap))
            >= similarity.ratio
        ):
            yield a, b, float(score)


def expected_components(rows, similarity):
    components = [{node} for node in range(len(rows))]
    for a, b, _ in all_links(rows, similarity):
        if components[a] is not components[b]:
            components[a] |= components[b]
            for node in components[b]:
                components[node] = components[a]
    return Counter(
        (
            doc_id,
            len(extract_shingles(text, similarity.width)),
            smallest_id(rows[node][0] for node in component),
            len(component),
        )
        for (doc_id, text), component in zip(rows, components)
    )


def collect_components(components_df):
    return Counter(
        collect_sorted_rows(
            components_df, "doc_id", "n_shingles", "component_id", "component_size"
        )
    )


def test_threshold_is_inclusive_and_components_are_transitive(spark):
    words = [f"w{i}" for i in range(40)]
    texts = [words[:17], words[:20], words[:23], words[20:36], words[20:39]]
    docs = corpus(spark, list(enumerate(map(" ".join, texts))))
    assert collect_sorted_rows(
        find_near_duplicates(docs, Similarity(1, 0.85)), "doc_id", "component_id"
    ) == list(enumerate([0, 0, 0, 3, 4]))


@pytest.mark.parametrize(
    ("similarity", "block_nodes"),
    [(Similarity(4, 0.85), 2), (Similarity(5, 0.8), 256), (Similarity(2, 0.5), 5)],
)
def test_components_match_brute_force_across_block_sizes(
    spark, many_partitions, similarity, block_nodes
):
    components_df = find_near_duplicates(
        corpus(spark, NEAR_DUPLICATE_ROWS), similarity, block_nodes
    )
    assert collect_components(components_df) == expected_components(
        NEAR_DUPLICATE_ROWS, similarity
    )


def test_similar_pairs_of_distinct_sets_are_returned_once(spark):
    pairs_df, membership_df = find_similar_pairs(
        corpus(spark, NEAR_DUPLICATE_ROWS), block_nodes=8
    )
    set_id_by_doc = dict(collect_sorted_rows(membership_df))
    edges = {
        (*sorted((set_id_by_doc[a], set_id_by_doc[b])), score)
        for a, b, score in all_links(NEAR_DUPLICATE_ROWS, Similarity())
    }
    assert collect_sorted_rows(pairs_df) == sorted(
        edge for edge in edges if edge[2] < 1
    )


def test_prunes_candidates_that_only_share_a_common_passage(spark, monkeypatch):
    rows = [
        (
            doc_id,
            f"{generate_text(0, 40, ['lengthy', 'syllables'])} {generate_text(doc_id, 40)}",
        )
        for doc_id in range(300)
    ]
    original_compare = jaccard._Join.compare
    tile_row_counts = []

    def compare_spy(join, tiles, spanning):
        tile_row_counts.append(tiles.selectExpr("explode(tiles)").count())
        return original_compare(join, tiles, spanning)

    monkeypatch.setattr(jaccard, "COMMON_SHINGLES", 0)
    monkeypatch.setattr(jaccard._Join, "compare", compare_spy)
    assert (
        find_near_duplicates(corpus(spark, rows), block_nodes=8).filter("kept").count()
        == 300
    )
    assert tile_row_counts[0] >= 300 and tile_row_counts[1] == 0


def test_edge_case_rows_match_brute_force(odd_docs):
    assert collect_components(find_near_duplicates(odd_docs)) == expected_components(
        EDGE_CASE_ROWS, Similarity()
    )


def test_deduplication_keeps_one_row_per_component_with_all_columns(odd_docs):
    deduplicated_df = drop_near_duplicates(odd_docs)
    assert deduplicated_df.columns == odd_docs.columns
    assert [row[0] for row in collect_sorted_rows(deduplicated_df, "doc_id")] == [
        -9,
        1,
        2,
        3,
        4,
        6,
        6,
        10,
        11,
        12,
        None,
        None,
    ]


def test_empty_corpus_has_no_components(no_docs):
    assert find_near_duplicates(no_docs).count() == 0


def test_job_matches_brute_force(spark, sample_dir):
    rows = read_parquet_rows(sample_dir, "documents", "doc_id", "text")
    assert collect_components(
        near_copy_components(spark, sample_dir)
    ) == expected_components(rows, Similarity(4, 0.85))


def test_bitmaps_give_tight_lower_bound_on_symmetric_difference():
    sets = shingle_sets(pa.array([text for _, text in NEAR_DUPLICATE_ROWS[140:210]]), 4)
    bitmaps = fold_bitmaps(
        [build_bitmap(shingles, 4 << i % 3) for i, shingles in enumerate(sets)]
    )
    pairs = list(combinations(range(len(sets)), 2))
    hamming_distances = np.array(
        [np.bitwise_count(bitmaps[a] ^ bitmaps[b]).sum() for a, b in pairs]
    )
    difference_sizes = np.array([len(np.setxor1d(sets[a], sets[b])) for a, b in pairs])
    assert (hamming_distances <= difference_sizes).all()
    assert hamming_distances.sum() > 0.9 * difference_sizes.sum()


def test_tile_of_near_duplicates_yields_only_spanning_tree_edges():
    sets = sorted(
        shingle_sets(
            pa.array(
                [
                    apply_random_edits(generate_text(0, 300), 1, variant)
                    for variant in range(200)
                ]
            ),
            5,
        ),
        key=len,
    )
    assert len(list(Similarity().links(sets, np.arange(200), spanning=True))) == 199
