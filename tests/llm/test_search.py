"""Tests for BM25 search against reference SQL and brute-force scoring. The small texts are synthetic."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from itertools import count

import numpy as np
import pyarrow as pa
import pytest

from seriescast.llm import queries, search, signatures
from seriescast.llm.search import Bm25, SearchIndex, build_index
from seriescast.llm.signatures import TIERS, IndexBlock, term_hashes
from seriescast.llm.terms import Terms
from seriescast.llm.texts import Texts
from tests.llm.builders import (
    EDGE_CASE_TEXTS,
    run_corpus_sql,
    documents,
    items,
    plain_terms,
    random_text,
    with_clashing_columns,
)
from tests.support import assert_same_rows, values


def brute_force_bm25(
    docs: list[tuple], query_rows: list[tuple], k: int = 10, k1: int = 8, b: int = 90
) -> Counter:
    term_freqs = [
        (doc_id, counts)
        for doc_id, text in docs
        if (counts := Counter(plain_terms(text)))
    ]
    n_docs = len(term_freqs)
    n_terms = sum(counts.total() for _, counts in term_freqs)
    doc_freqs = Counter(term for _, counts in term_freqs for term in counts)
    idf = {
        term: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1)))
        for term, n in doc_freqs.items()
    }

    def score(terms: set[str], counts: Counter) -> int:
        length_norm = 100 - b + b * counts.total() * n_docs // n_terms
        return sum(
            idf[t] * (10**9 * counts[t] // (1000 * counts[t] + k1 * length_norm))
            for t in terms
            if t in counts
        )

    terms_by_item, rows = defaultdict(set), Counter()
    for item_id, text in query_rows:
        terms_by_item[item_id].update(plain_terms(text))
    for item_id, terms in terms_by_item.items():
        top_k = sorted(
            (-score(terms, counts), doc_id is None, doc_id)
            for doc_id, counts in term_freqs
        )[:k]
        rows.update(
            (item_id, rank, doc_id, -neg_score)
            for rank, (neg_score, _, doc_id) in enumerate(top_k, 1)
            if neg_score
        )
    return rows


@pytest.fixture
def indexed(spark, tmp_path):
    index_ids = count()

    def make_index(docs: list[tuple]) -> SearchIndex:
        return build_index(
            with_clashing_columns(documents(spark, docs), "slices"),
            f"{tmp_path}/{next(index_ids)}",
        )

    return make_index


@pytest.fixture(scope="module")
def tangle() -> tuple[list[tuple], list[tuple]]:
    """Return documents (a third are duplicates) and queries with term skew, varied lengths, and null and repeated IDs."""
    rng = random.Random(2)
    words = [*random_text(0, 60).split(), "É", "é", "X1"]

    def make_text(n_words: int) -> str:
        return ", ".join(
            rng.choices(
                words, [1 / rank for rank in range(1, len(words) + 1)], k=n_words
            )
        )

    duplicate_text = make_text(12)
    texts = [
        *(make_text(int(2 ** rng.uniform(0, 11))) for _ in range(200)),
        *[duplicate_text] * 100,
        *EDGE_CASE_TEXTS,
    ]
    docs = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    query_rows = list(
        enumerate(
            [
                *(make_text(n_words) for n_words in range(1, 20)),
                duplicate_text,
                "unheard",
                *EDGE_CASE_TEXTS,
            ]
        )
    )
    docs += [*docs[:5], (None, "one"), (None, "one")]
    return docs, [
        *query_rows,
        query_rows[3],
        (4, make_text(5)),
        (None, "one"),
        (None, "x1"),
    ]


def test_query_matches_reference_sql_and_brute_force(
    spark, corpus_dir, corpus, benchmark_items
):
    result = queries.best_matching_documents(spark, corpus_dir)
    assert_same_rows(
        result, run_corpus_sql(corpus_dir, queries.BEST_MATCHING_DOCUMENTS_SQL)
    )
    assert Counter(values(result)) == brute_force_bm25(
        list(corpus.items()), benchmark_items
    )


def test_index_is_reusable_across_ranking_params_with_edge_cases_and_ties(
    spark, indexed, tangle
):
    docs, query_rows = tangle
    index = indexed(docs)
    query_df = with_clashing_columns(items(spark, query_rows), "term", "terms")
    assert Counter(values(index.search(query_df))) == brute_force_bm25(docs, query_rows)
    assert Counter(values(index.search(query_df, 3, Bm25(0, 0)))) == brute_force_bm25(
        docs, query_rows, 3, 0, 0
    )
    assert Counter(
        values(index.search(query_df, 500, Bm25(20, 100)))
    ) == brute_force_bm25(docs, query_rows, 500, 20, 100)


def test_queries_exceeding_broadcast_size_are_batched(
    spark, indexed, tangle, monkeypatch
):
    batch_sizes = []
    build_batch = search._QueryBatch.of
    monkeypatch.setattr(
        search._QueryBatch,
        "of",
        lambda batch, *args: batch_sizes.append(len(batch))
        or build_batch(batch, *args),
    )
    docs, query_rows = tangle
    assert Counter(
        values(indexed(docs).search(items(spark, query_rows), block_bytes=16_000))
    ) == brute_force_bm25(docs, query_rows)
    assert len(batch_sizes) > 1 and max(batch_sizes) < len(query_rows) / 2


def test_multiple_indexes_are_searched_as_one_corpus(spark, indexed, tangle, tmp_path):
    docs, query_rows = tangle
    indexed(docs[:100]), indexed(docs[100:])
    combined_index = SearchIndex.open(spark, f"{tmp_path}/0", f"{tmp_path}/1")
    assert Counter(
        values(combined_index.search(items(spark, query_rows)))
    ) == brute_force_bm25(docs, query_rows)


def test_long_texts_and_queries_are_not_truncated(spark, indexed):
    long_text = f"{random_text(0, 400_000)} {'again ' * 70_000} last"
    docs = [(1, long_text), (2, "last"), (3, random_text(0, 50))]
    query_rows = [(1, "last again"), (2, long_text)]
    assert Counter(
        values(indexed(docs).search(items(spark, query_rows)))
    ) == brute_force_bm25(docs, query_rows)


@pytest.mark.parametrize(
    ("docs", "asked"),
    [([], [(1, "a")]), ([(1, None), (2, "?")], [(1, "a")]), ([(1, "a")], [])],
)
def test_empty_index_or_queries_return_no_rows(spark, indexed, docs, asked):
    assert indexed(docs).search(items(spark, asked)).collect() == []


def test_signatures_have_no_false_negatives_and_few_false_positives(corpus):
    texts = [text for text in corpus.values() if 1024 < len(text) <= 2048]
    block = IndexBlock.of(Terms.of(Texts.of(pa.array(texts))))
    term_freqs = block.occurrences(
        np.arange(len(texts)), np.arange(len(block.vocabulary))
    ).T
    tier_masks = block.may_reach(term_hashes(block.vocabulary))
    assert all(
        mask[term_freqs >= min_freq].all() for min_freq, mask in zip(TIERS, tier_masks)
    )
    assert 0 < tier_masks[0][term_freqs == 0].mean() < 0.02


@pytest.mark.parametrize(("bits_per_entry", "most_rescored"), [(10, 0.1), (1, 1.0)])
def test_score_bounds_prune_most_documents_and_loose_bounds_preserve_results(
    corpus, benchmark_items, monkeypatch, bits_per_entry, most_rescored
):
    rescored, offer = [], search._TopKCollector.offer
    monkeypatch.setattr(signatures, "_BITS_PER_ENTRY", bits_per_entry)
    monkeypatch.setattr(
        search._TopKCollector,
        "offer",
        lambda self, *args: rescored.extend(args[0]) or offer(self, *args),
    )
    docs = pa.record_batch({"doc_id": list(corpus), "text": list(corpus.values())})
    blocks = [
        pa.record_batch(columns, search._BLOCK_SCHEMA.names)
        for columns in search._index_batches(iter([docs]))
    ]
    terms = [[term.encode() for term in plain_terms(text)] for text in corpus.values()]
    ranking_params = search._RankingParams(
        10, Bm25(), sum(map(bool, terms)), sum(map(len, terms))
    )
    query_rows = [
        {"item_id": i, "terms": [term.encode() for term in set(plain_terms(text))]}
        for i, text in benchmark_items
    ]
    doc_freqs = Counter(term for doc_terms in terms for term in set(doc_terms))
    query_batch = search._QueryBatch.of(
        pa.Table.from_pylist(query_rows), doc_freqs, ranking_params
    )
    top_k = search._search_partition(iter(blocks), query_batch, ranking_params)

    expected = {
        (item_id, *hit)
        for item_id, _, *hit in brute_force_bm25(list(corpus.items()), benchmark_items)
    }
    assert set(zip(*(column.to_pylist() for column in top_k))) == expected
    assert len(rescored) <= most_rescored * len(corpus) * len(query_rows)
