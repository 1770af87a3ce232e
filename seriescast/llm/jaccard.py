"""Cluster near-duplicate documents by the exact Jaccard similarity of their word n-gram sets, using prefix trees.

1. Deduplicate documents with identical sets.
2. Apply a prefix filter: similar sets share several of their first tokens. Count those tokens over the corpus and drop
   sets that share too few with any other. This eliminates most documents without shuffling their full sets.
3. Count all tokens of the remaining sets. Any match must share one of a set's rarest tokens, its *prefix tokens*.
4. Index each set in one tree, together with the sets that have the same most central neighbour, the *hub*. A hot hub
   is split into many trees of bounded size. Each tree is probed by its hub and its own members.
5. Where a prefix token still spans clusters not known to be connected, all but the largest cluster probe the other
   trees with that token. No link between two clusters is missed, and a large connected cluster costs linear work.
6. Emit only the links that merge clusters, and compute connected components over them.

Counting all links, rather than only establishing connectivity, disables the optimization in step 5: each set then
probes all earlier trees that share its prefix tokens. Links are counted inside the tasks, so even then the pairs are
never materialized.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType

from seriescast.llm.components import connected_components
from seriescast.llm.frames import (
    hint_hash_join_if_small,
    hot_key_join,
    releasing_shuffles,
    row_key,
    unpack_row,
    pack_row,
)
from seriescast.llm.prefix_tree import PrefixTree
from seriescast.llm.shingles import set_digest, shingle_sets
from seriescast.llm.sieve import split_by_bloom_filter
from seriescast.llm.tasks import map_batches, map_texts
from seriescast.llm.texts import Texts, lengths_to_offsets
from seriescast.operators.joins import lookup_join, union_by_name
from seriescast.schemas import LONG, schema
from seriescast.session import repartition_if_small, get_task_count
from seriescast.sources.parquet import materialize

_LEAST_SURPLUS = 16

_SET_COLUMNS = {
    "size": LONG,
    "digest": BinaryType(),
    "prefix_size": LONG,
    "must_share": LONG,
    "prefix": ArrayType(LONG),
    "tokens": ArrayType(LONG),
}


@dataclass(frozen=True)
class SimilarityConfig:
    """Two documents are linked when their ``n``-word shingle sets have a Jaccard similarity of at least ``percent``.

    A tree holds about ``tree_sets`` sets or ``tree_tokens`` tokens, whichever is reached first. These limits bound
    task memory and never change the result.
    """

    n: int = 5
    percent: int = 80
    tree_sets: int = 128
    tree_tokens: int = 2**20

    def __post_init__(self):
        if self.n < 1 or not 0 < self.percent <= 100:
            raise ValueError("n must be positive and percent between 1 and 100")

    def least_overlap(self, sizes: np.ndarray) -> np.ndarray:
        """Return the minimum token overlap required for a match, which is also the minimum size of a matching set."""
        return -(-sizes * self.percent // 100)

    def prefix_size(self, sizes: np.ndarray) -> np.ndarray:
        """Return the prefix length that covers at least the first :meth:`_surplus` tokens shared with any match."""
        return sizes - self.least_overlap(sizes) + self._surplus(sizes)

    def must_share(self, sizes: np.ndarray) -> np.ndarray:
        """Return the minimum overlap between a set's prefix and the prefix of any matching set."""
        return self._surplus(self.least_overlap(sizes))

    def _surplus(self, sizes: np.ndarray) -> np.ndarray:
        """Return the extra prefix length, which lets the filter drop sets that share only boilerplate."""
        return np.minimum(
            sizes * (100 - self.percent) // 300 + _LEAST_SURPLUS,
            self.least_overlap(sizes),
        )


def similar_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    count_links: bool = False,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its connected component.

    ``count_links`` adds ``n_links``, the number of other rows linked to the row, including exact duplicates.

    Shingles are compared by length and a 57-bit hash. The threshold is inclusive. A null text or one without words
    has an empty set and matches nothing; long texts are not truncated. Each row is treated as a separate document,
    even if its id is duplicated or null, and ``component_id`` is null only if every id in the component is null.
    Other columns are ignored. Empty input returns an empty result.
    """
    columns = [
        "row_key.doc_id",
        F.col("size").alias("n_shingles"),
        F.col("leader.doc_id").alias("component_id"),
    ]
    return _cluster_documents(docs, similarity, count_links).select(
        [*columns, "n_links"] if count_links else columns
    )


def keep_one_per_group(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate ``docs``, keeping one row with the smallest id from each of the :func:`similar_groups`.

    All columns are preserved, whatever their names. Null ids sort last, and ties are broken by a hash of the text.
    Null and empty texts form their own groups and are kept; long texts are compared in full. Duplicate rows are kept
    once. Empty input returns an empty result.
    """
    is_duplicate = (F.col("leader") != F.col("row_key")).alias("follows")
    key_counts = (
        _cluster_documents(docs, similarity, every_link=False)
        .groupBy("row_key", is_duplicate)
        .count()
    )
    duplicate_keys = materialize(
        key_counts.filter(F.col("follows") | (F.col("count") > 1))
    )
    keys_to_drop = hint_hash_join_if_small(
        duplicate_keys.filter("follows").select("row_key"), duplicate_keys.count()
    )
    candidates, unaffected = split_by_bloom_filter(
        docs.select(pack_row(), row_key("text")), duplicate_keys
    )
    return unpack_row(
        union_by_name(
            candidates.dropDuplicates(["row_key"]).join(
                keys_to_drop, "row_key", "left_anti"
            ),
            unaffected,
        )
    )


def _cluster_documents(
    docs: DataFrame, similarity: SimilarityConfig, every_link: bool
) -> DataFrame:
    """Return ``row_key``, ``size``, ``leader`` (the key of the cluster's first row) and ``n_links`` (links examined)."""
    texts = repartition_if_small(docs.select(row_key("text"), "text"))
    summaries = materialize(
        _with_shingle_columns(
            texts, similarity, "size", "digest", "prefix_size", "must_share"
        )
    )
    by_digest = summaries.filter(F.col("size") > 0).groupBy(
        "digest", "prefix_size", "must_share"
    )
    distinct_sets = by_digest.agg(_first_row_key(), F.count("*").alias("n_rows"))

    with releasing_shuffles(docs.sparkSession):
        candidates = materialize(
            _filter_candidate_sets(texts, distinct_sets, similarity)
        )
        candidate_texts = (
            split_by_bloom_filter(texts, candidates)
            .suspects.join(hint_hash_join_if_small(candidates), "row_key")
            .dropDuplicates(["row_key"])
        )
        sets = _with_shingle_columns(
            candidate_texts, similarity, "size", "digest", "tokens"
        )
        sets = materialize(sets.withColumn("set_no", F.monotonically_increasing_id()))
        links = _find_links(sets, similarity, every_link)
        roots = connected_components(links.select("set_no", "party")).toDF(
            "set_no", "root"
        )

    link_counts = links.groupBy("set_no").agg(F.sum("n_links").alias("n_links"))
    linked_sets = materialize(
        sets.select("set_no", "digest", "row_key")
        .join(roots, "set_no")
        .join(link_counts, "set_no")
    )
    near_duplicates = lookup_join(
        linked_sets.drop("row_key"),
        linked_sets.groupBy("root").agg(_first_row_key()),
        "root",
    )
    exact_duplicates = distinct_sets.withColumn("n_links", F.col("n_rows") - 1).filter(
        F.col("n_links") > 0
    )
    leaders = union_by_name(near_duplicates, exact_duplicates).groupBy("digest")
    leaders = leaders.agg(
        _first_row_key().alias("leader"), F.sum("n_links").alias("n_links")
    )
    joined = hot_key_join(summaries, leaders, "digest", spread_by="row_key", how="left")
    return joined.withColumns(
        {"leader": F.coalesce("leader", "row_key"), "n_links": F.zeroifnull("n_links")}
    )


def _first_row_key() -> Column:
    return F.min_by("row_key", F.struct(F.isnull("row_key.doc_id"), "row_key")).alias(
        "row_key"
    )


def _with_shingle_columns(
    texts: DataFrame, similarity: SimilarityConfig, *columns: str
) -> DataFrame:
    """Replace ``text`` with the given shingle set columns. Recomputing is cheaper than storing eight bytes per word."""

    def compute_columns(batch: Texts) -> list:
        sets = shingle_sets(batch, similarity.n)
        sizes = np.array([len(tokens) for tokens in sets])
        prefix_sizes = similarity.prefix_size(sizes)
        prefixes = np.concatenate(
            [tokens[:size] for tokens, size in zip(sets, prefix_sizes)]
        )
        column_values = {
            "size": sizes,
            "digest": [set_digest(tokens) for tokens in sets],
            "prefix_size": prefix_sizes,
            "must_share": similarity.must_share(sizes),
            "prefix": pa.ListArray.from_arrays(
                lengths_to_offsets(prefix_sizes), prefixes
            ),
            "tokens": pa.ListArray.from_arrays(
                lengths_to_offsets(sizes), np.concatenate(sets)
            ),
        }
        return [column_values[name] for name in columns]

    return map_texts(
        texts, compute_columns, schema(**{name: _SET_COLUMNS[name] for name in columns})
    )


def _filter_candidate_sets(
    texts: DataFrame, distinct_sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return a ``row_key`` and ``n_rows`` for each distinct set that may have a match.

    A token that occurs in only one set identifies that set, so one aggregation finds all such tokens. Sets are keyed
    by a short hash here, and colliding sets are evaluated together, which can only add false positives.
    """
    set_hash = F.xxhash64("digest").alias("owner")
    prefixes = _with_shingle_columns(
        texts.select("text"), similarity, "digest", "prefix"
    )
    by_token = (
        prefixes.select(set_hash, "prefix")
        .select("owner", F.explode("prefix").alias("token"))
        .groupBy("token")
    )
    unshared_tokens = by_token.agg(
        F.min("owner").alias("owner"), F.max("owner").alias("last")
    ).filter("owner = last")
    partial_counts = union_by_name(
        unshared_tokens.groupBy("owner").agg((-F.count("*")).alias("shared")),
        distinct_sets.select(
            set_hash,
            F.col("prefix_size").alias("shared"),
            "must_share",
            "row_key",
            "n_rows",
        ),
    )
    has_min_overlap = F.sum("shared") >= F.min("must_share")
    set_entries = F.collect_list(F.struct("row_key", "n_rows"))
    overlap_checks = partial_counts.groupBy("owner").agg(
        has_min_overlap.alias("enough"), set_entries.alias("owned")
    )
    return overlap_checks.filter("enough").select(F.inline("owned")).dropna()


def _find_links(
    sets: DataFrame, similarity: SimilarityConfig, every_link: bool
) -> DataFrame:
    """Return (``set_no``, ``party``) edges with the same connectivity as the full graph, with partial ``n_links``."""
    prefix_tokens = materialize(_prefix_tokens(sets, similarity))
    assignments = materialize(_assign_trees(prefix_tokens, similarity))
    members = assignments.withColumn("is_member", F.lit(True))
    tree_key = F.struct("hub", "tree")

    if every_link:
        local_links = _search_trees(
            members.withColumn("visit", F.lit(0)),
            sets,
            similarity,
            _TreeSearch.by_all_members,
        )
        cross_cluster = _filter_cross_cluster_tokens(
            prefix_tokens, assignments.withColumn("party", tree_key), similarity
        )
        probes = _route_probes(cross_cluster, cross_cluster, similarity).filter(
            tree_key < F.col("home")
        )
    else:
        seats = union_by_name(
            members,
            assignments.withColumns(
                {"set_no": F.col("hub"), "is_member": F.lit(False)}
            ),
        )
        seats = seats.groupBy("hub", "tree", "set_no").agg(
            F.bool_or("is_member").alias("is_member")
        )
        local_links = _search_trees(
            seats.withColumn("visit", F.lit(0)), sets, similarity, _TreeSearch.hub_first
        )
        clusters = assignments.join(local_links, "set_no", "left").withColumn(
            "party", F.coalesce("party", "set_no")
        )
        cross_cluster = _filter_cross_cluster_tokens(
            prefix_tokens, clusters, similarity
        )
        probes = _route_probes(
            cross_cluster.filter("party != largest"), cross_cluster, similarity
        ).filter(tree_key != F.col("home"))

    probes = materialize(probes.drop("home").distinct())
    salt_counts = probes.groupBy("hub", "tree").agg(
        _required_tree_count(similarity).alias("n_visits")
    )
    salted_probes = lookup_join(probes, salt_counts, "hub", "tree").withColumn(
        "visit", F.pmod(F.hash("set_no"), "n_visits")
    )
    replicated_members = members.join(salt_counts, ["hub", "tree"])
    replicated_members = replicated_members.withColumn(
        "visit", F.explode(F.sequence(F.lit(0), F.col("n_visits") - 1))
    )
    cross_tree_assignments = union_by_name(
        replicated_members, salted_probes.withColumn("is_member", F.lit(False))
    )
    return local_links.union(
        _search_trees(cross_tree_assignments, sets, similarity, _TreeSearch.by_guests)
    )


def _prefix_tokens(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return the tokens of each set that could be the rarest token it shares with a match.

    ``reach`` counts the token and the set's more frequent tokens, an upper bound on the overlap in that case.
    ``centrality`` is the mean frequency of the set's tokens.
    """
    postings = sets.select("set_no", "size", F.explode("tokens").alias("token"))
    shared = lookup_join(
        postings,
        postings.groupBy("token").count().filter(F.col("count") > 1),
        "token",
        how="inner",
    )
    window = Window.partitionBy("set_no").orderBy(F.desc("count"), "token")
    total = F.sum("count").over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    ranked = shared.withColumns(
        {
            "reach": F.row_number().over(window).cast("long"),
            "centrality": total / F.col("size"),
        }
    )
    return ranked.filter(
        100 * F.col("reach") >= similarity.percent * F.col("size")
    ).drop("count")


def _can_meet_threshold(reach: Column, similarity: SimilarityConfig) -> Column:
    """Check whether an overlap of ``reach`` meets the threshold for sets of ``size`` and ``least_size`` tokens."""
    return 100 * reach >= similarity.percent * (
        F.col("size") + F.col("least_size") - reach
    )


def _assign_trees(prefix_tokens: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Assign each set that has a neighbour to a ``hub`` and to one ``tree`` of that hub."""
    token_stats = prefix_tokens.groupBy("token").agg(
        F.max(F.struct("centrality", "set_no")).alias("most_central"),
        F.min("size").alias("least_size"),
        F.count("*").alias("n"),
    )
    candidates = lookup_join(
        prefix_tokens, token_stats.filter(F.col("n") > 1), "token", how="inner"
    )
    candidates = candidates.filter(_can_meet_threshold(F.col("reach"), similarity))
    hubs = candidates.groupBy("set_no", "size").agg(
        F.max("most_central")["set_no"].alias("hub")
    )
    assignments = lookup_join(
        hubs,
        hubs.groupBy("hub").agg(_required_tree_count(similarity).alias("n_trees")),
        "hub",
    )
    return assignments.select(
        "set_no", "hub", F.pmod(F.xxhash64("set_no"), "n_trees").alias("tree")
    )


def _filter_cross_cluster_tokens(
    prefix_tokens: DataFrame, clusters: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the prefix tokens that span multiple clusters (``party``), each with the ``largest`` of those clusters."""
    postings = materialize(
        prefix_tokens.drop("centrality").join(
            clusters.select("set_no", "hub", "tree", "party"), "set_no"
        )
    )
    cluster_stats = postings.groupBy("token", "party").agg(
        F.count("*").alias("n"), F.min("size").alias("size")
    )
    token_stats = cluster_stats.groupBy("token").agg(
        F.max(F.struct("n", "party"))["party"].alias("largest"),
        F.min("size").alias("least_size"),
        F.count("*").alias("n_parties"),
    )
    cross_cluster = lookup_join(
        postings, token_stats.filter(F.col("n_parties") > 1), "token", how="inner"
    )
    return materialize(
        cross_cluster.filter(_can_meet_threshold(F.col("reach"), similarity))
    )


def _route_probes(
    probe_tokens: DataFrame, prefix_tokens: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return every ``hub`` and ``tree`` where each probe token may find a match, with its set's own tree as ``home``."""
    bounds = F.min("size").alias("least_size"), F.max("reach").alias("best_reach")
    inverted_index = prefix_tokens.groupBy("token", "hub", "tree").agg(*bounds)
    probe_tokens = probe_tokens.select(
        "token", "set_no", "size", "reach", F.struct("hub", "tree").alias("home")
    )
    candidates = probe_tokens.join(inverted_index, "token").filter(
        _can_meet_threshold(F.least("reach", "best_reach"), similarity)
    )
    return candidates.select("hub", "tree", "set_no", "size", "home")


def _required_tree_count(similarity: SimilarityConfig) -> Column:
    return F.ceil(
        F.greatest(
            F.count("*") / similarity.tree_sets, F.sum("size") / similarity.tree_tokens
        )
    )


class _TreeAssignment(NamedTuple):
    """A set assigned to one search of one tree, either as an indexed member or only as a probe."""

    search: tuple[int, int, int]
    set_no: int
    is_member: bool
    n_rows: int
    tokens: np.ndarray


class _TreeSearch:
    """A prefix tree, with the clusters and link counts accumulated by probing it."""

    def __init__(self, seats: list[_TreeAssignment], percent: int):
        _, *columns, self._tokens = zip(*seats)
        self._set_nos, self._is_member, self._n_rows = map(np.array, columns)
        self._hub, self._percent, self._members = (
            seats[0].search[0],
            percent,
            np.flatnonzero(self._is_member),
        )
        self._tree = PrefixTree([self._tokens[i] for i in self._members])
        self._party = np.arange(len(seats))
        self._n_links = np.zeros(len(seats), np.int64)

    def by_all_members(self) -> None:
        self._probe(self._members)

    def by_guests(self) -> None:
        self._probe(np.flatnonzero(~self._is_member))

    def hub_first(self) -> None:
        """Probe with the hub first so its matches can skip probing. The hub labels their cluster, connecting its trees."""
        hub = np.flatnonzero(self._set_nos == self._hub)
        self._probe(hub)
        self._probe(np.flatnonzero(self._party != self._party[hub]))
        self._party[self._party == self._party[hub]] = hub

    def results(self) -> np.ndarray:
        """Return a row of ``set_no``, ``party`` (the cluster label) and ``n_links`` for each set that has a link."""
        return np.column_stack(
            [self._set_nos, self._set_nos[self._party], self._n_links]
        )[self._n_links > 0]

    def _probe(self, probes: np.ndarray) -> None:
        is_probe = np.bincount(probes, minlength=len(self._party)) > 0
        for member_index, probe_indices in self._tree.similar(
            [self._tokens[i] for i in probes], self._percent
        ):
            member = self._members[member_index]
            matches = probes[probe_indices]
            if is_probe[member]:
                # A pair of probes matches in both directions, so count it only once.
                matches = matches[matches > member]
            self._n_links[member] += self._n_rows[matches].sum()
            self._n_links[matches] += self._n_rows[member]
            should_merge = (
                np.bincount(self._party[matches], minlength=len(self._party)) > 0
            )
            self._party[should_merge[self._party]] = self._party[member]


def _search_trees(
    seats: DataFrame,
    sets: DataFrame,
    similarity: SimilarityConfig,
    conduct: Callable[[_TreeSearch], None],
) -> DataFrame:
    """Partition sets by their tree assignments in ``seats``, call ``conduct`` on each search and materialize the results."""
    search_keys = ["hub", "tree", "visit"]
    set_columns = ["set_no", "is_member", "n_rows"]

    def read_assignments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[_TreeAssignment]:
        for batch in batches:
            search_ids = zip(*batch.select(search_keys).to_pydict().values())
            tokens = (cell.values.to_numpy() for cell in batch["tokens"])
            yield from map(
                _TreeAssignment,
                search_ids,
                *batch.select(set_columns).to_pydict().values(),
                tokens,
            )

    def run_searches(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for _, group in groupby(
            read_assignments(batches), key=lambda assignment: assignment.search
        ):
            conduct(search := _TreeSearch(list(group), similarity.percent))
            yield search.results()

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        results = run_searches(batches)
        while chunk := list(islice(results, 1000)):
            yield np.concatenate(chunk).T

    rows = lookup_join(
        seats, sets.select("set_no", "n_rows", "tokens"), "set_no"
    ).select(*search_keys, *set_columns, "tokens")
    rows = rows.repartition(get_task_count(sets), *search_keys).sortWithinPartitions(
        *search_keys
    )
    return materialize(
        map_batches(
            rows, search_partition, schema(set_no=LONG, party=LONG, n_links=LONG)
        )
    )
