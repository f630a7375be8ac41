"""Exact self-join of documents on the Jaccard similarity of their word shingles.

Each link (similar pair) is found by a T-occurrence search (:mod:`cartwheel.llm.divide_skip`) in a shard
of bounded size. Spark prunes the corpus and routes each query to the shards that may contain a match:

1. Deduplicate documents with identical shingle sets.
2. Prune sets that cannot reach the threshold because too many of their shingles occur in no other set.
3. Similar sets share one of their rarest shingles (their *prefix*). Group sets into *families* by the
   minimum id of any set containing one of their prefix shingles. Shard by family, splitting large
   families across multiple shards, and search within each shard.
4. If a set's prefix overlaps that of an unconnected set in another shard, send it there as a remote query.

No step introduces false negatives; shingles and sets are compared by 64-bit hashes. When only components
are needed, the search skips candidates that are already connected, so the cost is linear in family size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from cartwheel.llm.arrays import (
    to_list_array,
    distinct_per_segment,
    flatten_list_array,
    segment_sums,
    split_words,
    text_slices,
    window_hashes,
)
from cartwheel.llm.divide_skip import InvertedIndex
from cartwheel.llm.frames import (
    checkpoint,
    checkpoint_result,
    filter_by_ids,
    ship_library,
    shuffle_partitions,
)
from cartwheel.operators.graphs import connected_components
from cartwheel.operators.joins import lookup
from cartwheel.operators.ranking import top_k

SHINGLE_WORDS = 5
MIN_PERCENT = 80
SHARD_SHINGLES = 1 << 19

# Fixed overhead added to each set's shingle count, so the number of sets per shard is also bounded.
_SET_WEIGHT = 128
_SHARED_MEMBERS = 8
# The pre-filter's sampling rate, as a multiple of the largest fraction of unique shingles a matching set can have.
_PRIVACY_MARGIN = 1.6
_MEMBER_SCHEMA = "doc_id long, set_id long, size long"
_SET_SCHEMA = f"{_MEMBER_SCHEMA}, shingles array<long>"


class JaccardJoin:
    """Similarity join that links documents whose shingle sets satisfy ``100 * intersection >= percent * union``.

    Text is split on ASCII whitespace and A-Z is lowercased. A text with fewer than ``width`` words
    produces a single shingle. A null or blank text produces an empty set and matches nothing.
    All rows are processed, including those with null or duplicate ids. Columns other than
    ``doc_id`` and ``text`` are ignored.

    ``members`` holds each row's ``doc_id``, ``set_id`` (equal for identical shingle sets) and ``size``.
    """

    def __init__(
        self,
        docs: DataFrame,
        *,
        width: int = SHINGLE_WORDS,
        percent: int = MIN_PERCENT,
        shard_shingles: int = SHARD_SHINGLES,
    ) -> None:
        if not 0 < percent <= 100:
            raise ValueError("percent must be above 0 and at most 100")
        ship_library(docs.sparkSession)
        self._percent = percent
        texts = docs.select(col("doc_id").cast("long"), "text")
        shingle = partial(_shingle, width=width)
        self.members = checkpoint(
            texts.mapInArrow(
                lambda batches: map(_sizes, shingle(batches)), _MEMBER_SCHEMA
            )
        )
        self._classes = checkpoint(
            self.members.filter("size > 0")
            .groupBy("set_id", "size")
            .agg(F.min("doc_id").alias("doc_id"))
        )
        sample_rate = min(_PRIVACY_MARGIN * (100 - percent) / 100, 1.0)
        postings = texts.mapInArrow(
            lambda batches: (
                _low_postings(sets, sample_rate) for sets in shingle(batches)
            ),
            "shingle long, set_id long",
        )
        sets = filter_by_ids(
            texts, checkpoint(self._not_too_private(postings))
        ).mapInArrow(shingle, _SET_SCHEMA)
        self._sets = checkpoint(sets.drop("doc_id").dropDuplicates(["set_id"]))
        self._homes = checkpoint(
            _assign_shards(checkpoint(self._prefixes()), shard_shingles)
        )

    def components(self, *, count_links: bool = False) -> DataFrame:
        """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (the minimum id in its component).

        ``count_links`` adds ``n_links``, the number of other rows that a row matches, including exact
        duplicates. These are counted without generating pairs, but near duplicates cost as much as :meth:`links`.
        """
        local_sets = self._homes.select(
            "set_id", "shard", lit(False).alias("is_shared")
        )
        rows = local_sets.unionByName(self._shared_members()).selectExpr(
            "*", "set_id AS label", "false AS visits"
        )
        local_edges = checkpoint(
            self._search(rows, _find_shard_components, "a long, b long")
        )
        labels = local_edges.groupBy(col("a").alias("set_id")).agg(
            F.min("b").alias("label")
        )
        labelled_sets = checkpoint(self._homes.join(labels, "set_id"))

        replica_edges = local_edges.join(labels, col("a") == col("set_id")).select(
            col("label").alias("a"), "b"
        )
        remote_edges = self._search(
            self._meetings(labelled_sets), _find_shard_components, "a long, b long"
        )
        roots = connected_components(replica_edges.union(remote_edges)).toDF(
            "label", "root"
        )
        set_roots = lookup(labelled_sets, roots, "label").select(
            "set_id", coalesce("root", "label").alias("root")
        )
        doc_roots = checkpoint(
            set_roots.join(self._classes, "set_id").select("set_id", "root", "doc_id")
        )
        min_doc_ids = lookup(
            doc_roots,
            doc_roots.groupBy("root").agg(F.min("doc_id").alias("least")),
            "root",
        )
        distinct_sets = self._classes.join(
            min_doc_ids.select("set_id", "least"), "set_id", "left"
        )
        ids = distinct_sets.select(
            "set_id", coalesce("least", "doc_id").alias("component_id")
        )
        columns = [
            "doc_id",
            "size AS n_shingles",
            "coalesce(component_id, doc_id) AS component_id",
        ]
        if count_links:
            ids = ids.join(self._link_counts(), "set_id")
            columns = [*columns, "zeroifnull(n_links) AS n_links"]
        return lookup(self.members, ids, "set_id").selectExpr(columns)

    def links(self) -> DataFrame:
        """Return all similar pairs of distinct sets as ``set_id`` values ``a < b`` with their ``overlap``.

        Unlike components, the output is quadratic in the size of a near-duplicate family.
        """
        sets = self._homes.withColumn("label", col("set_id"))
        local_sets = sets.selectExpr(
            "set_id", "shard", "label", "false AS is_shared", "false AS visits"
        )
        local_pairs, cross_shard_pairs = (
            self._search(df, _find_similar_pairs, "a long, b long, overlap long")
            for df in (local_sets, self._meetings(sets))
        )
        return local_pairs.union(cross_shard_pairs.distinct())

    def _link_counts(self) -> DataFrame:
        """Return ``n_links`` per set: the number of other rows that each of its rows matches."""
        doc_counts = self.members.filter("size > 0").groupBy("set_id").count()
        directed_edges = self.links().selectExpr(
            "stack(2, a, b, b, a) AS (own, set_id)"
        )
        neighbour_counts = lookup(
            directed_edges, doc_counts, "set_id", "inner"
        ).selectExpr("own AS set_id", "count")
        match_counts = neighbour_counts.union(
            doc_counts.select("set_id", col("count") - 1)
        )
        return match_counts.groupBy("set_id").agg(F.sum("count").alias("n_links"))

    def _not_too_private(self, postings: DataFrame) -> DataFrame:
        """Return one ``doc_id`` for each set that may share enough shingles to reach the threshold.

        ``postings`` covers a hash range completely, so a shingle found in only one set there is globally
        unique. This prunes most sets; shared shingles are counted exactly for the rest in a later step.
        """
        id_ranges = postings.groupBy("shingle").agg(
            F.min("set_id").alias("set_id"), F.max("set_id").alias("last")
        )
        unique_counts = id_ranges.filter("set_id = last").groupBy("set_id").count()
        max_overlap = col("size") - coalesce("count", lit(0))
        sets = self._classes.join(unique_counts, "set_id", "left")
        return sets.filter(100 * max_overlap >= self._percent * col("size")).select(
            "doc_id"
        )

    def _prefixes(self) -> DataFrame:
        """Return each set's ``shared`` shingle count, ``prefix`` (its rarest shared shingles) and ``family``."""
        postings = self._sets.select("set_id", explode("shingles").alias("shingle"))
        shingle_stats = postings.groupBy("shingle").agg(
            count("*").alias("holders"), F.min("set_id").alias("first")
        )
        ranked = (
            lookup(
                postings,
                checkpoint(shingle_stats.filter("holders > 1")),
                "shingle",
                "inner",
            )
            .groupBy("set_id")
            .agg(
                sort_array(collect_list(struct("holders", "shingle", "first"))).alias(
                    "ranked"
                )
            )
            .join(self._sets.select("set_id", "size"), "set_id")
        )
        overlap_slack = size("ranked") - expr(f"({self._percent} * size + 99) div 100")
        prefix = F.slice("ranked", 1, (overlap_slack + 1).cast("int"))
        return ranked.filter(overlap_slack >= 0).select(
            "set_id",
            "size",
            size("ranked").alias("shared"),
            prefix["shingle"].alias("prefix"),
            array_min(prefix["first"]).alias("family"),
        )

    def _shared_members(self) -> DataFrame:
        """Replicate a split family's most central sets to all its shards so they agree on a component label."""
        centrality = [desc(col("shared") / col("size")), "set_id"]
        central_sets = top_k(
            self._homes.filter("parts > 1"),
            ["family"],
            centrality,
            _SHARED_MEMBERS,
            "rank",
        )
        replicas = central_sets.withColumn(
            "part", explode(sequence(lit(0), col("parts") - 1))
        )
        return replicas.select(
            "set_id",
            xxhash64("family", "part").alias("shard"),
            lit(True).alias("is_shared"),
        )

    def _meetings(self, labelled_sets: DataFrame) -> DataFrame:
        """Return each shard's remote queries and the local candidate sets they may match.

        Two similar sets both have their rarest common shingle in their prefixes, followed by enough
        shingles to reach the threshold. If their labels differ, at least one lacks the most frequent
        label for that shingle and is routed to the other's shard.
        """
        postings = labelled_sets.select(
            "*", posexplode("prefix").alias("place", "shingle")
        ).drop("prefix")
        majority_labels = (
            postings.groupBy("shingle", "label")
            .count()
            .groupBy("shingle")
            .agg(
                F.max(struct("count", "label"))["label"].alias("majority"),
                count("*").alias("labels"),
            )
            .filter("labels > 1")
        )
        max_match_size = expr(
            f"{100 + self._percent} * bigint(shared - place) div {self._percent} - size"
        )
        conflicts = checkpoint(
            lookup(postings, majority_labels, "shingle", "inner").select(
                *("shingle", "set_id", "size", "shard", "label"),
                max_match_size.alias("largest_partner"),
                (col("label") != col("majority")).alias("in_minority"),
            )
        )
        target_shards = conflicts.groupBy("shingle", col("shard").alias("host")).agg(
            F.min("size").alias("host_size"),
            F.max("largest_partner").alias("host_partner"),
            when(F.min("label") == F.max("label"), F.min("label")).alias("host_label"),
        )
        may_match = (col("host_size") <= col("largest_partner")) & (
            col("size") <= col("host_partner")
        )
        needs_query = (col("host") != col("shard")) & ~col("host_label").eqNullSafe(
            col("label")
        )
        routes = lookup(
            conflicts.filter("in_minority"), target_shards, "shingle", "inner"
        ).filter(may_match & needs_query)
        queries = checkpoint(
            routes.select("set_id", col("host").alias("shard"), "label").distinct()
        )
        candidates = (
            conflicts.select(queries.columns)
            .distinct()
            .join(queries.select("shard").distinct(), "shard")
        )
        combined = candidates.withColumn("visits", lit(False)).unionByName(
            queries.withColumn("visits", lit(True))
        )
        return combined.withColumn("is_shared", lit(False))

    def _search(
        self, rows: DataFrame, search_fn: Callable[[_Shard, int], pa.Table], schema: str
    ) -> DataFrame:
        percent = self._percent

        def search_shard(sets: pa.Table) -> pa.Table:
            return search_fn(_Shard(sets), percent)

        sets = rows.join(self._sets.select("set_id", "shingles"), "set_id")
        return sets.groupBy("shard").applyInArrow(search_shard, schema)


def drop_near_duplicates(docs: DataFrame, **join_options: int) -> DataFrame:
    """Keep the document with the minimum id in each connected component, preserving all columns.

    Documents without words are always kept. Filtering is by id, so rows sharing an id are kept or dropped together.
    """

    def find_canonical_ids() -> DataFrame:
        return (
            JaccardJoin(docs, **join_options)
            .components()
            .filter("doc_id <=> component_id")
            .select("doc_id")
        )

    return filter_by_ids(docs, checkpoint_result(docs.sparkSession, find_canonical_ids))


def _shingle(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for chunk in (
        batch[rows] for batch in batches for rows in text_slices(batch["text"])
    ):
        hashes, offsets = distinct_per_segment(
            *window_hashes(split_words(pc.ascii_lower(chunk["text"])), width)
        )
        shingles = hashes.view(np.int64)
        columns = [
            chunk["doc_id"],
            segment_sums(shingles, offsets),
            np.diff(offsets),
            to_list_array(shingles, offsets),
        ]
        yield pa.record_batch(columns, ["doc_id", "set_id", "size", "shingles"])


def _sizes(sets: pa.RecordBatch) -> pa.RecordBatch:
    return sets.drop_columns("shingles")


def _low_postings(sets: pa.RecordBatch, sample_rate: float) -> pa.RecordBatch:
    shingles, offsets = flatten_list_array(sets["shingles"])
    is_sampled = shingles.view(np.uint64) >> np.uint64(48) < sample_rate * (1 << 16)
    set_ids = np.repeat(sets["set_id"].to_numpy(), np.diff(offsets))
    return pa.record_batch(
        {"shingle": shingles[is_sampled], "set_id": set_ids[is_sampled]}
    )


def _assign_shards(prefixes: DataFrame, shard_shingles: int) -> DataFrame:
    """Assign each set a ``shard``. Small families are pooled; a large family gets ``parts`` dedicated shards."""
    weight = F.sum(col("size") + _SET_WEIGHT).alias("weight")
    pool_size = (
        prefixes.agg(weight).first()[0] or 0
    ) // shard_shingles + shuffle_partitions(prefixes.sparkSession)
    families = (
        prefixes.groupBy("family")
        .agg(weight)
        .withColumn("parts", ceil(col("weight") / shard_shingles))
    )
    dedicated_shard = xxhash64("family", pmod("set_id", "parts"))
    pooled_shard = pmod(xxhash64("family"), lit(pool_size))
    shard = when(8 * col("weight") > shard_shingles, dedicated_shard).otherwise(
        pooled_shard
    )
    return (
        lookup(prefixes, families, "family", "inner")
        .withColumn("shard", shard)
        .drop("weight")
    )


class _Shard:
    """One task's shingle sets. If there are no remote queries, each local set is queried against earlier ones."""

    def __init__(self, rows: pa.Table) -> None:
        rows = rows.sort_by([("set_id", "ascending"), ("is_shared", "descending")])
        rows = rows.take(np.unique(rows["set_id"].to_numpy(), return_index=True)[1])
        shingles, offsets = flatten_list_array(rows["shingles"])
        _, shingle_ids, frequencies = np.unique(
            shingles, return_inverse=True, return_counts=True
        )
        # Sort by descending mean shingle frequency so a query usually matches its first candidate and skips the rest.
        mean_frequency = segment_sums(frequencies[shingle_ids], offsets) / np.diff(
            offsets
        )
        self.rows = rows.take(np.lexsort([-mean_frequency, rows["visits"].to_numpy()]))
        self.residents = len(rows) - int(rows["visits"].to_numpy().sum())
        self._shingles, self._bounds = flatten_list_array(self.rows["shingles"])
        self.index = InvertedIndex(
            self._shingles[: self._bounds[self.residents]],
            self._bounds[: self.residents + 1],
        )

    def queries(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each query's row index, its shingles and a mask of the local sets to compare it with."""
        for row in range(
            self.residents if self.residents < len(self.rows) else 1, len(self.rows)
        ):
            yield row, self._shingles[
                self._bounds[row] : self._bounds[row + 1]
            ], np.arange(self.residents) < row


def _find_shard_components(shard: _Shard, percent: int) -> pa.Table:
    """Map each label ``a`` to the representative label ``b`` of its connected component within the shard."""
    initial_labels = shard.rows["label"].to_numpy()
    labels = initial_labels.copy()
    for row, query, candidate_mask in shard.queries():
        candidate_mask &= labels[: shard.residents] != labels[row]
        for match_row, _ in shard.index.similar(query, percent, candidate_mask):
            merge_mask = labels == labels[match_row]
            labels[merge_mask] = labels[row]
            candidate_mask &= ~merge_mask[: shard.residents]
    order = np.lexsort([initial_labels, ~shard.rows["is_shared"].to_numpy()])
    _, first_indices, component_ids = np.unique(
        labels[order], return_index=True, return_inverse=True
    )
    return pa.table(
        {
            "a": initial_labels[order],
            "b": initial_labels[order][first_indices][component_ids],
        }
    )


def _find_similar_pairs(shard: _Shard, percent: int) -> pa.Table:
    matches = (
        (row, match_row, overlap)
        for row, query, candidate_mask in shard.queries()
        for match_row, overlap in shard.index.similar(query, percent, candidate_mask)
    )
    pairs = np.fromiter(matches, np.dtype((np.int64, 3)))
    set_ids = shard.rows["set_id"].to_numpy()[pairs[:, :2]]
    return pa.table(
        {
            "a": set_ids.min(axis=1),
            "b": set_ids.max(axis=1),
            "overlap": pairs[:, 2].copy(),
        }
    )
