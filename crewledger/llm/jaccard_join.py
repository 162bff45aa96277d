"""Exact Jaccard similarity self-join over word shingles, using parity sketches.

1. The first scan sketches and fingerprints each shingle set and counts recurring sketch parts.
   Identical sets are deduplicated to the smallest id, so duplicates are never expanded into pairs.
2. The second scan emits each set's rarest parts per size band as join keys. By the pigeonhole
   principle, two similar sets emit a common part (see ``parity_sketch``) and so share a bucket.
3. Each document is first compared within the neighbourhood it shares the most parts with. This
   finds most links and merges the documents into equivalence classes.
4. Every bucket that still spans several classes is then added to the neighbourhood of its largest
   class, where members of the other classes are compared with all members. This makes the result
   exact.

Candidate pairs are never materialized. Instead, documents are assigned to tiles of bounded size.
Each tile first filters by the Hamming distance between sketches, and texts are fetched only to
verify the remaining candidates. The cost of a group of near-duplicates is therefore linear in its
size, and no cap is applied. Shingles are compared by their 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import compress, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from crewledger.llm.batches import (
    batches_to_rows,
    lookup_sorted,
    rows_to_batches,
    chunk_text_batches,
)
from crewledger.llm.frames import (
    broadcast_if_small,
    select_id_and_text,
    collect_most_frequent,
    uniform,
)
from crewledger.llm.parity_sketch import JaccardSimilarity, folded_sketch
from crewledger.llm.text_joins import join_with_bloom_filter
from crewledger.operators.columns import create_literal_df
from crewledger.operators.components import connected_components
from crewledger.operators.joins import join_aggregate
from crewledger.session import materialize, repartition_by_keys

# These settings bound memory use and tune performance. They do not affect the result.
COMMON_PARTS = 1_000_000
BLOCK_SHINGLES = 250_000
_MIN_DOC_WEIGHT = 128
# For parallelism, smaller neighbourhoods are still split into up to this many blocks of this size.
_SMALL_BLOCKS, _SMALL_BLOCK_SIZE = 12, 128
_NUM_ANCHORS = 6

# The first scan emits a row per document, plus a row per recurring part in the last two columns.
_PROFILE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "row_key": pa.int64(),
        "n_shingles": pa.int64(),
        "set_key": pa.binary(),
        "sketch": pa.binary(),
        "part": pa.int64(),
        "count": pa.int64(),
    }
)
_TILE_ASSIGNMENT_SCHEMA = pa.schema(
    dict.fromkeys(["hub", "tile", "row_key", "doc_id", "class"], pa.int64())
    | {"probe": pa.bool_()}
)
_LINK_SCHEMA = pa.schema(
    dict.fromkeys(["left_id", "right_id", "n_shared", "n_union"], pa.int64())
)


def _build_profile_batch(columns: dict[str, object], n_rows: int) -> pa.RecordBatch:
    arrays = [
        columns.get(field.name, pa.nulls(n_rows, field.type))
        for field in _PROFILE_SCHEMA
    ]
    return pa.record_batch(arrays, schema=_PROFILE_SCHEMA)


def _profile_documents(
    batches: Iterable[pa.RecordBatch], similarity: JaccardSimilarity
) -> Iterator[pa.RecordBatch]:
    for chunk in chunk_text_batches(batches):
        shingle_sets = list(similarity.shingle_sets(chunk["text"]))
        set_keys = [xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets]
        doc_columns = {
            "doc_id": chunk["doc_id"],
            "row_key": chunk["row_key"],
            "n_shingles": [len(shingles) for shingles in shingle_sets],
            "set_key": set_keys,
            "sketch": [folded_sketch(shingles).tobytes() for shingles in shingle_sets],
        }
        yield _build_profile_batch(doc_columns, len(shingle_sets))

        distinct_sets = filter(len, dict(zip(set_keys, shingle_sets)).values())
        part_keys = [
            keys
            for shingles in distinct_sets
            for _, keys, _ in similarity.sketch_parts(shingles)
        ]
        if part_keys:
            parts, counts = np.unique(np.concatenate(part_keys), return_counts=True)
            is_recurring = counts > 1
            yield _build_profile_batch(
                {"part": parts[is_recurring], "count": counts[is_recurring]},
                int(is_recurring.sum()),
            )


def _build_postings(
    batches: Iterable[pa.RecordBatch],
    similarity: JaccardSimilarity,
    common_parts: Broadcast,
) -> Iterator[pa.RecordBatch]:
    def lookup_log_counts(keys: np.ndarray) -> np.ndarray:
        return lookup_sorted(keys, *common_parts.value)

    for chunk in chunk_text_batches(batches):
        chunk = chunk.take(np.unique(chunk["row_key"].to_numpy(), return_index=True)[1])
        postings = [
            (np.full(len(keys), doc_id), keys, is_common)
            for doc_id, shingles in zip(
                chunk["doc_id"].to_pylist(), similarity.shingle_sets(chunk["text"])
            )
            if len(shingles)
            for keys, is_common in similarity.join_keys(shingles, lookup_log_counts)
        ]
        if postings:
            doc_ids, parts, is_common = map(np.concatenate, zip(*postings))
            salt = pa.array(doc_ids, mask=~is_common)
            yield pa.record_batch({"doc_id": doc_ids, "part": parts, "salt": salt})


def _group_by_tile(assignments: Iterable[tuple]) -> Iterator[list[tuple]]:
    """Deduplicate sorted assignments and group them by tile, keeping trailing payload columns."""
    deduplicated = (
        next(group)
        for _, group in groupby(
            assignments, lambda row: row[: len(_TILE_ASSIGNMENT_SCHEMA)]
        )
    )
    return (list(tile) for _, tile in groupby(deduplicated, itemgetter(0, 1)))


def _filter_tiles(
    batches: Iterable[pa.RecordBatch], similarity: JaccardSimilarity
) -> Iterator[pa.RecordBatch]:
    def iter_candidates() -> Iterator[tuple]:
        for tile in _group_by_tile(batches_to_rows(batches)):
            *_, classes, probe_flags, sizes, sketch_bytes = zip(*tile)
            sketches = [np.frombuffer(sketch, "<u8") for sketch in sketch_bytes]
            is_candidate, classes = np.zeros(len(tile), bool), np.array(classes)
            for left, right_indices in similarity.candidates(
                sizes, sketches, classes, sum(probe_flags)
            ):
                is_candidate[left] = is_candidate[right_indices] = True
            yield from (
                row[: len(_TILE_ASSIGNMENT_SCHEMA)]
                for row in compress(tile, is_candidate)
            )

    return rows_to_batches(iter_candidates(), _TILE_ASSIGNMENT_SCHEMA)


def _verify_tiles(
    batches: Iterable[pa.RecordBatch], similarity: JaccardSimilarity, merge: bool
) -> Iterator[pa.RecordBatch]:
    def iter_assignments() -> Iterator[tuple]:
        for chunk in chunk_text_batches(batches):
            columns = chunk.select(_TILE_ASSIGNMENT_SCHEMA.names).to_pydict()
            yield from zip(*columns.values(), similarity.shingle_sets(chunk["text"]))

    def iter_links() -> Iterator[tuple]:
        for tile in _group_by_tile(iter_assignments()):
            *_, doc_ids, classes, probe_flags, shingle_sets = zip(*tile)
            links = similarity.verified_links(
                shingle_sets, np.array(classes), sum(probe_flags), merge
            )
            for left, right, *sizes in links:
                yield *sorted((doc_ids[left], doc_ids[right])), *sizes

    return rows_to_batches(iter_links(), _LINK_SCHEMA)


def _min_id_per_duplicate_key(rows: DataFrame, key: str, name: str) -> DataFrame:
    """Return the smallest ``doc_id`` for each ``key`` shared by multiple documents."""
    id_ranges = rows.groupBy(key).agg(
        F.min("doc_id").alias(name), F.max("doc_id").alias("last_id")
    )
    return id_ranges.where(col(name) < col("last_id")).drop("last_id")


def _join_skewed_aggregate(
    rows: DataFrame, aggregate: DataFrame, key: str
) -> DataFrame:
    """Join on a possibly skewed key, materializing the aggregate to allow a broadcast or skew join."""
    return rows.join(broadcast_if_small(materialize(aggregate)), key)


def _hash_salt(count: str) -> Column:
    return pmod(xxhash64("hub", "doc_id"), col(count))


def _explode_salts(count: str) -> Column:
    return explode(sequence(lit(0), col(count) - 1))


def _partition_by_tile(assignments: DataFrame) -> DataFrame:
    sort_keys = ["hub", "tile", desc("probe"), "doc_id", "row_key"]
    return repartition_by_keys(assignments, "hub", "tile").sortWithinPartitions(
        *sort_keys
    )


def _build_equivalence_classes(links: DataFrame) -> DataFrame:
    """Map each linked ``doc_id`` to its ``class`` (smallest connected id) and ``class_size``."""
    labels = connected_components(links, "left_id", "right_id").toDF("doc_id", "label")
    class_stats = labels.groupBy("label").agg(
        F.min("doc_id").alias("class"), F.count("*").alias("class_size")
    )
    return materialize(
        _join_skewed_aggregate(labels, class_stats, "label").drop("label")
    )


def _with_equivalence_classes(rows: DataFrame, classes: DataFrame) -> DataFrame:
    joined = rows.join(broadcast_if_small(classes), "doc_id", "left")
    return joined.withColumn("class", coalesce("class", "doc_id")).fillna(
        1, "class_size"
    )


class _JaccardJoin:
    """One run of the join, holding the materialized tables that its steps share."""

    def __init__(
        self,
        docs: DataFrame,
        similarity: JaccardSimilarity,
        block_shingles: int,
        merge: bool,
    ):
        self._similarity = similarity
        self._block_shingles = block_shingles
        self._merge = merge
        texts = select_id_and_text(docs).withColumn(
            "row_key", xxhash64("doc_id", "text")
        )
        profile_func = partial(_profile_documents, similarity=similarity)
        profile = materialize(
            texts.mapInArrow(profile_func, from_arrow_schema(_PROFILE_SCHEMA))
        )
        self._recurring = profile.where(col("part").isNotNull())
        self.documents = profile.where(col("part").isNull())

        valid_docs = self.documents.where(
            col("doc_id").isNotNull() & (col("n_shingles") > 0)
        )
        canonical_ids = _min_id_per_duplicate_key(valid_docs, "set_key", "first_id")
        duplicates = _join_skewed_aggregate(valid_docs, canonical_ids, "set_key").where(
            col("doc_id") > col("first_id")
        )
        self._copies = materialize(
            duplicates.select("first_id", "doc_id", "n_shingles", "row_key")
        )
        self._texts = texts.where(col("doc_id").isNotNull())

    def links(self) -> DataFrame:
        """Return verified links that span every connected component. May contain duplicates."""
        buckets = self._buckets()
        links = create_literal_df(
            buckets.sparkSession, [], from_arrow_schema(_LINK_SCHEMA)
        )
        if self._merge:
            links = self._verify(self._likeliest_seats(buckets))
        labeled_buckets = _with_equivalence_classes(
            buckets, _build_equivalence_classes(links)
        )
        links = links.union(self._verify(self._remaining_seats(labeled_buckets)))
        return links.union(
            self._copies.select("first_id", "doc_id", "n_shingles", "n_shingles")
        )

    def _without_copies(self, rows: DataFrame) -> DataFrame:
        return join_with_bloom_filter(
            rows, self._copies.select("row_key"), "row_key", "left_anti"
        )

    def _common_parts(self) -> Broadcast:
        counts = materialize(
            self._recurring.groupBy("part").agg(F.sum("count").alias("count"))
        )
        top_parts = collect_most_frequent(counts, COMMON_PARTS).sort_by("part")
        log_counts = np.log2(top_parts["count"].to_numpy()).astype(np.uint8)
        return counts.sparkSession.sparkContext.broadcast(
            (top_parts["part"].to_numpy(), log_counts)
        )

    def _buckets(self) -> DataFrame:
        """Return the (``part``, ``doc_id``) postings for parts that may occur in several documents."""
        postings_func = partial(
            _build_postings,
            similarity=self._similarity,
            common_parts=self._common_parts(),
        )
        unique_texts = self._without_copies(self._texts)
        postings = unique_texts.mapInArrow(
            postings_func, "doc_id bigint, part bigint, salt bigint"
        )
        # Nearly all parts are unique. Common parts need no count, so they are salted to avoid skew.
        return materialize(
            postings.withColumn(
                "holders", F.count("*").over(Window.partitionBy("part", "salt"))
            )
            .where((col("holders") > 1) | col("salt").isNotNull())
            .select("part", "doc_id")
        )

    def _in_blocks(self, members: DataFrame) -> DataFrame:
        """Add each neighbourhood's ``size`` and its block counts, ``blocks`` and ``probe_blocks``."""
        weight = greatest(F.max("n_shingles"), lit(_MIN_DOC_WEIGHT)).alias("weight")
        weighted = materialize(
            members.join(self.documents.groupBy("doc_id").agg(weight), "doc_id")
        )
        size = F.count("*")
        min_blocks = least(ceil(F.sum("weight") / self._block_shingles), size - 1)
        n_blocks = greatest(
            min_blocks, least(ceil(size / _SMALL_BLOCK_SIZE), lit(_SMALL_BLOCKS))
        )
        hub_stats = weighted.groupBy("hub").agg(
            size.alias("size"),
            n_blocks.alias("blocks"),
            ceil(n_blocks * count_if("probe") / size).alias("probe_blocks"),
        )
        return _join_skewed_aggregate(weighted, hub_stats, "hub")

    def _likeliest_seats(self, buckets: DataFrame) -> DataFrame:
        """Assign each document to a tile of its hub, the most frequent minimum id of its buckets.

        A few anchor documents are replicated to every block of a neighbourhood to connect them.
        """
        best_hubs = (
            join_aggregate(
                buckets, _min_id_per_duplicate_key(buckets, "part", "hub"), ["part"]
            )
            .where(col("hub") != col("doc_id"))
            .groupBy("doc_id", "hub")
            .count()
            .groupBy("doc_id")
            .agg(min_by("hub", struct(-col("count"), "hub")).alias("hub"))
        )
        members = best_hubs.withColumn(
            "doc_id", explode(array("doc_id", "hub"))
        ).distinct()
        members = members.withColumns({"class": col("doc_id"), "probe": lit(True)})
        is_anchor = uniform("doc_id", "hub") * col("size") < _NUM_ANCHORS
        all_blocks = sequence(lit(0), col("blocks") - 1)
        tiles = when(is_anchor, all_blocks).otherwise(array(_hash_salt("blocks")))
        return self._in_blocks(members).withColumn("tile", explode(tiles))

    def _remaining_seats(self, buckets: DataFrame) -> DataFrame:
        """Assign tiles so that any two documents in one bucket but different classes share a tile."""
        largest_class = max_by("class", struct("class_size", "class")).alias("hub")
        has_multiple_classes = (F.min("class") < F.max("class")).alias("mixed")
        hubs = (
            buckets.groupBy("part")
            .agg(largest_class, has_multiple_classes)
            .where("mixed")
            .drop("mixed")
        )
        members = join_aggregate(buckets, hubs, ["part"]).select(
            "hub", "doc_id", "class"
        )
        is_probe = col("class") != col("hub")
        members = self._in_blocks(members.distinct().withColumn("probe", is_probe))

        def assign_tiles(
            rows: DataFrame, probe_block: Column, block: Column, probe: bool
        ) -> DataFrame:
            with_blocks = rows.withColumn("probe_block", probe_block).withColumn(
                "block", block
            )
            tile = col("probe_block") * col("blocks") + col("block")
            return with_blocks.withColumns({"tile": tile, "probe": lit(probe)})

        probes = assign_tiles(
            members.where("probe"),
            _hash_salt("probe_blocks"),
            _explode_salts("blocks"),
            True,
        )
        targets = assign_tiles(
            members, _explode_salts("probe_blocks"), _hash_salt("blocks"), False
        )
        grouped = probes.union(targets).groupBy("hub", "tile", "doc_id", "class")
        return grouped.agg(F.max("probe").alias("probe"))

    def _verify(self, assignments: DataFrame) -> DataFrame:
        assignments = materialize(
            assignments.select("hub", "tile", "doc_id", "class", "probe")
        )
        sketches = join_with_bloom_filter(self.documents, assignments, "doc_id")
        candidates = _partition_by_tile(
            sketches.select(*_TILE_ASSIGNMENT_SCHEMA.names, "n_shingles", "sketch")
        ).mapInArrow(
            partial(_filter_tiles, similarity=self._similarity),
            from_arrow_schema(_TILE_ASSIGNMENT_SCHEMA),
        )
        assignments = materialize(self._without_copies(candidates))
        texts = join_with_bloom_filter(
            self._texts.drop("doc_id"), assignments, "row_key"
        )
        verify_func = partial(
            _verify_tiles, similarity=self._similarity, merge=self._merge
        )
        return materialize(
            _partition_by_tile(texts).mapInArrow(
                verify_func, from_arrow_schema(_LINK_SCHEMA)
            )
        )


def jaccard_links(
    docs: DataFrame,
    similarity: JaccardSimilarity = JaccardSimilarity(),
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Find all similar pairs of distinct shingle sets, and link duplicates to their canonical id.

    Returns ``left_id`` < ``right_id``, ``n_shared`` and ``n_union``. A set's canonical id is the
    smallest ``doc_id`` with that set. Edge cases are handled as in :func:`jaccard_components`,
    which is much cheaper for large groups of near-duplicates.
    """
    return (
        _JaccardJoin(docs, similarity, block_shingles, merge=False).links().distinct()
    )


def jaccard_components(
    docs: DataFrame,
    similarity: JaccardSimilarity = JaccardSimilarity(),
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``component_size`` for every row.

    ``component_id`` is the smallest id in the row's connected component, including its own, and
    ``component_size`` is the number of distinct ids in it. Only ASCII letters are lowercased.

    Null texts and texts without words have no shingles or links. A row with a null id has no links
    and a null component. Rows that share an id form one node with the links of all their texts;
    duplicate rows are preserved. Empty input gives an empty result. Other columns are ignored.
    """
    join = _JaccardJoin(docs, similarity, block_shingles, merge=True)
    return _with_equivalence_classes(
        join.documents, _build_equivalence_classes(join.links())
    ).select(
        "doc_id",
        "n_shingles",
        col("class").alias("component_id"),
        col("class_size").alias("component_size"),
    )
