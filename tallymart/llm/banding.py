"""Cluster similar documents using LSH banding and candidate verification.

Two texts are candidates if they have the same hash in some band. Candidate pairs are never
materialized as rows:

1. Identical texts are deduplicated, keeping a count of their copies.
2. The leader of each bucket of two or more texts is its smallest id. A text is shuffled once per
   distinct leader of its buckets, so near-duplicates that agree on most bands still share only one
   or two groups.
3. A leader's group is split into blocks of bounded size, and each pair of blocks is one tile. A
   task verifies a tile's candidates, each pair only in the group of the first band that it shares.
4. The tile count is quadratic in the group size, so large groups are first pruned in one pass.
   Equivalent texts, which have the same links within all large groups, are represented there by
   one proxy. Isolated texts, which have none, are dropped. Members of a clique are known to be
   linked and are never compared.
5. A tile returns one row per linked text: its link count and a text that it is connected to.
   Connected components over those rows give the clusters.

When verification is expensive and links are not counted, a prefilter avoids most of it. Small
sketches split each bucket into components of possible links and identify each component's most
central text, its hub. Every text is first verified against its nearest hub and its most frequent
one, and each set of texts connected by these links is treated as a clique.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymart.llm.corpus import (
    TEXT_KEY,
    broadcast_join_if_small,
    select_keyed_texts,
    unique_column_name,
    text_key,
)
from tallymart.llm.words import find_run_bounds
from tallymart.operators.components import connected_components
from tallymart.scratch import materialize
from tallymart.session import shuffle_partitions

# Approximate maximum number of texts per block. A long text counts once per _BYTES_PER_ROW bytes.
BLOCK_ROWS = 512
_BYTES_PER_ROW = 4096

# A group with more blocks than this is a large group.
_LARGE_GROUP_BLOCKS = 4

# Maximum size in blocks of a bucket that the prefilter splits, and its target rows per task. A
# larger bucket stays whole so that tiles distribute its work; parts of that size only select hubs.
_SCREEN_BLOCKS, _SCREEN_TASK_ROWS = 16, 500_000

# The bands that a text shares with a leader are stored as a 64-bit mask.
MAX_BANDS = 64

# A hub is the text with the lowest mean distance to a sample of this size from its component.
_HUB_SAMPLE_SIZE = 4

_MEMBERSHIP_COLUMNS = [*TEXT_KEY, "copies", "weight"]
_TILE_KEY = ["leader", "low", "high"]
_SUB_BUCKET_KEY = ["leader", "band", "part"]

# ``links`` counts a text's own links; ``proxy_links`` also apply to every text that it represents.
_LINKS_SCHEMA = "doc_id bigint, root bigint, links bigint, proxy_links bigint"

# Sentinel ``stands_for`` count for a text in no large group. A text represented by another has 0.
_NO_CLIQUE = -1

# Built from a tile's texts. Given a row and its candidate rows, returns which are linked to it.
Verifier = Callable[[int, np.ndarray], np.ndarray]

# Takes the ``doc_id``, ``text`` and ``crowd`` (large group id) of all texts in large groups, and
# returns ``doc_id`` with:
# - ``in_clique``: such texts of a large group are all linked to each other or, if links are not
#   counted, each is or is linked to one common text of that group.
# - ``is_loner``: the text is linked to no text of any large group.
# - ``form``: its equivalence class. Any other text of a large group links to all members or none.
# - ``linked_to_twins``: whether the texts of its equivalence class are linked to each other.
LargeGroupResolver = Callable[[DataFrame], DataFrame]


class PairPrefilter(NamedTuple):
    """Prunes candidate pairs using sketches instead of full texts.

    ``sketch`` maps a text to a fixed number of bigints. Given a matrix of sketches and two arrays
    of row indices, ``may_link`` returns which pairs must be verified, and ``distance`` estimates
    their distance. ``is_linked`` verifies two texts. Large groups must have no equivalent texts.
    """

    sketch: Callable[[Column], Column]
    may_link: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]
    distance: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]
    is_linked: Callable[[Column, Column], Column]


def cluster_documents(
    docs: DataFrame,
    bands: Callable[[Column], Column],
    verifier_factory: Callable[[pa.Array], Verifier],
    resolve_large_groups: LargeGroupResolver,
    *,
    count_links: bool,
    block_rows: int = BLOCK_ROWS,
    screen: PairPrefilter | None = None,
) -> DataFrame:
    """Return one row per non-null ``doc_id``, with the smallest id in its connected component.

    Returns ``doc_id``, ``variant``, ``n_rows`` and ``class_id``. With ``count_links``, ``n_links``
    counts the other documents that are identical or directly linked to it. Otherwise, pairs that
    are already connected are not verified. Rows that share an id are treated as one document,
    using the text with the smallest SHA-256 digest.
    """
    texts = select_keyed_texts(docs).filter(F.col("doc_id").isNotNull())
    signature_fns = {"bands": bands} | ({"sketch": screen.sketch} if screen else {})
    signatures = materialize(_compute_signatures(texts, **signature_fns))
    first_copy = F.min(F.struct(*TEXT_KEY, "weight", *signature_fns)).alias("first")
    distinct_docs = materialize(
        signatures.groupBy("digest")
        .agg(first_copy, F.count("*").alias("copies"))
        .select("digest", "first.*", "copies")
    )

    has_duplicate_ids = not signatures.filter("n_rows > 1").isEmpty()

    def join_text(df: DataFrame) -> DataFrame:
        joined = broadcast_join_if_small(texts, df, TEXT_KEY)
        return joined.dropDuplicates(["doc_id"]) if has_duplicate_ids else joined

    def verify(seats: DataFrame) -> DataFrame:
        tiles = _tiles(join_text(_with_blocks(seats, block_rows)))
        return tiles.mapInArrow(
            _verify_tiles(verifier_factory, count_links), _LINKS_SCHEMA
        )

    if screen:
        memberships, hubs = _prefilter_memberships(
            distinct_docs, screen, _SCREEN_BLOCKS * block_rows
        )
        verify = partial(
            _verify_unconnected_pairs, _links_to_hubs(hubs, join_text, screen), verify
        )
    else:
        memberships = _group_memberships(
            _shared_bucket_entries(distinct_docs, "leader")
        )
    links = _find_links(
        memberships, lambda df: resolve_large_groups(join_text(df)), verify, block_rows
    )

    components = connected_components(
        links.filter("doc_id != root").select("doc_id", "root")
    )
    link_counts = links.groupBy("doc_id").agg(F.sum("links").alias("links"))
    link_counts = link_counts.join(
        components.withColumnRenamed("node", "doc_id"), "doc_id"
    )
    duplicates = (
        distinct_docs.join(link_counts, "doc_id", "left")
        .filter("copies > 1 OR component IS NOT NULL")
        .select(
            "digest",
            F.coalesce("component", "doc_id").alias("class_id"),
            (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        )
    )
    clusters = broadcast_join_if_small(
        signatures, duplicates, ["digest"], "left"
    ).select(
        *TEXT_KEY,
        "n_rows",
        F.coalesce("class_id", "doc_id").alias("class_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
    )
    return clusters if count_links else clusters.drop("n_links")


def deduplicate_by_cluster(docs: DataFrame, clusters: DataFrame) -> DataFrame:
    """Keep one row for the smallest ``doc_id`` in each cluster, and all rows with a null id."""
    key = unique_column_name(docs, "key")
    duplicates = clusters.filter("doc_id != class_id OR n_rows > 1")
    keyed_docs = docs.withColumn(key, F.col("doc_id").cast("bigint"))
    deduplicated = broadcast_join_if_small(
        keyed_docs, duplicates.select(F.col("doc_id").alias(key)), [key], "left_anti"
    ).drop(key)
    multi_row_keys = duplicates.filter("doc_id = class_id").select(
        F.struct(*TEXT_KEY).alias(key)
    )
    if multi_row_keys.isEmpty():
        return deduplicated
    multi_row_docs = broadcast_join_if_small(
        docs.withColumn(key, F.struct(*text_key())), multi_row_keys, [key], "left_semi"
    )
    return deduplicated.union(multi_row_docs.dropDuplicates([key]).drop(key))


def _compute_signatures(
    texts: DataFrame, **signature_fns: Callable[[Column], Column]
) -> DataFrame:
    signature = F.struct(
        F.unhex(F.sha2("text", 256)).alias("digest"),
        "variant",
        (1 + F.floor(F.octet_length("text") / _BYTES_PER_ROW)).alias("weight"),
        *[fn(F.col("text")).alias(name) for name, fn in signature_fns.items()],
    )
    return (
        texts.select("doc_id", signature.alias("signature"))
        .groupBy("doc_id")
        .agg(F.min("signature").alias("signature"), F.count("*").alias("n_rows"))
        .select("doc_id", "n_rows", "signature.*")
    )


def _shared_bucket_entries(distinct_docs: DataFrame, *bucket_cols: str) -> DataFrame:
    """Return one row per text and shared bucket, with the bucket's ``leader`` or ``members``."""
    entries = distinct_docs.select(
        *_MEMBERSHIP_COLUMNS, F.posexplode("bands").alias("band", "bucket")
    )
    buckets = (
        entries.groupBy("band", "bucket")
        .agg(F.min("doc_id").alias("leader"), F.count("*").alias("members"))
        .filter("members > 1")
    )
    return broadcast_join_if_small(
        entries, buckets.select("band", "bucket", *bucket_cols), ["band", "bucket"]
    )


def _group_memberships(entries: DataFrame) -> DataFrame:
    """Return one row per text and bucket leader, with a bitmask of their shared ``bands``."""
    band_mask = F.bit_or(F.expr("shiftleft(1L, band)")).alias("bands")
    return materialize(entries.groupBy(*_MEMBERSHIP_COLUMNS, "leader").agg(band_mask))


def _prefilter_memberships(
    distinct_docs: DataFrame, screen: PairPrefilter, max_size: int
) -> tuple[DataFrame, DataFrame]:
    """Split buckets of up to ``max_size`` texts; return memberships and each text's best hubs."""
    num_parts = F.ceil(F.col("members") / max_size)
    part = F.when(
        num_parts > 1, 1 + F.pmod(F.xxhash64("doc_id", "band"), num_parts)
    ).otherwise(0)
    entries = _shared_bucket_entries(distinct_docs, "leader", "members").withColumn(
        "part", part
    )
    entries = materialize(entries.select("doc_id", *_SUB_BUCKET_KEY))
    num_partitions = max(
        shuffle_partitions(entries.sparkSession), entries.count() // _SCREEN_TASK_ROWS
    )
    schema = "doc_id bigint, band int, leader bigint, hub bigint, distance bigint"
    split_entries = materialize(
        entries.hint("merge")
        .join(distinct_docs.select("doc_id", "sketch"), "doc_id")
        .repartition(num_partitions, *_SUB_BUCKET_KEY)
        .sortWithinPartitions(*_SUB_BUCKET_KEY, "doc_id")
        .mapInArrow(partial(_split_batches, screen), schema)
    )
    candidate_hubs = split_entries.filter("doc_id != hub")
    best_hub_exprs = [
        F.min(F.struct(rank, "hub"))["hub"]
        for rank in (F.col("distance"), -F.col("count"))
    ]
    selected_hubs = (
        broadcast_join_if_small(
            candidate_hubs, candidate_hubs.groupBy("hub").count(), ["hub"]
        )
        .groupBy("doc_id")
        .agg(F.array_distinct(F.array(*best_hub_exprs)).alias("hubs"))
        .select("doc_id", F.explode("hubs").alias("hub"))
    )
    keys = distinct_docs.select(*TEXT_KEY).hint("merge")
    hubs = selected_hubs.join(keys, "doc_id").join(
        keys.toDF("hub", "hub_variant"), "hub"
    )
    return _group_memberships(
        split_entries.hint("merge").join(
            distinct_docs.select(*_MEMBERSHIP_COLUMNS), "doc_id"
        )
    ), materialize(hubs)


def _split_batches(
    screen: PairPrefilter, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split each batch's complete buckets, buffering the last one because it may span batches."""
    pending = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        starts, _ = find_run_bounds(
            *(batch[name].to_numpy() for name in _SUB_BUCKET_KEY)
        )
        if starts[-1]:
            yield _split_buckets(screen, batch[: starts[-1]])
        pending = [batch[starts[-1] :]]
    yield from (_split_buckets(screen, batch) for batch in pending)


def _split_buckets(screen: PairPrefilter, buckets: pa.RecordBatch) -> pa.RecordBatch:
    """Split buckets into connected components of possible links, dropping singletons."""
    ids, leaders, bands, parts = (
        buckets[name].to_numpy() for name in ("doc_id", *_SUB_BUCKET_KEY)
    )
    sketches = buckets["sketch"].flatten().to_numpy().reshape(len(ids), -1)
    starts, ends = find_run_bounds(leaders, bands, parts)
    rows, sizes, offset = np.arange(len(ids)), ends - starts + 1, 1
    roots = np.where(parts > 0, np.repeat(starts, sizes), rows)
    max_offsets = np.where(parts > 0, 0, np.repeat(ends, sizes) - rows)
    while len(rows := rows[max_offsets[rows] >= offset]):
        unconnected = rows[roots[rows] != roots[rows + offset]]
        pairs = unconnected[
            screen.may_link(sketches, unconnected, unconnected + offset)
        ] + np.array([[0], [offset]])
        while pairs.size:
            np.minimum.at(roots, roots[pairs].max(axis=0), roots[pairs].min(axis=0))
            while not np.array_equal(roots, roots[roots]):
                roots = roots[roots]
            pairs = pairs[:, roots[pairs[0]] != roots[pairs[1]]]
        offset += 1

    rows = np.flatnonzero((np.bincount(roots)[roots] > 1) | (parts > 0))
    rows = rows[np.argsort(roots[rows], kind="stable")]
    hubs = _select_hubs(partial(screen.distance, sketches), rows, roots[rows])
    columns = {
        "doc_id": ids,
        "band": bands,
        "leader": np.where(parts > 0, leaders, ids[roots]),
    }
    hub_columns = {
        "hub": ids[hubs],
        "distance": screen.distance(sketches, rows, hubs).astype(np.int64),
    }
    return pa.record_batch(
        {name: values[rows] for name, values in columns.items()} | hub_columns
    )


def _select_hubs(
    distance: Callable, rows: np.ndarray, components: np.ndarray
) -> np.ndarray:
    """Return the most central row of each row's component. ``rows`` must be sorted by component."""
    _, starts, sizes = np.unique(components, return_index=True, return_counts=True)
    distance_sums = np.zeros(len(rows))
    counts = np.zeros(len(rows))
    for i in range(_HUB_SAMPLE_SIZE):
        sample_rows = np.repeat(rows[starts + i * sizes // _HUB_SAMPLE_SIZE], sizes)
        distance_sums += distance(rows, sample_rows)
        counts += rows != sample_rows
    return np.repeat(
        rows[np.lexsort((distance_sums / np.maximum(counts, 1), components))[starts]],
        sizes,
    )


def _links_to_hubs(
    hubs: DataFrame, join_text: Callable[[DataFrame], DataFrame], screen: PairPrefilter
) -> DataFrame:
    """Return the (``doc_id``, ``hub``) pairs that pass full-text verification."""
    hub_texts = join_text(hubs.select("hub", "hub_variant").distinct().toDF(*TEXT_KEY))
    hub_texts = hub_texts.select("doc_id", "text").toDF("hub", "hub_text")
    pairs = broadcast_join_if_small(join_text(hubs), hub_texts, ["hub"])
    repartitioned = pairs.repartition(shuffle_partitions(hubs.sparkSession), "doc_id")
    is_linked = screen.is_linked(F.col("text"), F.col("hub_text")).alias("linked")
    return (
        materialize(repartitioned.select("doc_id", "hub", is_linked))
        .filter("linked")
        .drop("linked")
    )


def _verify_unconnected_pairs(
    known: DataFrame, verify: Callable[[DataFrame], DataFrame], seats: DataFrame
) -> DataFrame:
    """Verify only the pairs not already connected by ``known`` links or cliques in ``seats``."""
    edges = known.union(
        _links_within_cliques(seats).select("doc_id", "root").distinct()
    )
    cliques = materialize(connected_components(edges).select("node", "component"))
    seats = broadcast_join_if_small(
        seats.drop("clique"), cliques.toDF("doc_id", "clique"), ["doc_id"], "left"
    )
    return verify(seats).union(cliques.selectExpr("node", "component", "0L", "0L"))


def _find_links(
    seats: DataFrame,
    resolve_large_groups: LargeGroupResolver,
    verify: Callable[[DataFrame], DataFrame],
    block_rows: int,
) -> DataFrame:
    """Return rows of a ``doc_id``, a connected ``root`` and a partial count of its ``links``."""
    sizes = seats.groupBy("leader").agg(F.sum("weight").alias("crowd_weight"))
    large_groups = materialize(
        sizes.filter(F.col("crowd_weight") > _LARGE_GROUP_BLOCKS * block_rows)
    )
    if large_groups.isEmpty():
        roles = {"clique": F.lit(None).cast("bigint"), "stands_for": F.lit(_NO_CLIQUE)}
        return materialize(verify(seats.withColumns(roles)).drop("proxy_links"))

    memberships = broadcast_join_if_small(seats, large_groups, ["leader"], "left")
    in_large_group = F.col("crowd_weight").isNotNull()
    members = _large_group_members(
        memberships.filter(in_large_group), resolve_large_groups
    )
    is_proxy = F.col("doc_id") == F.col("proxy")
    roles = members.select(
        *TEXT_KEY,
        (is_proxy & ~F.col("is_loner").eqNullSafe(True)).alias("stays"),
        F.when(is_proxy & F.col("in_clique"), F.col("crowd")).alias("clique"),
        F.when(is_proxy, F.col("of_form")).otherwise(0).alias("stands_for"),
    )
    pruned = materialize(
        broadcast_join_if_small(memberships, roles, TEXT_KEY, "left")
        .filter(~in_large_group | F.col("stays"))
        .select(*seats.columns, "clique", "stands_for")
        .fillna(_NO_CLIQUE, ["stands_for"])
    )
    links = materialize(verify(pruned).union(_links_within_cliques(roles)))
    return links.drop("proxy_links").union(_links_by_proxy(members, links))


def _large_group_members(
    seats: DataFrame, resolve_large_groups: LargeGroupResolver
) -> DataFrame:
    """Resolve large-group texts, adding each one's ``proxy`` and its document count ``of_form``."""
    members = _assign_large_group(seats)
    members = materialize(resolve_large_groups(members).join(members, "doc_id"))
    proxies = members.groupBy("form").agg(F.min("doc_id"), F.sum("copies"))
    return broadcast_join_if_small(
        members, proxies.toDF("form", "proxy", "of_form"), ["form"]
    )


def _assign_large_group(seats: DataFrame) -> DataFrame:
    """Assign each text one large group id, ``crowd``.

    The id is the most common minimum leader in the group of the text's own minimum leader. Loosely
    similar texts have different leaders in different bands, and this merges those groups.
    """
    doc_leaders = seats.groupBy(*TEXT_KEY, "copies").agg(
        F.collect_list("leader").alias("leaders")
    )
    doc_leaders = materialize(doc_leaders.withColumn("first", F.array_min("leaders")))
    votes = doc_leaders.select(F.explode("leaders").alias("leader"), "first").groupBy(
        "leader", "first"
    )
    large_groups = (
        votes.count()
        .groupBy("leader")
        .agg(F.max_by("first", F.struct("count", "first")))
    )
    return broadcast_join_if_small(
        doc_leaders, large_groups.toDF("first", "crowd"), ["first"]
    ).drop("first", "leaders")


def _links_within_cliques(roles: DataFrame) -> DataFrame:
    members = roles.filter("clique IS NOT NULL")
    cliques = members.groupBy("clique").agg(F.min("doc_id"), F.sum("stands_for"))
    joined = broadcast_join_if_small(
        members, cliques.toDF("clique", "root", "total"), ["clique"]
    )
    return joined.selectExpr(
        "doc_id", "root", "0L AS links", "total - stands_for AS proxy_links"
    )


def _links_by_proxy(members: DataFrame, links: DataFrame) -> DataFrame:
    """Count each member's links in large groups: its proxy's, plus those to equivalent texts."""
    totals = links.filter("proxy_links > 0").groupBy("doc_id").agg(F.sum("proxy_links"))
    equivalent_count = F.when(
        F.col("linked_to_twins"), F.col("of_form") - F.col("copies")
    ).otherwise(0)
    link_count = (F.zeroifnull("total") + equivalent_count).alias("links")
    joined = broadcast_join_if_small(
        members, totals.toDF("proxy", "total"), ["proxy"], "left"
    )
    return joined.select("doc_id", F.col("proxy").alias("root"), link_count).filter(
        "links > 0"
    )


def _with_blocks(seats: DataFrame, block_rows: int) -> DataFrame:
    """Assign each text a block in each of its groups, and collect these memberships as ``seats``.

    ``meets`` is the number of blocks that the block is paired with. The members of a group's
    largest clique fill its last blocks, which are paired only with blocks outside the clique.
    """
    weight = F.sum(F.least("weight", F.lit(block_rows))).alias("weight")
    clique_weights = seats.groupBy("leader", "clique").agg(weight)
    main_clique = F.max(
        F.when(F.col("clique").isNotNull(), F.struct("weight", "clique"))
    )
    main_clique_weight = F.zeroifnull(main_clique["weight"])
    layouts = clique_weights.groupBy("leader").agg(
        main_clique["clique"].alias("main_clique"),
        F.ceil(main_clique_weight / block_rows).alias("inner"),
        F.ceil((F.sum("weight") - main_clique_weight) / block_rows).alias("outer"),
    )
    non_default_layouts = layouts.filter((F.col("inner") > 0) | (F.col("outer") > 1))
    clique_blocks = F.zeroifnull("inner")
    other_blocks = F.coalesce("outer", F.lit(1))
    id_hash = F.xxhash64("doc_id")
    in_main_clique = F.col("clique") == F.col("main_clique")
    membership = F.struct(
        "leader",
        "bands",
        F.when(in_main_clique, other_blocks + F.pmod(id_hash, clique_blocks))
        .otherwise(F.pmod(id_hash, other_blocks))
        .alias("block"),
        F.when(in_main_clique, other_blocks)
        .otherwise(other_blocks + clique_blocks)
        .alias("meets"),
    )
    return (
        broadcast_join_if_small(seats, non_default_layouts, ["leader"], "left")
        .groupBy(*TEXT_KEY, "copies", "clique", "stands_for")
        .agg(F.collect_list(membership).alias("seats"))
        .filter(F.array_max("seats.meets") > 0)
    )


def _tiles(seated: DataFrame) -> DataFrame:
    """Replicate each text to its tiles, partitioned and sorted so that each tile is contiguous."""
    return (
        seated.withColumn("seat", F.explode("seats"))
        .filter("seat.meets > 0")
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("seat.meets") - 1)))
        .select(
            "seat.leader",
            F.least("seat.block", "other").alias("low"),
            F.greatest("seat.block", "other").alias("high"),
            *[
                "seat.block",
                "doc_id",
                "copies",
                "clique",
                "stands_for",
                "seats",
                "text",
            ],
        )
        .repartition(shuffle_partitions(seated.sparkSession), *_TILE_KEY)
        .sortWithinPartitions(*_TILE_KEY, "block")
    )


def _verify_tiles(
    verifier_factory: Callable[[pa.Array], Verifier], count_links: bool
) -> Callable:
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tiles in _iter_complete_tiles(batches):
            yield pa.concat_batches(
                [_verify_tile(t, verifier_factory, count_links) for t in tiles]
            )

    return verify


def _iter_complete_tiles(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[list[pa.RecordBatch]]:
    """Yield each batch's complete tiles, buffering the last one because it may span batches."""
    pending = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        bounds = zip(*find_run_bounds(*(batch[name].to_numpy() for name in _TILE_KEY)))
        tiles = [batch[first : last + 1] for first, last in bounds]
        if complete := tiles[:-1]:
            yield complete
        pending = tiles[-1:]
    if pending:
        yield pending


def _verify_tile(
    tile: pa.RecordBatch,
    verifier_factory: Callable[[pa.Array], Verifier],
    count_links: bool,
) -> pa.RecordBatch:
    ids, copies, blocks = (
        tile[name].to_numpy() for name in ("doc_id", "copies", "block")
    )
    leader, low, high = (tile[name][0].as_py() for name in _TILE_KEY)
    leaders = _leaders_by_band(ids, tile["seats"])
    is_linked = verifier_factory(tile["text"])
    links = np.zeros(len(ids), np.int64)
    roots = np.arange(len(ids))
    represented_counts = tile["stands_for"].to_numpy()
    proxy_links = np.zeros(len(ids), np.int64)
    in_large_group = represented_counts != _NO_CLIQUE
    has_equivalents = represented_counts > copies
    in_clique = tile["clique"].is_valid().to_numpy(zero_copy_only=False)
    cliques = tile["clique"].fill_null(0).to_numpy()
    if not count_links:
        _, first_indices, inverse = np.unique(
            cliques[in_clique], return_index=True, return_inverse=True
        )
        roots[in_clique] = roots[in_clique][first_indices[inverse]]
    low_end, high_start = np.searchsorted(blocks, [low + 1, high])

    for row in range(low_end):
        start = max(row + 1, high_start)
        same_bucket = leaders[start:] == leaders[row]
        is_candidate = same_bucket.any(axis=1) & (
            leaders[row][same_bucket.argmax(axis=1)] == leader
        )
        if in_clique[row]:
            is_candidate &= ~(in_clique[start:] & (cliques[start:] == cliques[row]))
        by_proxy = in_large_group & in_large_group[row]
        is_candidate &= ~by_proxy[start:] | (
            np.minimum(represented_counts[start:], represented_counts[row]) > 0
        )
        if not count_links:
            # Equivalent texts join their proxy's cluster only if it links directly to another
            # proxy; a transitive connection is not enough.
            needs_link = has_equivalents & (proxy_links == 0)
            is_candidate &= (
                (roots != roots[row]) | by_proxy & (needs_link | needs_link[row])
            )[start:]
        candidates = start + np.flatnonzero(is_candidate)
        if len(candidates):
            candidates = candidates[is_linked(row, candidates)]
            proxy_matches = candidates[by_proxy[candidates]]
            direct_matches = candidates[~by_proxy[candidates]]
            links[row] += copies[direct_matches].sum()
            links[direct_matches] += copies[row]
            proxy_links[row] += represented_counts[proxy_matches].sum()
            proxy_links[proxy_matches] += represented_counts[row]
            is_merged = np.zeros(len(ids), bool)
            is_merged[roots[candidates]] = True
            roots[is_merged[roots]] = roots[row]
    columns = {
        "doc_id": ids,
        "root": ids[roots],
        "links": links,
        "proxy_links": proxy_links,
    }
    has_links = links + proxy_links > 0
    return pa.record_batch(
        {name: values[has_links] for name, values in columns.items()}
    )


def _leaders_by_band(ids: np.ndarray, seats: pa.ListArray) -> np.ndarray:
    """Return each text's bucket leader per band. A text in a singleton bucket is its own leader."""
    memberships = seats.flatten()
    rows = np.repeat(np.arange(len(ids)), seats.value_lengths().to_numpy())
    indices, bands = np.nonzero(
        memberships.field("bands").to_numpy()[:, None] >> np.arange(MAX_BANDS) & 1
    )
    leaders = np.repeat(ids[:, None], bands.max() + 1, axis=1)
    leaders[rows[indices], bands] = memberships.field("leader").to_numpy()[indices]
    return leaders
