"""Join documents whose sets of word sequences are alike.

A document's set holds its distinct sequences of ``SHINGLE_WORDS`` words, lower
case for A-Z; a document with fewer words has all its words as its one sequence.
Two documents link when the Jaccard similarity of their sets reaches the limit,
that is, when their Jaccard distance, which is a metric, is small enough.

Documents with equal sets are one point. The space is cut into regions of points
with equal minima under random orders of all sequences; each point is repeated
into ``BANDS`` regions, so that two points at the limit share none of them with a
probability below one in a billion, and closer points far less often. In each
region one point is the pivot, and the exact distance of every other point to it
is computed. Regions whose points are connected by then are done. In the others
the points outside the main component become pivots too; the triangle inequality
tells which points they can link with at all, given the distances to the first
pivot. Points that can link with no other of their region, because too many of
their sequences occur nowhere else, leave it before that. In groups of many texts
that are alike but do not reach the limit, most points stay outside and no window
is narrow. The regions around one component are united there, and the points
outside meet all others of a fitting size, block by block. After that every region's
points are connected or have been pivots.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from indicata.llm.batches import with_text_columns
from indicata.llm.components import connected_components, stored
from indicata.llm.fingerprints import BASE, Words, mix, sequence_names
from indicata.operators.lookup import bounded_broadcast
from indicata.session import checkpoint_root

SHINGLE_WORDS = 5
MIN_SIMILARITY_PERCENT = 75
BANDS = 40
ORDERS_PER_BAND = 3
# A region's points outside its main component meet all others one by one while
# these are at most MAX_PAIRS pairs, and in blocks beyond, where a pair that shares
# many regions meets once. A block holds up to BLOCK points and about BLOCK_SHINGLES
# sequences, which bounds a task's memory; larger blocks mean that each set is sent
# to fewer tasks.
MAX_PAIRS = 1024
BLOCK = 1024
BLOCK_SHINGLES = 1 << 20


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """The sorted set of sequence names of each text of a batch."""
    words = Words(data, offsets, lower=True)
    runs = words.runs(size)
    sets = []
    for first, end in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
        if end - first >= size:
            sets.append(np.unique(runs[first : end - size + 1]))
        elif end > first:
            sets.append(sequence_names(words.names[first:end], end - first))
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets


def region_keys(shingles: np.ndarray) -> np.ndarray:
    """One key per band: the minima of the set under the band's orders."""
    n = BANDS * ORDERS_PER_BAND
    salts = mix(np.arange(1, 2 * n + 1, dtype=np.uint64))
    odd, shift = (salts[:n].astype(np.uint32) | np.uint32(1))[:, None], salts[n:].astype(np.uint32)[:, None]
    lowest = np.full(n, 0xFFFFFFFF, np.uint32)
    folded = (shingles >> np.uint64(32)).astype(np.uint32)
    for k in range(0, len(folded), 4096):
        part = (folded[None, k : k + 4096] ^ shift) * odd
        np.minimum(lowest, (part ^ (part >> np.uint32(15))).min(axis=1), out=lowest)
    keys = np.arange(1, BANDS + 1, dtype=np.uint64) * np.uint64(BASE)
    for column in lowest.reshape(BANDS, ORDERS_PER_BAND).T.astype(np.uint64):
        keys = mix(keys ^ column) * np.uint64(BASE)
    return keys


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, arrays)]).astype(np.int32)
    values = np.concatenate([*arrays, np.zeros(0, np.uint64)]).astype(np.uint64).view(np.int64)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(values))


def _sketches(data: np.ndarray, offsets: np.ndarray):
    sets = shingle_sets(data, offsets)
    points = [int(mix(np.array([np.bitwise_xor.reduce(mix(s)) + np.uint64(len(s))]))[0]) if len(s) else 0 for s in sets]
    keys = [region_keys(s) if len(s) else s for s in sets]
    return [np.array([len(s) for s in sets], np.int64), np.array(points, np.uint64).view(np.int64), _lists(keys)]


def sketch(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, text_hash, n_shingles, point, regions) for every row; equal sets have
    equal points."""
    text = documents[f"`{text_col}`"]
    rows = documents.select(documents[f"`{id_col}`"].alias("id"), F.xxhash64(text).alias("text_hash"), text.alias("text"))
    made = with_text_columns(
        rows, F.col("text"), ["id", "text_hash"], _sketches, "n_shingles long, point long, regions array<long>"
    )
    return made.select("row.*", "n_shingles", "point", "regions")


def _shingles_of(documents: DataFrame, points: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(point, shingles) of the given points (point, id, text_hash)."""
    text = documents[f"`{text_col}`"]
    rows = documents.select(documents[f"`{id_col}`"].alias("d"), F.xxhash64(text).alias("h"), text.alias("text"))
    wanted = bounded_broadcast(points.select("point", "id", "text_hash"), materialize=True)
    rows = rows.join(wanted, (F.col("h") == F.col("text_hash")) & F.col("d").eqNullSafe(F.col("id")))
    sets = with_text_columns(rows, F.col("text"), ["point"], lambda *x: [_lists(shingle_sets(*x))], "shingles array<long>")
    return sets.select("row.point", "shingles").dropDuplicates(["point"])


def _with_similarity(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """pairs (point, pivot) with ``similarity``, the exact Jaccard similarity."""
    pairs = bounded_broadcast(pairs, materialize=True)
    pivots = bounded_broadcast(pairs.select("pivot").distinct())
    pivot_sets = sets.toDF("pivot", "pivot_shingles").join(pivots, "pivot", "left_semi")
    near = sets.join(pairs, "point").join(pivot_sets, "pivot")
    both = F.size(F.array_intersect("shingles", "pivot_shingles"))
    return near.select("point", "pivot", (both / (F.size("shingles") + F.size("pivot_shingles") - both)).alias("similarity"))


def link_points(
    points: DataFrame, load_sets: Callable[[DataFrame], DataFrame], min_percent: int = MIN_SIMILARITY_PERCENT
) -> DataFrame:
    """(node, root) for every point that links with another, from distinct
    (point, n_shingles, regions, ...). ``load_sets`` gives (point, shingles) for
    rows of ``points``."""
    limit = min_percent / 100
    members = points.select("point", "n_shingles", F.explode("regions").alias("region"))
    pivots = members.groupBy("region").agg(
        F.min("point").alias("pivot"), F.min_by("n_shingles", "point").alias("pivot_size"), F.count(F.lit(1)).alias("n")
    )
    met = members.join(pivots.where("n > 1").drop("n"), "region").where("point <> pivot").checkpoint()
    closest = F.least("n_shingles", "pivot_size") / F.greatest("n_shingles", "pivot_size")
    involved = met.select("point").union(met.select("pivot")).distinct()
    sets = load_sets(points.join(involved, "point", "left_semi")).checkpoint()
    measured = _with_similarity(met.where(closest >= limit).select("point", "pivot").distinct(), sets).checkpoint()
    roots = stored(connected_components(_links(measured, limit)))
    members = met.join(measured, ["point", "pivot"], "left").select(
        "region",
        "point",
        "n_shingles",
        (1 - F.coalesce("similarity", closest)).alias("nearest"),
        (1 - F.coalesce("similarity", F.lit(0.0))).alias("farthest"),
    )
    members = _with_possible_links(stored(_open_regions(members, roots)), sets, limit)
    members = stored(_open_regions(members, roots))
    large = F.col("n_pairs") > MAX_PAIRS
    links = _links_by_block(members.where(large), sets, limit)
    pairs = _pairs_outside(members.where(~large), limit)
    return _add_links(roots, links.unionByName(_links(_with_similarity(pairs, sets), limit)))


def _pairs_outside(members: DataFrame, limit: float) -> DataFrame:
    """Each point outside its region's main component with all points of the
    region that sizes and the distances to the region's first pivot leave open."""
    pivots = members.where("outside").select(
        "region",
        F.col("point").alias("pivot"),
        F.col("n_shingles").alias("pivot_size"),
        F.col("nearest").alias("pivot_nearest"),
        F.col("farthest").alias("pivot_farthest"),
    )
    reach = 1 - limit + 1e-9
    return (
        members.join(pivots, "region")
        .where("point <> pivot")
        .where(F.least("n_shingles", "pivot_size") >= limit * F.greatest("n_shingles", "pivot_size"))
        .where(F.col("pivot_nearest") - F.col("farthest") <= reach)
        .where(F.col("nearest") - F.col("pivot_farthest") <= reach)
        .select(F.greatest("point", "pivot").alias("point"), F.least("point", "pivot").alias("pivot"))
        .distinct()
    )


def _links(measured: DataFrame, limit: float) -> DataFrame:
    return measured.where(F.col("similarity") >= limit).select(F.col("point").alias("a"), F.col("pivot").alias("b"))


def _open_regions(members: DataFrame, roots: DataFrame) -> DataFrame:
    """The points of regions that hold more than one component, each marked if
    it is ``outside`` the main one."""
    members = members.join(roots.withColumnRenamed("node", "point"), "point", "left")
    members = stored(members.withColumn("root", F.coalesce("root", "point")))
    sizes = members.groupBy("region", "root").agg(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("point")).alias("content"))
    regions = sizes.groupBy("region").agg(
        F.max_by("root", "n").alias("main"),
        ((F.sum("n") - F.max("n")) * F.sum("n")).alias("n_pairs"),
        F.bit_xor("content").alias("content"),
    )
    # Similar documents meet in many regions; those with the same points are one.
    regions = regions.where("n_pairs > 0").groupBy("content").agg(F.min(F.struct("region", "main", "n_pairs")).alias("r"))
    return members.join(regions.select("r.*"), "region").withColumn("outside", F.col("root") != F.col("main"))


def _with_possible_links(members: DataFrame, sets: DataFrame, limit: float) -> DataFrame:
    """The points of open regions without those outside that can link with no
    other point there.

    A sequence that a single one of all these points holds is in no intersection.
    What is left of two sets, and their sizes, bound their similarity; points with
    the same two numbers are compared as one."""
    held = sets.join(members.select("point").distinct(), "point", "left_semi").select("point", F.explode("shingles").alias("shingle"))
    alone = held.groupBy("shingle").agg(F.count(F.lit(1)).alias("n"), F.min("point").alias("point")).where("n = 1")
    alone = alone.groupBy("point").agg(F.count(F.lit(1)).alias("n_alone"))
    members = members.join(alone, "point", "left").withColumn("n_common", F.col("n_shingles") - F.coalesce("n_alone", F.lit(0)))
    members = stored(members.drop("root", "main", "n_pairs", "n_alone"))
    others = members.groupBy("region", "n_shingles", "n_common").agg(F.count(F.lit(1)).alias("n"))
    others = others.toDF("other_region", "other_shingles", "other_common", "n")
    together = F.col("n_shingles") + F.col("other_shingles")
    reached = F.least("n_common", "other_common") >= limit / (1 + limit) * together - 1e-6
    another = (F.col("n") > 1) | (F.col("n_shingles") != F.col("other_shingles")) | (F.col("n_common") != F.col("other_common"))
    possible = members.where("outside").join(others, (F.col("region") == F.col("other_region")) & reached & another, "left_semi")
    return members.where("not outside").unionByName(possible).drop("outside", "n_common")


def _links_by_block(members: DataFrame, sets: DataFrame, limit: float) -> DataFrame:
    """Links (a, b) of the points outside with all points of regions that have the
    same main component. Points are dealt into blocks by size, and two blocks meet
    in one task if their sizes allow a link."""
    members = members.select(F.col("main").alias("region"), "point", "n_shingles", "outside").distinct()
    weight = F.greatest(F.col("n_shingles"), F.lit(-(-BLOCK_SHINGLES // BLOCK)))
    before = F.sum(weight).over(Window.partitionBy("region", "outside").orderBy("n_shingles", "point")) - weight
    members = stored(members.withColumn("block", F.floor(before / BLOCK_SHINGLES)))
    blocks = members.groupBy("region", "outside", "block").agg(F.min("n_shingles").alias("low"), F.max("n_shingles").alias("high"))
    first = blocks.where("outside").select("region", *[F.col(c).alias(f"first_{c}") for c in ("block", "low", "high")])
    meetings = (
        first.join(blocks, "region")
        .where("not outside or block >= first_block")
        .where((F.col("first_low") * limit <= F.col("high")) & (F.col("low") * limit <= F.col("first_high")))
        .withColumn("meeting", F.xxhash64("region", "first_block", "outside", "block"))
    )
    meetings = stored(meetings)
    left = meetings.select("meeting", "region", F.lit(True).alias("outside"), F.col("first_block").alias("block"), F.lit(True).alias("first"))
    right = meetings.select("meeting", "region", "outside", "block", F.lit(False).alias("first"))
    called = left.unionByName(right).join(members, ["region", "outside", "block"]).select("meeting", "first", "point")
    met = sets.join(bounded_broadcast(called, materialize=True), "point").select("meeting", "first", "point", "shingles")

    def compare(table: pa.Table) -> pa.Table:
        return _links_between(table.filter(table["first"]), table.filter(pc.invert(table["first"])), limit)

    return met.groupBy("meeting").applyInArrow(compare, "a long, b long")


def _links_between(left: pa.Table, right: pa.Table, limit: float) -> pa.Table:
    """The pairs of points, one of each table (point, shingles), at the limit."""
    lists = left["shingles"].combine_chunks()
    sizes = pc.list_value_length(lists).to_numpy(zero_copy_only=False)
    values, owners = lists.flatten().to_numpy(), np.repeat(np.arange(len(sizes)), sizes)
    order = np.argsort(values, kind="stable")
    values, owners = values[order], owners[order]
    points = left["point"].to_numpy()
    a, b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for point, shingles in zip(right["point"].to_numpy(), right["shingles"]):
        held = shingles.values.to_numpy()
        start, end = np.searchsorted(values, held), np.searchsorted(values, held, "right")
        n = end - start
        at = np.repeat(start - np.cumsum(n) + n, n) + np.arange(n.sum())
        both = np.bincount(owners[at], minlength=len(sizes))
        near = points[(both >= limit * (sizes + len(held) - both)) & (points != point)]
        a.append(near)
        b.append(np.full(len(near), point))
    return pa.table({"a": np.concatenate(a), "b": np.concatenate(b)})


def _add_links(roots: DataFrame, links: DataFrame) -> DataFrame:
    """The roots after some more links; components are joined as single nodes."""
    for end in ("a", "b"):
        links = links.join(roots.toDF(end, "root"), end, "left").withColumn(end, F.coalesce("root", end)).drop("root")
    links = stored(links.where("a <> b").distinct())
    if links.isEmpty():
        return roots
    joined = stored(connected_components(links)).toDF("old", "new")
    moved = roots.join(joined, F.col("root") == F.col("old"), "left").select("node", F.coalesce("new", "root").alias("root"))
    return stored(moved.unionByName(joined.select(F.col("old").alias("node"), F.col("new").alias("root"))).distinct())


def join_similar(
    documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_percent: int = MIN_SIMILARITY_PERCENT
) -> DataFrame:
    """(id, text_hash, n_shingles, component_id) for every row. ``component_id``
    is the smallest id that links lead to.

    Null texts and texts without words link with nothing and are a component of
    their own. Rows with equal texts link, also where they share an id. A null
    id counts as the smallest only where a component has no other.
    """
    checkpoint_root(documents.sparkSession)
    rows = sketch(documents, id_col, text_col).checkpoint()
    points = _distinct_points(rows)
    roots = link_points(points, lambda wanted: _shingles_of(documents, wanted, id_col, text_col), min_percent)
    smallest = points.join(roots.withColumnRenamed("node", "point"), "point", "left").select(
        "point", "id", F.coalesce("root", "point").alias("root")
    )
    groups = smallest.groupBy("root").agg(F.min("id").alias("component_id"))
    named = smallest.join(groups, "root").select("point", "component_id")
    joined = rows.select("id", "text_hash", "n_shingles", "point").join(named, "point", "left")
    component = F.when(F.col("n_shingles") == 0, F.col("id")).otherwise(F.col("component_id"))
    return joined.select("id", "text_hash", "n_shingles", component.alias("component_id"))


def _distinct_points(rows: DataFrame) -> DataFrame:
    """One row per distinct set, that with the smallest id."""
    firsts = rows.where("n_shingles > 0").groupBy("point").agg(F.min("id").alias("first_id"))
    same = (F.col("point") == F.col("p")) & F.col("id").eqNullSafe(F.col("first_id"))
    return rows.join(firsts.withColumnRenamed("point", "p"), same).dropDuplicates(["point"]).drop("p", "first_id").checkpoint()


def one_of_each_group(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without those that link, over any number of steps, with one
    of a smaller id. Of rows with equal id and text one stays; documents without
    words all stay."""
    joined = join_similar(documents, id_col, text_col).checkpoint()
    stays = joined.where(F.col("id").eqNullSafe(F.col("component_id"))).groupBy("id", "text_hash")
    stays = stays.agg(F.count(F.lit(1)).alias("copies"), F.max("n_shingles").alias("words"))
    stays = bounded_broadcast(stays.select(F.col("id").alias("stay_id"), "text_hash", "copies", "words"), materialize=True)
    text = documents[f"`{text_col}`"]
    kept = documents.select(F.struct(*[documents[f"`{c}`"] for c in documents.columns]).alias("row"), F.xxhash64(text).alias("h"))
    same = (F.col("h") == F.col("text_hash")) & F.col(f"row.`{id_col}`").eqNullSafe(F.col("stay_id"))
    kept = kept.join(stays, same)
    once = kept.where("copies = 1 or words = 0").select("row.*")
    repeated = kept.where("copies > 1 and words > 0").dropDuplicates(["stay_id", "text_hash"]).select("row.*")
    return once.unionByName(repeated)
