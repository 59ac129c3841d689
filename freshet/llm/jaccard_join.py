"""Near-duplicate documents by an exact metric-space join on word shingles.

Two documents link when the Jaccard similarity of their sets of five-word shingles is at
least 0.8, that is, when their Jaccard distance is at most ``RADIUS``. The join finds
every link between different sets that can join two groups, and returns the groups.

1. Documents with equal sets are one *node*. Exact copies cost nothing from here on.
2. Between unrelated documents every distance is 1, so pivots drawn from the corpus would
   send each document to every region. Regions are therefore opened by shared content:
   a set is dealt into classes by hash, more classes than linked sets can differ in
   shingles. So two linked sets agree entirely on some non-empty class, and nodes that
   agree on a class form a region. Sets with too few filled classes for this argument also
   meet by single shingles (a prefix of each set).
3. Inside a region, nodes are compared by small count vectors of their shingles. The
   multiset Jaccard distance of two vectors is a metric and never exceeds the distance of
   the sets. Pivots split the region into Voronoi cells; nodes within twice the radius of
   a border are copied to the neighbouring cell; large cells are split again.
4. Pairs that are still close have their whole sets compared. The first round compares
   each node with one pivot of its region only, which merges large groups of near copies.
   The second compares all close nodes of a region that are in different groups.

A region can hold any share of the documents, so no task loads a whole one. Pivots are
joined to the members as rows, and what is left to compare is dealt to bounded blocks,
of which every two nodes in different groups share one.

Null and empty texts have no shingles and link with nothing. Rows that share an id count
as one document. Rows without an id keep a null ``component_id``.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freshet.llm.common import BROADCAST_ROWS, join_frequent, map_arrow, share_package, small_side
from freshet.llm.components import connected_components
from freshet.llm.words import mix, word_hashes
from freshet.session import stage
from freshet.sources.tables import read_table

U = np.uint64
SHINGLE = 5
#: Linked sets have 100 * intersection >= 80 * union.
RADIUS = 0.2
#: Length of the count vectors, and of the shorter ones that rule most pairs out first.
DIMENSIONS, FOLDED = 512, 128
#: Documents per signature part, on average. Bounds a task's work, not the data.
PART_DOCS = 4_000
#: Pairs of sets that one part compares, on average.
PART_PAIRS = 500
#: Parts that one row sends a node's set to, on average at most.
SENT = 64
#: Cells up to this size are compared directly; larger ones are split around this many pivots.
CELL, PIVOTS = 256, 8
#: Nodes of a region that one block of a comparison holds, on average.
BLOCK = 4_096


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted hashes of the distinct five-word shingles; a shorter text is one shingle."""
    words = word_hashes(text)
    width, count = min(SHINGLE, len(words)), max(0, len(words) - SHINGLE + 1) or min(1, len(words))
    hashes = np.full(count, width, U)
    for i in range(width):
        hashes = mix(hashes * U(3) + words[i:i + count])
    return np.unique(hashes)


def node_of(shingles: np.ndarray) -> int:
    """One signed 64-bit number for a whole set."""
    total = np.array([shingles.sum(dtype=U) + U(len(shingles)), mix(shingles).sum(dtype=U)])
    return int(mix(total[:1] + mix(total[1:])).view(np.int64)[0])


def linked(a: np.ndarray, b: np.ndarray) -> bool:
    common = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * common >= 80 * (len(a) + len(b) - common)


@lru_cache(maxsize=1)
def _size_limits() -> list[int]:
    """Largest set size of each size band; neighbouring limits differ by a quarter at most."""
    limits = [4]
    while limits[-1] < 1 << 40:
        limits.append(max(limits[-1] + 1, limits[-1] * 5 // 4))
    return limits


def signatures(shingles: np.ndarray) -> np.ndarray:
    """Hashes of which any two linked sets share at least one.

    Linked sets of sizes a and b differ in at most (a + b) / 9 shingles. Both emit for the
    band of the larger one, which has more classes than that.
    """
    size, limits, found = len(shingles), _size_limits(), []
    largest = size * 5 // 4  # of a linked set
    band = bisect_left(limits, size)
    while band == bisect_left(limits, size) or limits[band - 1] < largest:
        classes = max(limits[band] // 4, 2 * limits[band] // 9 + 1)
        number = ((shingles >> U(32)) * U(classes) >> U(32)).astype(np.int64)
        content = np.zeros(classes, U)
        np.add.at(content, number, mix(shingles))
        filled = np.flatnonzero(np.bincount(number, minlength=classes))
        salt = mix(filled.astype(U) + U(classes << 32))
        found.append(mix(content[filled] + salt))
        if len(filled) <= (size + min(largest, limits[band])) // 9:
            found.append(mix(shingles[:size - math.ceil(0.8 * size) + 1] + U(classes)))
        band += 1
    return np.concatenate(found)


def count_vector(shingles: np.ndarray) -> bytes:
    """Shingles counted in DIMENSIONS cells of one byte, then whatever exceeds 255 in all of them.

    The total stays the set's size, and vectors are never further apart than full counts.
    """
    counts = np.bincount((shingles % U(DIMENSIONS)).astype(np.int64), minlength=DIMENSIONS)
    cells = np.minimum(counts, 255).astype(np.uint8)
    return cells.tobytes() + np.uint32(len(shingles) - cells.sum(dtype=np.int64)).tobytes()


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Node, set size and count vector of every document."""
    for batch in batches:
        rows = []
        for text in batch.column(1):
            shingles = shingle_set(text.as_py())
            rows.append((node_of(shingles), len(shingles), count_vector(shingles)))
        if rows:
            nodes, sizes, counts = zip(*rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(nodes, pa.int64()), pa.array(sizes, pa.int64()),
                                              pa.array(counts, pa.binary())], ["doc_id", "node", "size", "counts"])


def _signature_blocks(parts: int):
    """Signatures of every set, packed by part: 32 bits each beside the set's node.

    Two unequal signatures rarely agree in part and low bits. Such a pair only costs a
    comparison.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            found, nodes = [], []
            for text in batch.column(0):
                shingles = shingle_set(text.as_py())
                node = node_of(shingles)
                if len(shingles) and node not in seen:
                    if len(seen) > 1 << 20:
                        seen.clear()
                    seen.add(node)
                    found.append(signatures(shingles))
                    nodes.append(np.full(len(found[-1]), node, np.int64))
            if found:
                signature, node = np.concatenate(found), np.concatenate(nodes)
                part = ((signature >> U(32)) * U(parts) >> U(32)).astype(np.int64)
                order = np.argsort(part.astype(np.int32), kind="stable")
                numbers, starts = np.unique(part[order], return_index=True)
                slices = [order[a:b] for a, b in zip(starts, [*starts[1:], len(order)])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(numbers), pa.array([signature[s].astype(np.uint32).tobytes() for s in slices], pa.binary()),
                     pa.array([node[s].tobytes() for s in slices], pa.binary())], ["part", "signatures", "nodes"])
    return run


def _regions(blocks: pa.Table) -> pa.Table:
    """Nodes that share a signature. Regions with the same nodes are reported once."""
    signature = np.concatenate([np.frombuffer(s.as_py(), np.uint32) for s in blocks["signatures"]])
    node = np.concatenate([np.frombuffer(n.as_py(), np.int64) for n in blocks["nodes"]])
    order = np.lexsort((node, signature))
    signature, node = signature[order], node[order]
    new = np.concatenate([[True], (signature[1:] != signature[:-1]) | (node[1:] != node[:-1])])
    signature, node = signature[new], node[new]
    starts = np.flatnonzero(np.concatenate([[True], signature[1:] != signature[:-1]]))
    sizes = np.diff(np.append(starts, len(node)))
    region = np.add.reduceat(mix(node.view(U)), starts).view(np.int64)
    keep = np.zeros(len(starts), bool)
    keep[np.unique(region, return_index=True)[1]] = True
    rows = np.repeat(keep & (sizes > 1), sizes)
    return pa.table({"region": np.repeat(region, sizes)[rows], "node": node[rows]})


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Multiset Jaccard distances between rows of ``a`` and ``b``."""
    apart, step = np.zeros((2, len(a), len(b)), np.int32)
    for x, y in zip(np.ascontiguousarray(a.T), np.ascontiguousarray(b.T)):  # small arrays stay in cache
        np.abs(np.subtract(x[:, None], y, out=step, casting="unsafe"), out=step)
        apart += step
    together = a.sum(axis=1)[:, None] + b.sum(axis=1)[None, :]
    return 2 * apart / np.maximum(together + apart, 1)


def _near(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether each row of ``a`` and the same row of ``b`` are within the radius."""
    near = np.empty(len(a), bool)
    for part in (slice(i, i + BLOCK) for i in range(0, len(a), BLOCK)):
        apart = np.abs(a[part] - b[part]).sum(axis=1)
        near[part] = 2 * apart / np.maximum(a[part].sum(axis=1) + b[part].sum(axis=1) + apart, 1) <= RADIUS + 1e-9
    return near


def fold(counts: np.ndarray) -> np.ndarray:
    """Shorter count vectors: several cells added up. Distances can only shrink."""
    cells = counts[:, :DIMENSIONS].reshape(len(counts), -1, FOLDED).sum(axis=1, dtype=np.int32)
    return np.hstack([cells, counts[:, DIMENSIONS:]])


def close_pairs(vectors: np.ndarray, group: np.ndarray, rows: np.ndarray | None = None,
                counts: np.ndarray | None = None) -> set[tuple[int, int]]:
    """Pairs of rows within the radius that are in different groups.

    The folded ``counts`` are compared first, the whole vectors only where these are close.
    """
    counts = fold(vectors) if counts is None else counts
    rows = np.arange(len(counts)) if rows is None else rows
    reach = RADIUS + 1e-9
    if len(rows) > CELL:
        pivots = counts[rows[np.linspace(0, len(rows) - 1, PIVOTS).astype(int)]]
        away = np.concatenate([_distances(counts[rows[i:i + CELL]], pivots) for i in range(0, len(rows), CELL)])
        nearest = away.min(axis=1)
        cells = [np.flatnonzero(away[:, k] <= nearest + 2 * reach) for k in range(PIVOTS) if (away.argmin(axis=1) == k).any()]
        if sum(len(c) ** 2 for c in cells) < len(rows) ** 2 / 2:
            return set().union(*(close_pairs(vectors, group, rows[c], counts) for c in cells))
    found = set()
    for i in range(0, len(rows), CELL):
        for j in range(i, len(rows), CELL):
            a, b = rows[i:i + CELL], rows[j:j + CELL]
            near = (group[a][:, None] != group[b][None, :])
            if near.any():
                near &= _distances(counts[a], counts[b]) <= reach
                x, y = a[np.nonzero(near)[0]], b[np.nonzero(near)[1]]
                pairs = np.sort(np.column_stack([x, y])[_near(vectors[x], vectors[y])], axis=1)
                found.update(map(tuple, pairs.tolist()))
    return found


def _vectors(column: pa.Array) -> np.ndarray:
    stored = np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, DIMENSIONS + 4)
    beyond = np.ascontiguousarray(stored[:, DIMENSIONS:]).view(np.uint32)
    return np.hstack([stored[:, :DIMENSIONS].astype(np.int32), beyond.astype(np.int32)])


def _near_pivot(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pairs whose count vectors are within the radius."""
    for batch in batches:
        a, b = _vectors(batch.column("a_counts")), _vectors(batch.column("b_counts"))
        yield batch.select(["a", "b"]).filter(pa.array(_near(a, b)))


def _pivot_pairs(nodes: DataFrame, regions: DataFrame) -> DataFrame:
    """Close pairs of a region's smallest node and another member."""
    pivots = stage(regions.groupBy("region").agg(F.min("node").alias("a"), F.count(F.lit(1)).alias("members")), "pivots")
    pairs = stage(join_frequent(regions, pivots, "region", "members").filter("node <> a")
                  .select("a", F.col("node").alias("b")).distinct(), "pivot-pairs")
    counts = nodes.select("node", "counts")
    used = stage(pairs.groupBy("a").agg(F.count(F.lit(1)).alias("members"))
                 .join(counts.toDF("a", "a_counts"), "a"), "pivot-counts")
    both = join_frequent(pairs.join(counts.toDF("b", "b_counts"), "b"), used, "a", "members")
    return map_arrow(both.select("a", "b", "a_counts", "b_counts"), _near_pivot, "a long, b long")


def _cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Members of large regions by Voronoi cell, also by those with a border in reach."""
    for batch in batches:
        region, counts = batch.column("region").to_numpy(), _vectors(batch.column("counts"))
        for number in np.unique(region):
            rows = np.flatnonzero(region == number)
            pivots = _vectors(batch.column("pivots")[int(rows[0])].values)
            for part in (rows[i:i + CELL] for i in range(0, len(rows), CELL)):
                away = _distances(counts[part], pivots)
                row, cell = np.nonzero(away <= away.min(axis=1)[:, None] + 2 * (RADIUS + 1e-9))
                name = mix(np.full(len(cell), number).view(U) + mix(cell.astype(U) + U(1))).view(np.int64)
                chosen = batch.select(["node", "component"]).take(pa.array(part[row]))
                yield pa.RecordBatch.from_arrays([pa.array(region[part[row]]), pa.array(name), *chosen.columns],
                                                 ["parent", "region", "node", "component"])


def _split(nodes: DataFrame, large: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Voronoi cells of ``large`` regions, and the regions for which cells save no work."""
    slices = large.groupBy("region", F.pmod(F.xxhash64("node", "region"), F.lit(PIVOTS))).agg(
        F.min("node").alias("node"), F.count(F.lit(1)).alias("members"))
    pivots = stage(slices.join(nodes.select("node", "counts"), "node").groupBy("region").agg(
        F.collect_list("counts").alias("pivots"), F.sum("members").alias("members")), "pivots")
    rows = join_frequent(large.select("region", "node", "component").join(nodes.select("node", "counts"), "node"),
                         pivots, "region", "members").drop("members")
    cells = stage(map_arrow(rows, _cells, "parent long, region long, node long, component long"), "cells")
    size = F.col("count").cast("double")
    work = cells.groupBy("parent", "region").count().groupBy("parent").agg(F.sum(size * size).alias("work"))
    whole = stage(work.join(pivots.select(F.col("region").alias("parent"), "members"), "parent")
                  .filter(F.col("work") >= F.col("members").cast("double") * F.col("members") / 2)
                  .select(F.col("parent").alias("region")), "whole-regions")
    # Each of these regions has more than BLOCK members, so they are few.
    kept = cells.join(F.broadcast(whole.select(F.col("region").alias("parent"))), "parent", "left_anti")
    return kept.select("region", "node", "component"), whole


def _blocks_to_compare(nodes: DataFrame, regions: DataFrame, block: int = BLOCK) -> DataFrame:
    """``region``, ``left``, ``right``, ``node``, ``component``: groups of about two blocks at most.

    Any two close nodes of a region that are in different components share a group. The
    largest component of a region is never compared with itself, so it is copied only as
    often as the other members fill blocks.
    """
    members, ready = regions.join(nodes.select("node", "component"), "node"), []
    while True:
        sizes = stage(members.groupBy("region", "component").count().groupBy("region").agg(
            F.sum("count").alias("members"), F.max("count").alias("most"),
            F.max_by("component", F.struct("count", "component")).alias("main")), "region-sizes")
        mixed = stage(join_frequent(members.select("region", "node", "component"), sizes, "region", "members")
                      .filter("members > most"), "mixed-regions")
        large = mixed.filter(F.col("members") - F.col("most") > block)
        if large.isEmpty():
            ready.append(mixed)
            break
        members, whole = _split(nodes, large)
        ready += [mixed.filter(F.col("members") - F.col("most") <= block), large.join(F.broadcast(whole), "region", "left_semi")]

    rows = ready[0]
    for more in ready[1:]:
        rows = rows.unionByName(more)
    blocks = lambda count: F.ceil(count / F.lit(block)).cast("int")
    mains, others = blocks(F.col("most")), blocks(F.col("members") - F.col("most"))
    own = F.pmod(F.xxhash64("node"), F.when(F.col("component") == F.col("main"), mains).otherwise(others)).cast("int")
    pair = lambda left, right: F.struct(left.cast("int").alias("left"), right.cast("int").alias("right"))
    # Blocks of the largest component are numbered -1, -2, ...; those of the others 0, 1, ...
    groups = (F.when(F.col("members") <= block, F.array(pair(F.lit(0), F.lit(0))))
              .when(F.col("component") == F.col("main"),
                    F.transform(F.sequence(F.lit(0), others - 1), lambda i: pair(-1 - F.col("own"), i)))
              .otherwise(F.concat(
                  F.transform(F.sequence(F.lit(1), mains), lambda i: pair(-i, F.col("own"))),
                  F.transform(F.sequence(F.lit(0), others - 1),
                              lambda i: pair(F.least(i, F.col("own")), F.greatest(i, F.col("own")))))))
    return (rows.withColumn("own", own).withColumn("group", F.explode(groups))
            .select("region", "group.left", "group.right", "node", "component"))


def _candidates(group: pa.Table) -> pa.Table:
    """Close pairs of a group that are in different components."""
    node, component = group["node"].to_numpy(), group["component"].to_numpy()
    order = np.lexsort((node, component))
    pairs = np.array(sorted(close_pairs(_vectors(group["counts"])[order], component[order])), np.int64).reshape(-1, 2)
    pairs = np.sort(node[order][pairs], axis=1)
    return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})


def _pairs_across(nodes: DataFrame, regions: DataFrame) -> DataFrame:
    """Close pairs of nodes that share a region and are in different components."""
    groups = _blocks_to_compare(nodes, regions).join(nodes.select("node", "counts"), "node")
    return groups.groupBy("region", "left", "right").applyInArrow(_candidates, "a long, b long").distinct()


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The set of every wanted node, once for each part that compares it."""
    for batch in batches:
        for text, doc_id, node, parts in zip(*(batch.column(c) for c in ("text", "id", "node", "parts"))):
            shingles = shingle_set(text.as_py())
            if node_of(shingles) == node.as_py():  # else another row with the same id
                copies = len(parts.values)
                yield pa.RecordBatch.from_arrays(
                    [parts.values, pa.array([node.as_py()] * copies, pa.int64()),
                     pa.array([doc_id.as_py()] * copies, pa.int64()), pa.array([shingles.tobytes()] * copies, pa.binary())],
                    ["part", "node", "id", "set"])


def _compare(pairs: pa.Table, sets: pa.Table) -> pa.Table:
    """Ids of the pairs whose whole sets link."""
    known = {n: (i, np.frombuffer(s.as_py(), U))
             for n, i, s in zip(sets["node"].to_pylist(), sets["id"].to_pylist(), sets["set"])}
    sides = [(known[a], known[b]) for a, b in zip(pairs["a"].to_pylist(), pairs["b"].to_pylist())]
    links = [(a[0], b[0]) for a, b in sides if linked(a[1], b[1])]
    return pa.table({"a": pa.array([x for x, _ in links], pa.int64()), "b": pa.array([y for _, y in links], pa.int64())})


def _dealt(pairs: DataFrame, size: int = PART_PAIRS) -> DataFrame:
    """``pairs`` with the ``part`` that compares them, about ``size`` pairs each.

    Pairs go by their second node, so its set is sent once. A node with more pairs than a
    part should hold is spread over several, by its partners.
    """
    parts = max(1, -(-pairs.count() // size))
    busy = stage(pairs.groupBy("b").count().filter(F.col("count") > size)
                 .select("b", F.ceil(F.col("count") / size).alias("shares")), "busy-nodes")
    # At most one node in ``size`` pairs is busy.
    salt = F.pmod(F.xxhash64("a"), F.coalesce("shares", F.lit(1)))
    return (pairs.join(small_side(busy), "b", "left")
            .select("a", "b", F.pmod(F.xxhash64("b", salt), F.lit(parts)).alias("part")))


def _wanted_sets(needed: DataFrame) -> DataFrame:
    """``node``, ``share``, ``shares`` and ``parts``: lists of about SENT parts at most that need a node's set."""
    busy = stage(needed.groupBy("node").count().filter(F.col("count") > SENT)
                 .select("node", F.ceil(F.col("count") / SENT).alias("shares")), "busy-nodes")
    shares = F.coalesce("shares", F.lit(1))
    return (needed.join(small_side(busy), "node", "left")
            .select("node", "part", shares.alias("shares"), F.pmod(F.xxhash64("part"), shares).alias("share"))
            .groupBy("node", "share", "shares").agg(F.collect_list("part").alias("parts")))


def _links(docs: DataFrame, nodes: DataFrame, pairs: DataFrame) -> DataFrame:
    """Linked pairs of document ids (``a``, ``b``) among ``pairs`` of nodes.

    Each set is read from its document and sent once to every part that needs it, so a
    pivot's set is not repeated for each pair.
    """
    pairs = stage(_dealt(stage(pairs, "pairs")), "dealt-pairs")
    needed = stage(pairs.select("part", F.col("a").alias("node")).unionByName(pairs.select("part", F.col("b").alias("node")))
                   .distinct(), "needed-sets")
    wanted = stage(_wanted_sets(needed).join(nodes.select("node", "id"), "node"), "wanted-sets")
    # The lists hold one number per row of ``needed``, so that count bounds a broadcast.
    small = needed.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS

    def texts(wanted: DataFrame) -> DataFrame:
        return (docs.join(F.broadcast(wanted) if small else wanted, docs["doc_id"] == wanted["id"])
                .select("text", "id", "node", "share", "parts"))

    chosen, busy = texts(wanted.filter("shares = 1")), wanted.filter("shares > 1")
    if not busy.isEmpty():  # its many copies are made by several tasks
        chosen = chosen.unionByName(texts(busy).repartition("node", "share"))
    sets = map_arrow(chosen, _sets, "part long, node long, id long, set binary")
    return stage(pairs.groupBy("part").cogroup(sets.groupBy("part")).applyInArrow(_compare, "a long, b long"), "links")


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` (smallest id reachable by links) per row of ``docs``."""
    share_package(docs.sparkSession)
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    described = stage(map_arrow(docs, _describe, "doc_id long, node long, size long, counts binary"), "shingle-counts")
    named = described.filter("size > 0 and doc_id is not null")
    nodes = stage(named.groupBy("node").agg(F.min("doc_id").alias("id"), F.first("counts").alias("counts"),
                                            F.count(F.lit(1)).alias("copies")), "nodes")
    parts = max(1, -(-described.count() // PART_DOCS))
    blocks = map_arrow(docs.filter("doc_id is not null").select("text"), _signature_blocks(parts),
                       "part long, signatures binary, nodes binary")
    regions = stage(blocks.groupBy("part").applyInArrow(_regions, "region long, node long").distinct(), "regions")

    links = _links(docs, nodes, _pivot_pairs(nodes, regions))
    grouped = _with_components(nodes, links)
    more = _links(docs, grouped, _pairs_across(grouped, regions))
    grouped = _with_components(nodes, links.unionByName(more)).select("node", "component", "copies")

    found = join_frequent(named.select("doc_id", "node", "size"), grouped, "node", "copies")
    alone = described.filter("size = 0 or doc_id is null").withColumn(
        "component", F.when(F.col("size") == 0, F.col("doc_id")))
    return (found.select("doc_id", "size", "component").unionByName(alone.select("doc_id", "size", "component"))
            .select("doc_id", F.col("size").alias("n_shingles"), F.col("component").alias("component_id")))


def _with_components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """``nodes`` with the ``component`` that ``links`` put them in."""
    return stage(nodes.join(connected_components(links), "id", "left")
                 .withColumn("component", F.coalesce("component", "id")), "grouped-nodes")


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` with the smallest id of their group, with all their columns."""
    groups = stage(near_duplicate_groups(docs, id_col, text_col), "near-copies")
    dropped = groups.filter("component_id <> doc_id").select(F.col("doc_id").alias("__dropped"))
    return docs.join(small_side(dropped), docs[id_col].cast("long") == F.col("__dropped"), "left_anti")


def near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group all documents whose five-word shingles are at least 80 percent the same."""
    return near_duplicate_groups(read_table(spark, source_dir, "documents"))
