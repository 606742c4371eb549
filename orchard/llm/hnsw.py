"""Near-duplicate vectors through navigable small-world graphs, one per shard.

Vectors are dealt to shards by the hash of their id, and each shard gets a
hierarchical graph: every vector is linked to a few near and diverse ones, and
sparser upper layers give the way in. All vectors are then looked up in every
shard: a beam search finds the neighbourhood, and from there the search walks
on through all vectors above the least cosine, so that large groups are not
cut off by the width of the beam. Every link is verified in double precision.

Links join vectors to components, and all links of a vector lie within its own.
They are counted there by comparing each pair once, for both of its ends. Large
components are cut into parts, and each task compares two of them.

Before the full search, vectors that have links are drawn, and their links are
counted by brute force. The beam is doubled until these vectors find enough of
them on average, those with few links as well as those with many. If no beam is
wide enough, every shard is searched exactly.

Vectors link only with those of their own length, so each length has its own
shards; lengths with few vectors are compared pair by pair. Vectors that are
null, zero, or hold null or non-finite components link with nothing, nor do
rows without an id. Rows with one id count as one vector (the smallest).
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orchard.llm.components import connected_components
from orchard.llm.simhash import join_labels

FOUND = "vec_id long, peer long"
WIDTHS = (16, 32, 64, 128, 256, 512, 1024)


@dataclass(frozen=True)
class Probes:
    """Vectors to look up and the links that each has; ``made`` ones are not in the table, so no id is their own."""

    ids: np.ndarray
    vectors: np.ndarray
    made: np.ndarray
    links: np.ndarray

    def pick(self, some: np.ndarray) -> Probes:
        return Probes(self.ids[some], self.vectors[some], self.made[some], self.links[some])


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _rounded_unit(x: np.ndarray, at_once: int = 10_000) -> np.ndarray:
    """Unit vectors in single precision, made a few at a time."""
    out = np.empty(x.shape, np.float32)
    for i in range(0, len(x), at_once):
        out[i : i + at_once] = _unit(x[i : i + at_once].astype(np.float64))
    return out


class Graph:
    """A layered neighbour graph over unit vectors. Many queries take each step of a search together.

    A layer has one row of neighbours for each of its own vectors; ``rows`` tells
    where. Unit vectors are made anew when a graph is loaded, so that only the
    vectors themselves are sent along with it.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, links: int = 12, width: int = 48, at_once: int = 256):
        self.ids, self.raw = ids, vectors
        self.unit = _rounded_unit(vectors)
        rng = np.random.default_rng(len(ids))
        order = rng.permutation(len(ids))
        level = np.minimum((-np.log(1 - rng.random(len(ids))) / np.log(links)).astype(int), 6)
        level[order[0]] = top = int(level.max())
        self.start = order[0]
        members = [level >= layer for layer in range(top + 1)]
        self.rows = [np.cumsum(m, dtype=np.int32) - np.int32(1) for m in members]
        self.layers = [np.full((m.sum(), 2 * links), -1, np.int32) for m in members]
        self.links = links
        done = 1
        while done < len(order):
            new = order[done : done + min(at_once, done)]
            done += len(new)
            near = np.full((len(new), 1), self.start)
            for layer in range(top, -1, -1):
                near, _ = self._beam(self.unit[new], near, layer, width)
                mine = level[new] >= layer
                if mine.any():
                    # Vectors that come in together see each other, too.
                    some = new[mine]
                    self._connect(layer, some, np.concatenate([near[mine], np.tile(some, (len(some), 1))], 1))

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k != "unit"}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state)
        self.unit = _rounded_unit(self.raw)

    def _beam(self, query: np.ndarray, start: np.ndarray, layer: int, width: int, steps: int = 4) -> tuple[np.ndarray, np.ndarray]:
        """The ``width`` nearest vectors found for each query, with their cosines; -1 fills up short rows."""
        graph, place, rows = self.layers[layer], self.rows[layer], np.arange(len(query))[:, None]
        seen = np.zeros((len(query), len(self.ids) + 1), bool)  # the last column stands for -1
        seen[:, -1] = True
        seen[rows, start] = True
        near = np.full((len(query), width), -1)
        near[:, : start.shape[1]] = start[:, :width]
        cosine = np.where(near >= 0, np.einsum("qd,qnd->qn", query, self.unit[near]), -2)
        fresh = near >= 0
        while fresh.any():
            pick = np.argsort(np.where(fresh, -cosine, 3), axis=1)[:, :steps]
            chosen = np.where(fresh[rows, pick], near[rows, pick], -1)
            fresh[rows, pick] = False
            found = np.where(chosen[:, :, None] >= 0, graph[place[chosen]], -1).reshape(len(query), -1)
            found = np.sort(found, axis=1)
            found[:, 1:][found[:, 1:] == found[:, :-1]] = -1
            found[seen[rows, found]] = -1
            seen[rows, found] = True
            more = np.where(found >= 0, np.einsum("qd,qnd->qn", query, self.unit[found]), -2)
            near, cosine = np.concatenate([near, found], 1), np.concatenate([cosine, more], 1)
            fresh = np.concatenate([fresh, found >= 0], 1)
            best = np.argsort(-cosine, axis=1, kind="stable")[:, :width]
            near, cosine, fresh = near[rows, best], cosine[rows, best], fresh[rows, best]
        return near, cosine

    def _diverse(self, node: np.ndarray, options: np.ndarray, limit: int) -> np.ndarray:
        """For each node, options that are nearer to it than to the ones taken before; gaps are filled with the nearest others."""
        rows = np.arange(len(node))[:, None]
        options = np.sort(options, axis=1)
        options[:, 1:][options[:, 1:] == options[:, :-1]] = -1
        options[options == node[:, None]] = -1
        cosine = np.where(options >= 0, np.einsum("qd,qnd->qn", self.unit[node], self.unit[options]), -2)
        best = np.argsort(-cosine, axis=1)[:, : 3 * limit]
        options, cosine = options[rows, best], cosine[rows, best]
        x = self.unit[options]
        between = np.einsum("qnd,qmd->qnm", x, x)
        taken = np.zeros(options.shape, bool)
        for k in range(options.shape[1]):
            covered = (taken & (between[:, k] > cosine[:, k, None])).any(1)
            taken[:, k] = (options[:, k] >= 0) & ~covered & (taken.sum(1) < limit)
        rank = np.argsort(~taken, axis=1, kind="stable")[:, :limit]
        return options[rows, rank]

    def _connect(self, layer: int, new: np.ndarray, options: np.ndarray) -> None:
        graph, place, most = self.layers[layer], self.rows[layer], self.layers[layer].shape[1]
        own = self._diverse(new, options, self.links)
        graph[place[new], : own.shape[1]] = own
        # The way back: each neighbour gets the new nodes among its options, and keeps the best.
        source, target = np.repeat(new, own.shape[1]), own.ravel()
        source, target = source[target >= 0], target[target >= 0]
        order = np.argsort(target, kind="stable")
        source, target = source[order], target[order]
        nodes, at, n = np.unique(target, return_index=True, return_counts=True)
        if len(nodes):
            extra = np.full((len(nodes), n.max()), -1)
            extra[np.repeat(np.arange(len(nodes)), n), np.arange(len(target)) - np.repeat(at, n)] = source
            kept = self._diverse(nodes, np.concatenate([graph[place[nodes]], extra], 1), most)
            graph[place[nodes]] = -1
            graph[place[nodes], : kept.shape[1]] = kept

    def within(self, query: np.ndarray, least: float, width: int | None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """All pairs found of a query and a vector whose cosine is at least ``least``, as positions; without ``width``, all there are."""
        unit, close = _rounded_unit(query), np.float32(least - 1e-5)
        for q, node in [np.nonzero(unit @ self.unit.T >= close)] if width is None else self._walk(unit, close, width):
            right = cosines(query, self.raw, q, node) >= least
            yield q[right], node[right]

    def pairs(self, query: np.ndarray, least: float, width: int | None, at_once: int = 512) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """The pairs of ``within``, for a bounded number of queries at a time."""
        step = max(16, min(at_once, (1 << (25 if width else 22)) // len(self.ids)))
        for i in range(0, len(query), step):
            for q, node in self.within(query[i : i + step], least, width):
                yield q + i, node

    def _walk(self, unit: np.ndarray, close: np.float32, width: int, at_once: int = 50_000) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs above ``close``, from the nearest ones on to their neighbours; ``at_once`` of them are followed together."""
        near = np.full((len(unit), 1), self.start)
        for layer in range(len(self.layers) - 1, 0, -1):
            near, _ = self._beam(unit, near, layer, 4)
            near = near[:, :1]
        near, cosine = self._beam(unit, near, 0, width)
        q, k = np.nonzero(cosine >= close)
        n, links = len(self.ids), self.layers[0]
        # A pair is held as one number: in large groups there are very many.
        found = q * n + near[q, k]
        seen = np.zeros(len(unit) * n, bool)
        seen[found] = True
        while len(found):
            further = []
            for i in range(0, len(found), at_once):
                q, node = np.divmod(found[i : i + at_once].astype(np.int64), n)
                yield q, node
                more = np.where(links[node] >= 0, q[:, None] * n + links[node], -1).ravel()
                more = more[more >= 0]
                more = np.unique(more[~seen[more]])
                seen[more] = True
                for k in range(0, len(more), at_once):
                    some = more[k : k + at_once]
                    q, node = np.divmod(some, n)
                    further.append(some[np.einsum("nd,nd->n", unit[q], self.unit[node]) >= close].astype(np.int32 if len(seen) < 1 << 31 else np.int64))
            found = np.concatenate(further or [found[:0]])


def cosines(a: np.ndarray, b: np.ndarray, i: np.ndarray, j: np.ndarray, at_once: int = 50_000) -> np.ndarray:
    """Cosines of ``a[i]`` and ``b[j]`` in double precision, to which only the vectors named are turned."""
    used = np.zeros(len(b), bool)
    used[j] = True
    a, b, j = _unit(a.astype(np.float64)), _unit(b[used].astype(np.float64)), (np.cumsum(used) - 1)[j]
    return np.concatenate([np.einsum("nd,nd->n", a[i[k : k + at_once]], b[j[k : k + at_once]]) for k in range(0, len(i), at_once)] or [np.zeros(0)])


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks()
    return np.asarray(column.flatten(), np.float32).reshape(len(column), -1)


def _search(least: float, width: int | None):
    """For a cogroup of queries and one shard's graph: one link per vector that joins all linked ones."""

    def run(queries: pa.Table, index: pa.Table) -> pa.Table:
        if not len(queries) or not len(index):
            return pa.table({"vec_id": pa.array([], pa.int64()), "peer": pa.array([], pa.int64())})
        graph: Graph = pickle.loads(index.column("graph")[0].as_buffer())
        ids, vectors = np.asarray(queries.column("vec_id")), _matrix(queries.column("embedding"))
        everyone, places = np.unique(np.concatenate([ids, graph.ids]), return_inverse=True)
        own, theirs = places[: len(ids)], places[len(ids) :]
        label = np.arange(len(everyone))
        for q, node in graph.pairs(vectors, least, width):
            join_labels(label, own[q], theirs[node])
        some = np.flatnonzero(label != np.arange(len(label)))
        return pa.table({"vec_id": everyone[some], "peer": everyone[label[some]]})

    return run


def _build(group: pa.Table) -> pa.Table:
    group = group.sort_by("vec_id")
    graph = Graph(np.asarray(group.column("vec_id")), _matrix(group.column("embedding")))
    return pa.table({"shard": pa.array([group.column("shard")[0].as_py()], pa.int32()), "graph": pa.array([pickle.dumps(graph)], pa.binary())})


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id, embedding`` (floats) of the vectors that can link, one row per id."""
    x = F.col("embedding").cast("array<float>")
    fine = F.forall(x, lambda v: v.isNotNull() & (F.abs(v) < float("inf"))) & F.exists(x, lambda v: v != 0)
    rows = vectors.where(F.col("vec_id").isNotNull() & fine).select(F.col("vec_id").cast("long").alias("vec_id"), x.alias("embedding"))
    return rows.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def _compare(least: float, at_once: int = 512):
    """Links as ``_search`` returns them, for all pairs of a small group."""

    def run(group: pa.Table) -> pa.Table:
        ids, unit = np.asarray(group.column("vec_id")), _unit(_matrix(group.column("embedding")).astype(np.float64))
        order = np.argsort(ids)
        ids, unit = ids[order], unit[order]
        label = np.arange(len(ids))
        for i in range(0, len(ids), at_once):
            q, node = np.nonzero(linked(unit[i : i + at_once], unit[i:], least))
            join_labels(label, q + i, node + i)
        some = np.flatnonzero(label != np.arange(len(ids)))
        return pa.table({"vec_id": ids[some], "peer": ids[label[some]]})

    return run


def linked(a: np.ndarray, b: np.ndarray, least: float) -> np.ndarray:
    """Which unit vectors of ``a`` and ``b`` link. Pairs at the very limit are summed as :func:`cosines` does, so that all agree."""
    cosine = a @ b.T
    yes = cosine >= least
    i, j = np.nonzero(np.abs(cosine - least) < 1e-12)
    yes[i, j] = np.einsum("nd,nd->n", a[i], b[j]) >= least
    return yes


def _count(least: float, at_once: int = 64):
    """Links per vector of a group, for each component in it: within its part, or between its two parts if ``apart``."""

    def run(group: pa.Table) -> pa.Table:
        component, part = (np.asarray(group.column(c)) for c in ("component", "part"))
        order = np.lexsort((part, component))
        ids, component, part = np.asarray(group.column("vec_id"))[order], component[order], part[order]
        unit, apart = _unit(_matrix(group.column("embedding"))[order].astype(np.float64)), np.asarray(group.column("apart"))[order]
        n = np.zeros(len(ids), np.int64)
        starts = np.flatnonzero(np.append(True, component[1:] != component[:-1]))
        for start, end in zip(starts, np.append(starts[1:], len(ids))):
            middle = start + np.searchsorted(part[start:end], part[end - 1]) if apart[start] else end
            for i in range(start, middle, at_once):
                stop = min(i + at_once, middle)
                other = middle if apart[start] else i
                yes = linked(unit[i:stop], unit[other:end], least)
                if not apart[start]:
                    yes &= np.arange(other, end) > np.arange(i, stop)[:, None]
                n[i:stop] += yes.sum(1)
                n[other:end] += yes.sum(0)
        return pa.table({"vec_id": ids, "n": n})

    return run


def component_links(rows: DataFrame, groups: DataFrame, least: float, block_rows: int) -> DataFrame:
    """``vec_id, n_links`` of all vectors in ``groups`` (``vec_id, component``), exactly."""
    sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    total = groups.count()
    parts = F.ceil(F.col("size") / block_rows).cast("int")
    members = rows.join(groups.join(sizes, "component"), "vec_id").withColumn("parts", parts)
    members = members.withColumn("part", F.pmod(F.xxhash64("vec_id", F.lit(3)), F.col("parts")).cast("int"))
    # Each part meets every other one and itself. Small components of one length share tasks.
    members = members.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    shared = F.pmod(F.xxhash64("component"), F.lit(max(1, -(-total // block_rows))))
    home = F.struct(F.size("embedding").alias("length"), (F.col("parts") > 1).alias("large"), F.when(F.col("parts") > 1, F.col("component")).otherwise(shared).alias("id"))
    members = members.select("vec_id", "embedding", "component", "part", (F.col("part") != F.col("other")).alias("apart"), home.alias("home"), F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"))
    counts = members.groupBy("home", "low", "high").applyInArrow(_count(least), "vec_id long, n long")
    return counts.groupBy("vec_id").agg(F.sum("n").alias("n_links"))


def near_duplicates(
    vectors: DataFrame, least: float = 0.9, least_recall: float = 0.98, shard_rows: int = 100_000, block_rows: int = 16_000, audit_rows: int = 400, few_rows: int = 2_000
) -> DataFrame:
    """``vec_id, n_links, component_id`` per row of ``vectors``."""
    rows = usable(vectors).checkpoint()
    length = F.size("embedding")
    totals = [(r["n"], r["count"]) for r in rows.groupBy(length.alias("n")).count().orderBy(F.desc("count"), "n").collect()] or [(0, 0)]
    # The most common length always has graphs.
    large = [totals[0], *(x for x in totals[1:] if x[1] > few_rows)]
    found = [_links(rows.where(length == n), total, least, least_recall, shard_rows, block_rows, audit_rows) for n, total in large]
    if len(large) < len(totals):
        found.append(rows.where(~length.isin([n for n, _ in large])).groupBy(length).applyInArrow(_compare(least), FOUND).checkpoint())
    links = reduce(DataFrame.union, found)
    groups = connected_components(links.select(F.col("vec_id").alias("a"), F.col("peer").alias("b"))).withColumnRenamed("node", "vec_id")
    counts = component_links(rows, groups, least, block_rows)
    ids = vectors.select(F.col("vec_id").cast("long").alias("vec_id"))
    return ids.join(counts, "vec_id", "left").join(groups, "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component", "vec_id").alias("component_id")
    )


def _links(rows: DataFrame, total: int, least: float, least_recall: float, shard_rows: int, block_rows: int, audit_rows: int) -> DataFrame:
    """Links among vectors of one length, from graphs."""
    shards = max(8, -(-total // shard_rows))
    # Each block gets a copy of every graph, so large tables have larger blocks.
    blocks = max(1, min(-(-total // block_rows), max(8, -(-total // (4 * block_rows)))))
    shard = F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int")
    graphs = rows.withColumn("shard", shard).groupBy("shard").applyInArrow(_build, "shard int, graph binary").checkpoint()
    probes = draw_probes(rows, total, least, audit_rows)
    width = next((w for w in WIDTHS if recall(graphs, probes, least, w) >= least_recall), None)
    block = F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(blocks)).cast("int")
    asked = rows.select("vec_id", "embedding", block.alias("block"), F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"))
    index = graphs.select("shard", "graph", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    return asked.groupBy("shard", "block").cogroup(index.groupBy("shard", "block")).applyInArrow(_search(least, width), FOUND).checkpoint()


def draw_probes(rows: DataFrame, total: int, least: float, enough: int, at_once: int = 4_000, most: int = 64_000) -> Probes | None:
    """About ``enough`` vectors that have links, or all there are.

    If links are so rare that ``most`` vectors hold too few, vectors turned
    away from known ones by up to the least cosine make up the number.
    """
    parts = max(1, -(-total // at_once))
    part = F.pmod(F.xxhash64("vec_id", F.lit(2)), F.lit(parts))
    found: list[Probes] = []
    missing = enough
    for k in range(min(parts, max(1, most // at_once))):
        drawn = rows.where(part == k).toArrow()
        if len(drawn):
            ids, vectors = np.asarray(drawn.column("vec_id")), _matrix(drawn.column("embedding"))
            some = count_links(rows, ids, vectors, np.zeros(len(ids), bool), least)
            found.append(some.pick(np.flatnonzero(some.links)[:missing]))
            missing -= len(found[-1].ids)
        if not missing:
            break
    else:
        if k + 1 < parts:
            ids, vectors = ids[:missing], turned(vectors[:missing], least)
            found.append(count_links(rows, ids, vectors, np.ones(len(ids), bool), least))
    return Probes(*(np.concatenate([getattr(p, f) for p in found]) for f in ("ids", "vectors", "made", "links"))) if found else None


def turned(vectors: np.ndarray, least: float) -> np.ndarray:
    """Each vector turned in a random direction, to a cosine between ``least`` and 1."""
    rng = np.random.default_rng(len(vectors))
    unit, aside = _unit(vectors.astype(np.float64)), rng.normal(size=vectors.shape)
    aside = _unit(aside - np.einsum("nd,nd->n", aside, unit)[:, None] * unit)
    cosine = rng.uniform(least, 1, (len(vectors), 1))
    return (cosine * unit + np.sqrt(1 - cosine**2) * aside).astype(np.float32)


def count_links(rows: DataFrame, ids: np.ndarray, vectors: np.ndarray, made: np.ndarray, least: float, at_once: int = 512) -> Probes:
    """Links of a few vectors with all of ``rows``, by brute force in blocks."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        few, n = _unit(vectors.astype(np.float64)), np.zeros(len(ids), np.int64)
        for batch in batches:
            if len(batch):
                x, own = _unit(_matrix(pa.chunked_array([batch.column("embedding")])).astype(np.float64)), np.asarray(batch.column("vec_id"))
                for i in range(0, len(ids), at_once):
                    k = slice(i, i + at_once)
                    n[k] += ((x @ few[k].T >= least) & ((own[:, None] != ids[k]) | made[k])).sum(0)
        some = np.flatnonzero(n)
        yield pa.RecordBatch.from_pydict({"probe": some, "n": n[some]})

    return Probes(ids, vectors, made, _per_probe(rows.mapInArrow(run, "probe long, n long"), len(ids)))


def recall(graphs: DataFrame, probes: Probes | None, least: float, width: int | None) -> float:
    """Share of its links that a probe finds on average, in the worst quarter of the probes by number of links.

    Links are not summed over probes, as one large group would outweigh all others.
    """
    if probes is None or not len(probes.ids):
        return 1.0

    def run(index: pa.Table) -> pa.Table:
        graph: Graph = pickle.loads(index.column("graph")[0].as_buffer())
        n = np.zeros(len(probes.ids), np.int64)
        for q, node in graph.pairs(probes.vectors, least, width):
            n += np.bincount(q[(graph.ids[node] != probes.ids[q]) | probes.made[q]], minlength=len(n))
        some = np.flatnonzero(n)
        return pa.table({"probe": some, "n": n[some]})

    found = _per_probe(graphs.groupBy("shard").applyInArrow(run, "probe long, n long"), len(probes.ids))
    share = (found / np.maximum(probes.links, 1))[np.argsort(probes.links, kind="stable")]
    return min(part.mean() for part in np.array_split(share, 4) if len(part))


def _per_probe(counts: DataFrame, n: int) -> np.ndarray:
    out = np.zeros(n, np.int64)
    for r in counts.groupBy("probe").agg(F.sum("n").alias("n")).collect():
        out[r["probe"]] = r["n"]
    return out
