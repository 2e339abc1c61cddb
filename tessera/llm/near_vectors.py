"""Near-duplicate embeddings through navigable small-world graphs, one per shard.

Vectors are compared only with those of the same label and length.  Each such
group is dealt into shards of bounded size, and every shard gets a
hierarchical graph: each layer holds a sixteenth of the one below, and links
every vector to near ones in different directions.  Searches walk a beam of
the best vectors found so far.  A shard doubles the beam until test queries
find all that a full comparison finds.  If the widest beam still misses some,
which happens where groups of copies link only to each other, the shard is
compared in full, in blocks.  If a beam ends up full of links, the vector may
have more, and is compared with the whole shard as well.

Every vector searches its own shard, and of two shards of a group one searches
the other.  Each graph is built once and sent once.  What leaves a task is the number of links per vector and one edge per linked cluster, never
the pairs within a group of copies.  The edges are joined to components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.vectors import matrix, search_shards, usable_vectors
from tessera.operators.components import components_of_edges
from tessera.session import cut_lineage

SHARD_ROWS = 8_192
DEGREE = 16
FIRST_BEAM = 32
LAST_BEAM = 256
AUDITED = 256
_SCALE = 16
_STEP = 4


class SmallWorld:
    """A layered graph over the rows of a matrix of unit vectors."""

    def __init__(self, x: np.ndarray, layers: list[np.ndarray] | None = None) -> None:
        self.x = x.astype(np.float32)
        if layers is not None:
            self.layers = layers
            return
        # Rows come in random order, so each layer is the beginning of the one below.
        sizes = [len(x)]
        while sizes[-1] > 4 * _SCALE:
            sizes.append(sizes[-1] // _SCALE)
        self.layers = []
        for size in reversed(sizes):
            self.layers.insert(0, self._build(size))

    def _build(self, size: int) -> np.ndarray:
        """Links of one layer: rows enter in growing batches and search those before them."""
        links = np.full((size, 2 * DEGREE), -1, np.int32)
        done = 0
        while done < size:
            new = np.arange(done, min(size, max(2 * done, 4 * _SCALE), done + 512))
            near = [np.broadcast_to(new, (len(new), len(new)))]
            if done:
                entry = self._entries(self.x[new])
                entry[entry >= done] = 0  # a row of the layer above that this one does not have yet
                near.append(self._beam(self.x[new], entry, links[:done], 2 * FIRST_BEAM)[0])
            links[new] = self._choose(new, np.concatenate(near, axis=1))
            # The chosen ones link back, and drop links where they get too many.
            source, target = np.repeat(new, links.shape[1]), links[new].ravel()
            source, target = source[target >= 0], target[target >= 0]
            order = np.argsort(target, kind="stable")
            source, target = source[order], target[order]
            rows, first = np.unique(target, return_index=True)
            place = np.arange(len(target)) - np.repeat(first, np.diff(np.append(first, len(target))))
            back = np.full((len(rows), min(64, place.max(initial=0) + 1)), -1, np.int32)
            fits = place < back.shape[1]
            back[np.searchsorted(rows, target[fits]), place[fits]] = source[fits]
            links[rows] = self._choose(rows, np.concatenate([links[rows], back], axis=1))
            done = int(new[-1]) + 1
        return links

    def _choose(self, rows: np.ndarray, near: np.ndarray) -> np.ndarray:
        """Per row the candidates that are closer to it than to any chosen before; then the nearest others."""
        out = np.full((len(rows), 2 * DEGREE), -1, np.int32)
        for a in range(0, len(rows), 256):
            own, c = rows[a:a + 256], np.sort(near[a:a + 256], axis=1)
            again = np.concatenate([np.zeros((len(c), 1), bool), c[:, 1:] == c[:, :-1]], axis=1)
            sim = np.einsum("rcd,rd->rc", self.x[c], self.x[own])
            sim[(c < 0) | again | (c == own[:, None])] = -np.inf
            order = np.argsort(-sim, axis=1, kind="stable")[:, :4 * DEGREE]
            c, sim = np.take_along_axis(c, order, 1), np.take_along_axis(sim, order, 1)
            x = self.x[c]
            between = x @ x.transpose(0, 2, 1)
            keep = np.zeros(c.shape, bool)
            for k in range(c.shape[1]):
                blocked = (keep[:, :k] & (between[:, k, :k] > sim[:, k, None])).any(1)
                keep[:, k] = ~blocked & (sim[:, k] > -np.inf) & (keep.sum(1) < DEGREE)
            rank = np.argsort(np.where(keep, 0, 1) + (sim == -np.inf) * 2, axis=1, kind="stable")[:, :2 * DEGREE]
            best = np.take_along_axis(np.where(sim > -np.inf, c, -1), rank, 1)
            out[a:a + 256, :best.shape[1]] = best
        return out

    def _entries(self, q: np.ndarray) -> np.ndarray:
        """Where to enter a layer: the nearest row found in the layers above it."""
        entry = np.zeros((len(q), 1), np.int32)
        for links in reversed([layer for layer in self.layers if len(layer) < len(self.x)]):
            entry = self._beam(q, entry, links, 8)[0][:, :1]
        return entry

    def _beam(self, q: np.ndarray, entry: np.ndarray, links: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Rows and cosines of the best ``width`` found per query, best first; -1 where there are fewer."""
        n, rows = len(q), np.arange(len(q))[:, None]
        seen = np.zeros((n, len(links) + 1), bool)  # the last column takes the missing links
        seen[:, -1] = True
        ids = np.full((n, width), -1, np.int32)
        sims = np.full((n, width), -np.inf, np.float32)
        ids[:, :entry.shape[1]] = entry
        sims[:, :entry.shape[1]] = np.einsum("red,rd->re", self.x[entry], q)
        seen[rows, entry] = True
        open_ = ids >= 0
        active = np.arange(n)
        while len(active):
            ranked = np.where(open_[active], sims[active], -np.inf)
            step = min(_STEP, width)
            pick = np.argpartition(-ranked, step - 1, axis=1)[:, :step]
            valid = np.take_along_axis(ranked, pick, 1) > -np.inf
            alive = valid.any(1)
            active, pick, valid = active[alive], pick[alive], valid[alive]
            if not len(active):
                break
            open_[active[:, None], pick] = False
            near = np.where(valid[:, :, None], links[ids[active[:, None], pick]], -1).reshape(len(active), -1)
            near = np.sort(near, axis=1)
            fresh = ~seen[active[:, None], near]
            fresh[:, 1:] &= near[:, 1:] != near[:, :-1]
            seen[active[:, None], near] = True
            r, c = np.nonzero(fresh)
            sim = np.full(near.shape, -np.inf, np.float32)
            sim[r, c] = np.einsum("kd,kd->k", self.x[near[r, c]], q[active[r]])
            all_sims = np.concatenate([sims[active], sim], axis=1)
            top = np.argpartition(-all_sims, width - 1, axis=1)[:, :width]
            sims[active] = np.take_along_axis(all_sims, top, 1)
            ids[active] = np.take_along_axis(np.concatenate([ids[active], near], axis=1), top, 1)
            open_[active] = np.take_along_axis(np.concatenate([open_[active], fresh], axis=1), top, 1)
            open_[active] &= sims[active] > -np.inf
        order = np.argsort(-sims, axis=1, kind="stable")
        sims = np.take_along_axis(sims, order, 1)
        return np.where(sims > -np.inf, np.take_along_axis(ids, order, 1), -1), sims

    def links_of(self, q: np.ndarray, exact: np.ndarray, least: float, own: bool) -> Iterator[np.ndarray]:
        """Per query the rows with cosine ``least`` or more; ``exact`` holds the vectors in double precision.

        With ``own``, queries are the rows themselves: the search also starts there.
        """
        beam, near_least = FIRST_BEAM, least - 1e-4
        test = np.linspace(0, len(q) - 1, min(AUDITED, len(q))).astype(int)
        nearest = q[test] @ exact.T
        if own:
            nearest[np.arange(len(test)), test] = -np.inf
        truth = nearest >= np.maximum(least, nearest.max(1, keepdims=True) - 1e-6)
        passed = False
        while not passed and beam <= min(LAST_BEAM, len(exact)):
            ids, sims = self._search(q, test, beam, own)
            full = sims[:, -1] >= near_least
            hit = np.zeros((len(test), len(exact) + 1), bool)
            hit[np.arange(len(test))[:, None], ids] = True
            passed = not (truth & ~hit[:, :-1])[~full].any()
            beam *= 1 if passed else 2
        for a in range(0, len(q), 512):
            block = np.arange(a, min(a + 512, len(q)))
            if not passed:
                near = q[block] @ exact.T >= least
                if own:
                    near[np.arange(len(block)), block] = False
                yield from map(np.flatnonzero, near)
                continue
            ids, sims = self._search(q, block, beam, own)
            for k, row in enumerate(block):
                if sims[k, -1] >= near_least:
                    found = np.arange(len(exact))
                else:
                    found = ids[k][sims[k] >= near_least]
                found = found[exact[found] @ q[row] >= least] if len(found) else found
                yield found[found != row] if own else found

    def _search(self, q: np.ndarray, rows: np.ndarray, beam: int, own: bool) -> tuple[np.ndarray, np.ndarray]:
        part = q[rows].astype(np.float32)
        entry = self._entries(part)
        if own and len(self.x) > 1:
            extra = np.where(entry[:, 0] == rows, (rows + 1) % len(self.x), rows)
            entry = np.concatenate([entry, extra[:, None].astype(np.int32)], axis=1)
        return self._beam(part, entry, self.layers[0], beam)


def _clusters(links: Iterator[np.ndarray], n: int) -> tuple[np.ndarray, np.ndarray]:
    """Number of links per row, and the smallest row of the cluster it belongs to."""
    parent, count = np.arange(n), np.zeros(n, np.int64)

    def root(k: int) -> int:
        while parent[k] != k:
            parent[k] = parent[parent[k]]
            k = parent[k]
        return k

    for row, found in enumerate(links):
        count[row] = len(found)
        for other in np.unique(parent[found]):  # few: most links already have the same parent
            a, b = sorted((root(row), root(other)))
            parent[b] = a
    return count, np.array([root(k) for k in range(n)], dtype=np.int64)


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _build_shard(least: float, keep_graph: bool):
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("id").sample(frac=1, random_state=0)
        ids, x = rows["id"].to_numpy(), _unit(matrix(rows["vector"]))
        graph = SmallWorld(x)
        count, cluster = _clusters(graph.links_of(x, x, least, own=True), len(x))
        smallest = np.full(len(x), np.iinfo(np.int64).max)
        np.minimum.at(smallest, cluster, ids)
        layers = [[layer[k].tolist() for layer in graph.layers if k < len(layer)] for k in range(len(x))] \
            if keep_graph else [None] * len(x)
        return pd.DataFrame({"id": ids, "n": count, "cluster": smallest[cluster], "place": np.arange(len(x)),
                             "layers": layers, "vector": list(rows["vector"]) if keep_graph else [None] * len(x),
                             "group": rows["group"], "shards": rows["shards"], "shard": rows["shard"]})
    return run


def _search_other(least: float):
    """Links between the queries and a shard, counted for both, and the clusters that they connect."""
    def open_shard(rows: pd.DataFrame):
        rows = rows.sort_values("place")
        x, ids, clusters = _unit(matrix(rows["vector"])), rows["id"].to_numpy(), rows["cluster"].to_numpy()
        height = max(map(len, rows["layers"]))
        layers = [np.array([np.asarray(r[k]) for r in rows["layers"] if len(r) > k], np.int32) for k in range(height)]
        graph = SmallWorld(x, layers)

        def search(queries: pd.DataFrame) -> pd.DataFrame:
            counts, others, back = [], [], np.zeros(len(x), np.int64)
            for found in graph.links_of(_unit(matrix(queries["vector"])), x, least, own=False):
                counts.append(len(found))
                others.append(np.unique(clusters[found]))
                back[found] += 1
            hit = np.flatnonzero(back)
            return pd.DataFrame({"id": np.append(queries["id"].to_numpy(), ids[hit]), "n": np.append(counts, back[hit]),
                                 "cluster": np.append(queries["cluster"].to_numpy(), clusters[hit]),
                                 "others": others + [[]] * len(hit)})
        return search
    return open_shard


def near_vectors(rows: DataFrame, least: float = 0.93, *, id_col: str = "vec_id", vector_col: str = "embedding",
                 label_col: str = "label", shard_rows: int = SHARD_ROWS) -> DataFrame:
    """``(id_col, n_links, component_id, kept)``, one row per row of ``rows``.

    Two vectors are linked if their labels are equal and not null and their
    cosine is ``least`` or more.  ``component_id`` is the smallest id reachable
    by links.  Vectors that are null, zero or hold null or non-finite parts
    are linked with nothing, like those without a label.  Rows that share an
    id count once.
    """
    usable = (usable_vectors(rows, id_col, vector_col, F.col(label_col).alias("label")).where("label is not null")
              .dropDuplicates(["id"]))
    groups = cut_lineage(usable.groupBy("label", "dim")
                         .agg(F.ceil(F.count(F.lit(1)) / shard_rows).cast("int").alias("shards"))
                         .withColumn("group", F.monotonically_increasing_id()))
    dealt = (usable.join(groups, ["label", "dim"])
             .select("id", "vector", "group", "shards", F.pmod(F.xxhash64("id"), F.col("shards")).cast("int").alias("shard")))
    many = groups.where("shards > 1").agg(F.sum("shards")).collect()[0][0] or 0
    built = cut_lineage(dealt.groupBy("group", "shard").applyInPandas(
        _build_shard(least, many > 0), "id bigint, n bigint, cluster bigint, place int, layers array<array<int>>, "
        "vector array<double>, group bigint, shards int, shard int"))
    counts = built.select("id", "n")
    edges = built.select(F.col("id").alias("a"), F.col("cluster").alias("b"))
    if many:
        spread = built.where("shards > 1")
        index = spread.select("id", "vector", "cluster", "place", "layers", "group", "shard")
        # Of two shards only one asks the other: each asks the half of the ring that follows it.
        asked = (spread.withColumn("step", F.explode(F.expr("sequence(1, shards div 2)")))
                 .where("2 * step < shards or shard < step")
                 .select("id", "vector", "cluster", "group", F.expr("cast((shard + step) % shards as int)").alias("shard")))
        found = cut_lineage(search_shards(index, asked, ["group", "shard"], many, _search_other(least),
                                          "id bigint, n bigint, cluster bigint, others array<bigint>"))
        counts = counts.unionByName(found.select("id", "n")).groupBy("id").agg(F.sum("n").alias("n"))
        edges = edges.unionByName(found.select(F.col("cluster").alias("a"), F.explode("others").alias("b")))
    labels = components_of_edges(edges, "a", "b")
    linked = counts.join(labels, F.col("id") == F.col("vid"), "left").select("id", "n", "label")
    return (rows.select(F.col(id_col).cast("bigint").alias(id_col)).join(linked, F.col(id_col) == F.col("id"), "left")
            .select(id_col, F.coalesce("n", F.lit(0)).cast("bigint").alias("n_links"),
                    F.coalesce("label", id_col).alias("component_id"))
            .withColumn("kept", F.col("component_id").eqNullSafe(F.col(id_col))))
