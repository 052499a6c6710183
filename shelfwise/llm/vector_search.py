"""Approximate nearest neighbours by an adaptive scan of rotated dimensions.

Vectors are scaled to length one and divided into lists around centres.  A query
visits the lists nearest to it.  There, distances grow block by block: after a
random rotation every block of dimensions is a fair sample of the whole distance, so a
partial distance tells whether a candidate can still be among the nearest.
After each block a hypothesis test abandons those that, with near certainty, cannot.
The few that remain are scored exactly on the original vectors.

How many lists a query visits is measured: sample queries are compared with all
vectors, and enough lists are visited to hold nearly all of their neighbours.
So recall does not depend on how well the data fall into lists.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.operators.approx_topn import cluster_directions

#: Vectors per list on average, up to MAX_LISTS lists.
LIST_ROWS = 4096
MAX_LISTS = 1024
#: Vectors and queries that one task compares at a time; larger lists are dealt into several tasks.
TILE_ROWS = 8192
GROUP_QUERIES = 16_384
#: Vectors from which the centres are learned, and queries for which visits are measured.
SAMPLE_ROWS = 20_000
TRIAL_QUERIES = 200
#: Share of the trial queries' neighbours that the visited lists must hold.
LIST_RECALL = 0.98
#: Blocks of dimensions, and standard deviations by which a partial distance may exceed its expected share.
BLOCKS = 4
DEVIATIONS = 3.5
#: While more than this share of the pairs remains, a block is scanned for all pairs as a matrix product.
DENSE = 0.1
SCAN_QUERIES = 64
SEED = 12


def _matrix(column: pa.Array, dimensions: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dimensions).astype(float)


def _units(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.sqrt((scaled**2).sum(axis=1, keepdims=True))


def _cosines(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Row by row, always summed in the same order, so that equal vectors tie exactly."""
    a, b = a / np.abs(a).max(axis=1, keepdims=True), b / np.abs(b).max(axis=1, keepdims=True)
    return (a * b).sum(axis=1) / (np.sqrt((a * a).sum(axis=1)) * np.sqrt((b * b).sum(axis=1)))


def _first_copies(ids: np.ndarray, vectors: np.ndarray, keep: int) -> np.ndarray:
    """Rows to compare: of equal vectors the ``keep`` smallest ids, since no list of neighbours can need more."""
    _, group = np.unique(vectors, axis=0, return_inverse=True)
    order = np.lexsort((ids, group.ravel()))
    ranked = group.ravel()[order]
    place = np.arange(len(order)) - np.searchsorted(ranked, ranked)
    return np.sort(order[place < keep])


def _best(queries: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` best pairs of each query, ties to the smaller id."""
    order = np.lexsort((ids, -scores, queries))
    ranked = queries[order]
    return order[np.arange(len(order)) - np.searchsorted(ranked, ranked) < k]


def scan(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, rotation: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each query's ``k`` nearest of ``vectors``, itself left out: places in queries, places in vectors, cosines."""
    dimensions = vectors.shape[1]
    cuts = np.linspace(0, dimensions, min(BLOCKS, dimensions) + 1).astype(int)
    turned, asked = (_units(rows) @ rotation for rows in (vectors, queries))
    blocks = [(np.ascontiguousarray(asked[:, a:b], np.float32), np.ascontiguousarray(turned[:, a:b], np.float32)) for a, b in zip(cuts, cuts[1:])]
    seen = cuts[1:]
    # A fixed distance shows this share of its square in the first dimensions of a random rotation.
    share = seen / dimensions + DEVIATIONS * np.sqrt(2 * seen * (dimensions - seen) / (dimensions**2 * (dimensions + 2)))
    sizes = [(block[1] ** 2).sum(axis=1) for block in blocks]
    wanted = min(k + 1, len(vectors))
    found = []
    for start in range(0, len(queries), SCAN_QUERIES):
        part = slice(start, start + SCAN_QUERIES)
        near, alive, pairs = 0.0, True, None
        for i, (ours, theirs) in enumerate(blocks):
            if pairs is None:
                own = ours[part]
                near = near + sizes[i] + (own**2).sum(axis=1)[:, None] - 2 * own @ theirs.T
                if i == 0:  # the nearest so far bound the distance of the k-th neighbour
                    some = np.argpartition(near, min(4 * wanted, len(vectors)) - 1, axis=1)[:, :4 * wanted]
                    whole = ((asked[part][:, None, :] - turned[some]) ** 2).sum(axis=2)
                    reach = np.partition(whole, wanted - 1, axis=1)[:, wanted - 1] + 1e-5
                alive = alive & (near <= (reach * share[i])[:, None] + 1e-5)
                if alive.mean() < DENSE or i == len(blocks) - 1:
                    pairs = np.nonzero(alive)
                    near = near[pairs]
            else:
                near = near + ((ours[part][pairs[0]] - theirs[pairs[1]]) ** 2).sum(axis=1)
                left = near <= reach[pairs[0]] * share[i] + 1e-5
                pairs, near = (pairs[0][left], pairs[1][left]), near[left]
        asking, candidates = pairs[0] + start, pairs[1]
        for piece in range(0, len(asking), 1 << 16):
            a, b = asking[piece:piece + (1 << 16)], candidates[piece:piece + (1 << 16)]
            other = query_ids[a] != ids[b]
            a, b = a[other], b[other]
            scores = _cosines(queries[a], vectors[b])
            kept = _best(a, ids[b], scores, k)
            found.append((a[kept], b[kept], scores[kept]))
    a, b, scores = (np.concatenate(parts) if parts else np.array([], int) for parts in (zip(*found) if found else ((), (), ())))
    kept = _best(a, ids[b], scores, k)
    return a[kept], b[kept], scores[kept]


def _lists_to_visit(known: DataFrame, trials: np.ndarray, centres: np.ndarray, k: int) -> int:
    """How many of its nearest lists a query must visit, by comparing ``trials`` with all vectors."""
    dimensions = centres.shape[1]
    place = np.argsort(np.argsort(-(trials @ centres.T), axis=1, kind="stable"), axis=1)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            units = _units(_matrix(batch.column("vector"), dimensions))
            near = trials @ units.T
            top = np.argpartition(-near, min(k + 1, len(units)) - 1, axis=1)[:, :k + 1]
            query = np.repeat(np.arange(len(trials)), top.shape[1])
            visits = place[query, (units @ centres.T).argmax(axis=1)[top.ravel()]]
            yield pa.RecordBatch.from_arrays([pa.array(query), pa.array(near[query, top.ravel()]), pa.array(visits)], ["query", "score", "visits"])

    ranked = known.mapInArrow(compare, "query long, score double, visits long").withColumn(
        "place", F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "visits")))
    counts = dict(ranked.where(F.col("place").between(2, k + 1)).groupBy("visits").count().collect())  # the first is the query itself
    held = np.cumsum([counts.get(i, 0) for i in range(len(centres))])
    return int(np.searchsorted(held, LIST_RECALL * held[-1])) + 1


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 5, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """The ``k`` rows most alike to every row that ``is_query`` selects, by cosine: query_id, rank, vec_id, score.

    Scores are exact; a neighbour can be missed where its list is not visited or a test abandons it,
    which costs about two in a hundred.  Ties go to the smaller id, and a query is not
    its own neighbour.  Rows without an id, and vectors that are null, empty, zero, hold a null or a
    number that is not finite, or differ in length from most others take no part.  With
    fewer than ``k`` candidates all are returned; an empty table gives no rows.
    """
    column = F.col(vector_column)
    finite = F.forall(column, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    known = vectors.where(F.col(id_column).isNotNull() & column.isNotNull() & finite & F.exists(column, lambda c: c != 0)).select(
        F.col(id_column).alias("id"), column.alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks"))
    kind = known.schema["id"].dataType.simpleString()
    schema = f"query_id {kind}, vec_id {kind}, score double"
    usual = known.groupBy(F.size("vector").alias("length")).agg(F.count("*").alias("n"), F.count_if("asks").alias("asking")).orderBy(F.desc("n"), "length").first()
    if usual is None or not usual.asking:
        return vectors.sparkSession.createDataFrame([], f"query_id {kind}, rank int, vec_id {kind}, score double")
    dimensions, n = usual.length, usual.n
    known = known.where(F.size("vector") == dimensions)

    drawn = F.pmod(F.xxhash64("id", F.lit("sample")), F.lit(1 << 30)) < int(min(1.0, SAMPLE_ROWS / n) * (1 << 30))
    sampled = known.where(drawn).select("id", "vector").limit(2 * SAMPLE_ROWS).toArrow().sort_by("id")
    sample = _units(_matrix(sampled.column("vector").combine_chunks(), dimensions))
    rotation = np.linalg.qr(np.random.default_rng(SEED).standard_normal((dimensions, dimensions)))[0]
    centres = cluster_directions(sample, min(MAX_LISTS, max(1, n // LIST_ROWS)))
    visits = _lists_to_visit(known, sample[:TRIAL_QUERIES], centres, k) if len(centres) > 1 else 1
    list_rows = np.bincount((sample @ centres.T).argmax(axis=1), minlength=len(centres)) * n / len(sample)
    tiles = np.ceil(np.maximum(list_rows, 1) / TILE_ROWS).astype(int)
    groups = -(-usual.asking // GROUP_QUERIES)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Candidates go to a tile of their list, once for every group of queries."""
        for batch in batches:
            rows = _matrix(batch.column("vector"), dimensions)
            kept = _first_copies(batch.column("id").to_numpy(zero_copy_only=False), rows, k + 1)
            lists = (_units(rows[kept]) @ centres.T).argmax(axis=1)
            tile = batch.column("spread").to_numpy()[kept] % tiles[lists]
            for group in range(groups):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(lists), pa.array(tile), pa.array(np.full(len(kept), group)), *(batch.column(name).take(pa.array(kept)) for name in ("id", "vector"))], names)

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Queries go to every tile of the lists that they visit."""
        for batch in batches:
            near = np.argsort(-(_units(_matrix(batch.column("vector"), dimensions)) @ centres.T), axis=1, kind="stable")
            held = np.cumsum(list_rows[near], axis=1) - list_rows[near]
            query, rank = np.nonzero((np.arange(len(centres)) < visits) | (held < LIST_ROWS))
            lists = near[query, rank]
            each = tiles[lists]
            tile = np.arange(each.sum()) - np.repeat(np.cumsum(each) - each, each)
            query, lists = np.repeat(query, each), np.repeat(lists, each)
            group = batch.column("spread").to_numpy()[query] % groups
            yield pa.RecordBatch.from_arrays(
                [pa.array(lists), pa.array(tile), pa.array(group), *(batch.column(name).take(pa.array(query)) for name in ("id", "vector"))], names)

    def compare(asking: pa.Table, held: pa.Table) -> pa.Table:
        query_ids, ids = (table.column("id").to_numpy() for table in (asking, held))
        a, b, scores = np.array([], int), np.array([], int), np.array([])
        if len(query_ids) and len(ids):
            queries, rows = (_matrix(table.column("vector").combine_chunks(), dimensions) for table in (asking, held))
            kept = _first_copies(ids, rows, k + 1)
            a, b, scores = scan(query_ids, queries, ids[kept], rows[kept], rotation, k)
            b = kept[b]
        return pa.table({"query_id": asking.column("id").take(pa.array(a)), "vec_id": held.column("id").take(pa.array(b)), "score": pa.array(scores, pa.float64())})

    names = ["list", "tile", "query_group", "id", "vector"]
    placed = f"list long, tile long, query_group long, id {kind}, vector {known.schema['vector'].dataType.simpleString()}"
    spread = known.withColumn("spread", F.pmod(F.xxhash64("id"), F.lit(1 << 40)))
    cell = names[:3]
    pairs = spread.where("asks").mapInArrow(visit, placed).groupBy(*cell).cogroup(spread.mapInArrow(place, placed).groupBy(*cell)).applyInArrow(compare, schema)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return pairs.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
