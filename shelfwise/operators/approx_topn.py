"""Approximate top-n books per reader for catalogs too large to score exhaustively.

Readers whose vectors point the same way rank books alike.  Readers are
therefore divided among a bounded number of directions, and every direction gets a
shortlist: the books that score highest along it.  A reader is scored against the
shortlist of their direction only, many readers at a time as a matrix product.
The catalog is scanned once per direction, not per reader, so a reader's
cost depends on the length of the shortlists and not on the size of the catalog.

How long the shortlists must be is measured on the data: for some trial readers the
exact lists are computed, and shortlists grow until they hold ``recall`` of
the books in them.  A catalog shorter than that is scored whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RECALL = 0.95
#: Readers per direction on average, with at least MIN_DIRECTIONS (or one per reader) and at most MAX_DIRECTIONS directions.
DIRECTION_READERS = 100
MIN_DIRECTIONS = 64
MAX_DIRECTIONS = 1024
#: Readers that one task scores together; more readers of one direction are dealt into several tasks.
TILE_READERS = 4096
#: Readers and books from which directions and score levels are estimated, and readers with exact lists.
SAMPLE_ROWS = 20_000
TRIAL_READERS = 100
SEED = 42


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A column of equally long vectors as a matrix of doubles."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)


def directions_of(vectors: np.ndarray) -> np.ndarray:
    """Each row scaled to length one; zero rows stay zero."""
    lengths = np.sqrt((vectors**2).sum(axis=1, keepdims=True))
    return vectors / np.where(lengths > 0, lengths, 1)


def cluster_directions(directions: np.ndarray, n_clusters: int, rounds: int = 10) -> np.ndarray:
    """Centres, of length one, of at most ``n_clusters`` groups of ``directions`` (k-means by cosine, repeatable)."""
    distinct = np.unique(directions, axis=0)
    centres = distinct[np.random.default_rng(SEED).permutation(len(distinct))[:n_clusters]]
    for _ in range(rounds):
        nearest = (distinct @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, distinct)
        centres = np.where((sums**2).sum(axis=1, keepdims=True) > 0, directions_of(sums), centres)
    return centres


def _sample(vectors: DataFrame, id_column: str, n_rows: int) -> np.ndarray:
    """About SAMPLE_ROWS vectors, chosen by a hash of their id."""
    share = int(min(1.0, SAMPLE_ROWS / n_rows) * (1 << 30))
    drawn = vectors.where(F.pmod(F.xxhash64(id_column, F.lit("sample")), F.lit(1 << 30)) < share)
    return matrix(drawn.select(id_column, "features").toArrow().sort_by(id_column).column("features"))


def _floors(scores: np.ndarray, n_books: int, wanted: int) -> np.ndarray:
    """Per row of sampled scores, a level that at least ``wanted`` of all books reach, almost surely."""
    expected = wanted * scores.shape[1] / n_books
    place = int(np.ceil(expected + 3 * np.sqrt(expected) + 3))
    if scores.shape[1] == n_books:
        place = wanted
    if place >= scores.shape[1]:
        return np.full(len(scores), -np.inf)
    return -np.partition(-scores, place - 1, axis=1)[:, place - 1]


def _reaching(books: DataFrame, towards: np.ndarray, floors: np.ndarray, tiles: np.ndarray) -> DataFrame:
    """(direction, tile, book_id, score, features) for all books that reach the floor of a direction, once per tile."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = towards @ matrix(batch.column("features")).T
            direction, book = np.nonzero(scores >= floors[:, None] - 1e-9)
            for tile in range(tiles.max(initial=0)):
                used = tiles[direction] > tile
                place = pa.array(book[used])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(direction[used]), pa.array(np.full(len(place), tile)), batch.column("book_id").take(place),
                     pa.array(scores[direction[used], book[used]]), batch.column("features").take(place)],
                    ["direction", "tile", "book_id", "score", "features"])

    kind = books.schema["book_id"].dataType.simpleString()
    return books.mapInArrow(find, f"direction long, tile long, book_id {kind}, score double, features array<float>")


def _shortlist_length(books: DataFrame, n_books: int, some_books: np.ndarray, trials: np.ndarray, centres: np.ndarray, n: int, recall: float) -> int:
    """The shortest shortlists that hold ``recall`` of the trial readers' exact top ``n``."""
    found = _reaching(books, trials, _floors(trials @ some_books.T, n_books, n), np.ones(len(trials), int))
    best = Window.partitionBy("direction").orderBy(F.desc("score"), "book_id")
    exact = found.withColumn("place", F.row_number().over(best)).where(F.col("place") <= n).select("direction", "features").toArrow()
    reader, listed = exact.column("direction").to_numpy(), matrix(exact.column("features"))
    own = (trials @ centres.T).argmax(axis=1)[reader]
    scores, levels = (listed * centres[own]).sum(axis=1), centres @ some_books.T
    length = 2 * n
    while length < n_books and np.mean(scores >= _floors(levels, n_books, length)[own] - 1e-9) < recall:
        length *= 2
    return length


def approx_top_n(user_factors: DataFrame, item_factors: DataFrame, n: int = 500, recall: float = RECALL) -> DataFrame:
    """``user_id, book_id, score`` for ``n`` high-scoring books per reader, or all books if fewer.

    ``user_factors``: ``user_id, features``; ``item_factors``: ``book_id, features``
    (float arrays of equal length).  On average at least about ``recall`` of a reader's
    exact top ``n`` is returned; scores are exact.  Both inputs are read several times,
    so pass tables or cached factors.
    """
    features = F.col("features").cast("array<float>").alias("features")
    books, readers = item_factors.select("book_id", features), user_factors.select("user_id", features)
    n_books, n_readers = books.count(), readers.count()
    kinds = readers.schema["user_id"].dataType.simpleString(), books.schema["book_id"].dataType.simpleString()
    schema = f"user_id {kinds[0]}, book_id {kinds[1]}, score float"
    if not n_books or not n_readers:
        return books.sparkSession.createDataFrame([], schema)
    some_books = _sample(books, "book_id", n_books)
    some_readers = directions_of(_sample(readers, "user_id", n_readers))
    if n_books <= 4 * n:
        centres, length = some_readers[:1], n_books
    else:
        centres = cluster_directions(some_readers, min(MAX_DIRECTIONS, max(MIN_DIRECTIONS, n_readers // DIRECTION_READERS)))
        length = _shortlist_length(books, n_books, some_books, some_readers[:TRIAL_READERS], centres, n, recall)
    floors = _floors(centres @ some_books.T, n_books, length)
    share = np.bincount((some_readers @ centres.T).argmax(axis=1), minlength=len(centres)) / len(some_readers)
    tiles = np.maximum(1, np.ceil(share * n_readers / TILE_READERS)).astype(int)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            direction = (matrix(batch.column("features")) @ centres.T).argmax(axis=1)
            tile = batch.column("spread").to_numpy() % tiles[direction]
            yield pa.RecordBatch.from_arrays(
                [pa.array(direction), pa.array(tile), batch.column("user_id"), batch.column("features")], ["direction", "tile", "user_id", "features"])

    def score(asking: pa.Table, shortlist: pa.Table) -> pa.Table:
        users, listed = asking.column("user_id"), shortlist.column("book_id")
        place = np.empty((0, 0), int)
        scores = place.astype(float)
        if len(users) and len(listed):
            scores = matrix(asking.column("features")) @ matrix(shortlist.column("features")).T
            kept = min(n, len(listed))
            place = np.argpartition(-scores, kept - 1, axis=1)[:, :kept]
            scores = np.take_along_axis(scores, place, axis=1)
        reader = np.repeat(np.arange(place.shape[0]), place.shape[1])
        return pa.table({"user_id": users.take(pa.array(reader)), "book_id": listed.take(pa.array(place.ravel())), "score": pa.array(scores.ravel().astype(np.float32))})

    spread = readers.withColumn("spread", F.pmod(F.xxhash64("user_id"), F.lit(1 << 40)))
    placed = spread.mapInArrow(assign, f"direction long, tile long, user_id {kinds[0]}, features array<float>")
    shortlists = _reaching(books, centres, floors, tiles).drop("score")
    return placed.groupBy("direction", "tile").cogroup(shortlists.groupBy("direction", "tile")).applyInArrow(score, schema)
