"""Contamination search against a direct comparison of every word window."""

import random
import re

from pyspark.sql import functions as F

from shelfwise.llm.benchmark_suffixes import hit_words, match_benchmark, remove_contaminated

DOCS = "doc_id long, text string, items string"


def _words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _brute(text, items, window):
    words, hit, found = _words(text), set(), set()
    for name, item in items:
        own = _words(item)
        size = min(window, len(own))
        for i in range(len(own) - size + 1 if own else 0):
            for j in range(len(words) - size + 1):
                if words[j:j + size] == own[i:i + size]:
                    hit.update(range(j, j + size))
                    found.add(str(name))
    return len(words), len(hit), sorted(found)


def _random_rows():
    rng = random.Random(5)
    say = lambda n: " ".join(rng.choice(["the", "Of", "été", "x1", "and", "re-do", "ß"]) for _ in range(n))
    items = [(i, say(rng.choice([1, 3, 6, 9, 14]))) for i in range(12, 24)] + [(40, "???"), (41, None), (None, "the of"), (9, say(7)), (9, say(7))]
    texts = [say(rng.randint(0, 40)) for _ in range(60)] + [items[3][1].upper(), items[3][1] * 3, None, "", "!!", say(4000)]
    docs = [(i, text, "own column") for i, text in enumerate(texts)] + [(3, texts[3], "own column"), (None, texts[5], None), (3, texts[3], "own column")]
    return docs, items


def test_every_hit_word_and_item_is_found(spark):
    docs, items = _random_rows()
    usable = [(name, text) for name, text in items if name is not None and text is not None]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for block_words in (4_000_000, 20):  # one pass, and many
        found = match_benchmark(spark.createDataFrame(docs, DOCS), benchmark, window=5, block_words=block_words)
        got = found.select("doc_id", "n_words", hit_words(F.col("spans")).alias("n_hit"), "items").collect()
        want = [(doc_id, *_brute(text, usable, 5)) for doc_id, text, _ in docs]
        assert sorted(((row.doc_id, row.n_words, row.n_hit, row["items"]) for row in got), key=str) == sorted(want, key=str)


def test_longest_match_spans_windows(spark):
    item = " ".join(f"w{i}" for i in range(30))
    docs = [(1, "start " + " ".join(f"w{i}" for i in range(4, 25)) + " end", None), (2, "nothing here", None)]
    found = match_benchmark(spark.createDataFrame(docs, DOCS), spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert {row.doc_id: (row.longest_match, [tuple(span) for span in row.spans]) for row in found.collect()} == {1: (21, [(1, 22)]), 2: (0, [])}


def test_longest_match_stays_in_one_place_of_the_item(spark):
    shared = " ".join(f"x{i}" for i in range(12))
    item = f"a {shared} b c {shared} d"
    found = match_benchmark(spark.createDataFrame([(1, f"a {shared} d", None), (2, item, None)], DOCS), spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert {row.doc_id: row.longest_match for row in found.collect()} == {1: 13, 2: 28}


def test_contaminated_rows_go_and_columns_stay(spark):
    item = " ".join(f"w{i}" for i in range(15))
    docs = spark.createDataFrame([(1, item, "a"), (2, "clean", None), (None, item, "b"), (None, None, "c")], DOCS)
    left = remove_contaminated(docs, spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert left.columns == docs.columns
    assert {tuple(row) for row in left.collect()} == {(2, "clean", None), (None, None, "c")}
    empty = spark.createDataFrame([], "item_id long, text string")
    assert remove_contaminated(docs, empty).count() == 4
    assert remove_contaminated(docs.limit(0), empty).count() == 0
