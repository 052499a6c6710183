"""The similarity join against all pairs of small sets."""

import random

from shelfwise.llm.jaccard_join import link_documents

DOCS = "doc_id long, text string, component string"


def _set(text, size=5):
    words = [w.decode() for w in (text or "").encode().lower().split()]
    return {tuple(words[i:i + size]) for i in range(len(words) - size + 1)} if len(words) >= size else {tuple(words)} if words else set()


def _expected(rows):
    sets = [(doc_id, _set(text)) for doc_id, text, _ in rows if doc_id is not None]
    parent = {doc_id: doc_id for doc_id, _ in sets}

    def root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for i, (a, x) in enumerate(sets):
        for b, y in sets[:i]:
            if x and y and 100 * len(x & y) >= 75 * len(x | y):
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    return {(doc_id, len(own), root(doc_id)) for doc_id, own in sets}


def _edited(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"new{rng.random()}"
    return words


def test_all_links_are_found(spark):
    rng = random.Random(8)
    passage = [f"common{i}" for i in range(60)]
    rows = []
    for group in range(60):  # copies whose similarity lies on both sides of the threshold, in chains
        words = [f"w{rng.randrange(4000)}" for _ in range(rng.choice([4, 5, 9, 40, 150, 600]))]
        for _ in range(rng.choice([1, 3, 12])):
            rows.append(" ".join(words))
            words = _edited(rng, words, rng.choice([0, 1, len(words) // 45, len(words) // 30]))
    rows += [" ".join(passage + [f"x{rng.random()}" for _ in range(rng.choice([5, 12, 20, 70]))]) for _ in range(120)]
    base = [f"b{i}" for i in range(150)]  # many copies of one text, about as similar as the threshold asks
    rows += [" ".join(_edited(rng, base, rng.choice([2, 3, 4]))) for _ in range(80)]
    rows += ["", None, " \t\n", "Ünï", "ünï", "one two", "ONE  two", "one two one two one two one two one", "é " * 300]
    rng.shuffle(rows)
    table = [(i, text, "clash") for i, text in enumerate(rows)]
    extra = [(None, rows[0], None), (None, None, None), (None, "no other has this text at all", None), table[4]]
    got = link_documents(spark.createDataFrame(table + extra, DOCS)).collect()
    assert len(got) == len(table) + 4
    assert {(row.doc_id, row.n_shingles, row.component_id) for row in got if row.doc_id is not None} == _expected(table)
    assert sum(row.doc_id is None and row.component_id is None for row in got) >= 2


def test_empty_table(spark):
    assert link_documents(spark.createDataFrame([], DOCS)).count() == 0
