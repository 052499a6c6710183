"""Boilerplate removal against the same rules written as loops."""

import random
from collections import defaultdict

from pyspark.sql import functions as F

from shelfwise.llm.jaccard_join import WORDS_PER_SHINGLE, shingle_sets
from shelfwise.llm.site_spread_lines import _shingles, remove_boilerplate

DOCS = "doc_id long, text string, source string, line string, removed string"


def _expected(rows, min_sites, long_min_sites):
    sites, first, words = defaultdict(set), {}, {}
    for doc_id, text, site, *_ in rows:
        words[doc_id] = set((text or "").split())
        for line in (text or "").split("\n"):
            if line.strip(" "):
                sites[line.strip(" ")].add(site)
                if doc_id is not None:
                    first[line.strip(" ")] = min(doc_id, first.get(line.strip(" "), doc_id))

    def stays(doc_id, line):
        keeper = first.get(line.strip(" "))
        return (not line.strip(" ") or keeper == doc_id or len(sites[line.strip(" ")]) < (long_min_sites if len(line) >= 200 else min_sites)
                or 2 * len(words[doc_id] & words[keeper]) > len(words[doc_id] | words[keeper]))

    return sorted(((doc_id, text and "\n".join(line for line in text.split("\n") if stays(doc_id, line))) for doc_id, text, *_ in rows), key=str)


def test_lines_on_many_sites_stay_in_one_document_only(spark):
    rng = random.Random(11)
    common = [f"footer number {i}" for i in range(12)] + [" ".join(f"passage{n}" for n in range(25))]
    rows = []
    for i in range(300):
        own = [" ".join(f"w{i}.{k}.{n}" for n in range(9)) for k in range(6)]
        own += rng.sample(common[:rng.choice([2, 6, 12])] + common[-1:] * (i % 40 == 0), 1) + [""]
        rng.shuffle(own)
        rows.append((i, "\n".join(own), rng.choice(["hot", "hot", None] + [f"s{k}" for k in range(i % 9)]), "x", None))
    rows += [(1000 + i, rows[0][1], f"s{i}", None, None) for i in range(8)]  # copies stay whole
    rows += [(None, rows[3][1], "s1", None, None), (2000, None, "s1", None, None), (2001, "", None, None, None), rows[5]]
    got = remove_boilerplate(spark.createDataFrame(rows, DOCS), min_sites=4, long_min_sites=2)
    assert sorted(((row.doc.doc_id, row.text) for row in got.collect()), key=str) == _expected(rows, 4, 2)
    assert got.where("n_removed > 0").count() > 50


def test_short_documents_around_one_passage_lose_it(spark):
    say = lambda name, n: " ".join(f"{name}{k}" for k in range(n))
    passage = say("shared", 100)
    rows = [(i, passage + "\n" + say(f"own{i}.", 25), f"s{i}", None, None) for i in range(8)]  # 80 % of the words in common, 66 % of the shingles
    rows += [(10, passage.upper() + "\r\n" + rows[0][1].split("\n")[1] + " end", "s10", None, None)]
    rows += [(20 + i, rows[0][1] + f" end{i}", "s20", None, None) for i in range(2)] + [(None, rows[0][1] + " end", None, None, None), (None, rows[1][1], None, None, None)]
    got = remove_boilerplate(spark.createDataFrame(rows, DOCS)).select("doc.doc_id", "doc.text", F.col("text").alias("cleaned")).collect()
    assert len(got) == len(rows)
    for row in got:
        is_copy = row.text.lower().split()[100] == "own0.0"
        assert row.cleaned == (row.text if is_copy else row.text.split("\n")[1]), row.doc_id


def test_shingles_follow_the_rules_of_document_comparison(spark):
    texts = ["", " \t\n", "one", "One two\tTHREE\nfour", "É é a B\x0bc\x0cd\re  f g", "a b c d e " * 4, "a b c d e"]
    rows = spark.createDataFrame(list(enumerate(texts)), "id int, text string").select("id", _shingles(F.col("text")).alias("found")).collect()
    expected = shingle_sets([text.encode() for text in texts], WORDS_PER_SHINGLE)
    assert {row.id: len(row.found) for row in rows} == {i: len(own) for i, own in enumerate(expected)}


def test_empty_table(spark):
    assert remove_boilerplate(spark.createDataFrame([], DOCS)).count() == 0
