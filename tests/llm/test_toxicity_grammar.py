"""Clause scores by context, and held-out accuracy with insults that only labels reveal (all text is made up)."""

import random

from shelfwise.llm.toxicity_grammar import ClauseScorer, fit_toxicity, score_toxicity


def test_context_changes_a_clause_score():
    scorer = ClauseScorer()
    score = lambda text: sum(found for found, _ in scorer.clauses(text))
    assert score("you are an idiot") > score("an idiot") > score("not an idiot") > 0
    assert score("he said that an idiot came") < score("that an idiot came")
    assert score("I will kill you") > 0 == score("kill the process")
    assert score("the idiotic plan") == 0 == score("") == score("Nice. Fine, good")
    assert [clause for _, clause in scorer.clauses("All good here. What a MORON! Bye")] == ["what a moron"]
    assert score("_idiot_ and **moron**") == 2 and score("isn\N{RIGHT SINGLE QUOTATION MARK}t an idiot") == score("isn't an idiot") < 1


def test_context_decides_with_a_fitted_model(spark):
    toxic = ["you are an idiot", "you stupid loser", "those people are scum", "I will kill you", "they are all worthless"]
    clean = ["that is not an idiot", "nobody here is ever stupid", "she said that a loser came", "the word idiot is old", "a stupid error", "good morning", "it was called worthless"]
    rows = [(i, f"{text}. Line {i}", int(text in toxic)) for i, text in enumerate((toxic + clean) * 20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = fit_toxicity(docs.drop("toxic"), docs.select("doc_id", "toxic"))
    for fitted in (model, fit_toxicity(docs.drop("toxic"), docs.select("doc_id", "toxic").limit(0))):
        score = lambda text: fitted.probability(ClauseScorer(fitted.stems).features(text))
        for text in ("an idiot", "Please do not call anyone stupid or worthless", "he said that an idiot came", "He isn\N{RIGHT SINGLE QUOTATION MARK}t an idiot"):
            assert score(text) < 0.3
        assert score("you are a pathetic moron") > 0.5


def test_learned_stems_on_held_out_documents(spark):
    rng = random.Random(6)
    rows, labels = [], []
    for i in range(600):
        words = [f"wort{rng.choice('abcdefghijkl')}{rng.choice('mnopqrst')}" for _ in range(rng.randint(5, 60))]
        toxic = int(i % 6 == 0)
        for _ in range(2 * toxic):
            words.insert(rng.randrange(len(words)), rng.choice(["blarg", "blarg", "snorf"]) + rng.choice(["en", "ist", "ung"]))
        rows.append((i, " ".join(words), "clash"))
        if i % 2:
            labels.append((i, 0))
        elif i % 5:
            labels.append((i, toxic))
    rows += [(None, "you idiot, you stupid loser", None), (1000, None, None), (1001, "", None), rows[0]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    labels = spark.createDataFrame(labels + [(None, 1), (3, None), labels[0]], "doc_id long, toxic int")
    model = fit_toxicity(docs, labels)
    assert {stem[:4] for stem in model.stems} == {"blar", "snor"}
    got = score_toxicity(docs, model).collect()
    assert len(got) == len(rows)
    for row in got:
        assert 0 <= row.score <= 1
        assert (row.score >= 0.3) == (row.doc.doc_id is None or (row.doc.doc_id < 600 and row.doc.doc_id % 6 == 0))
    unlabelled = fit_toxicity(docs, labels.limit(0))
    assert score_toxicity(docs, unlabelled).where("score >= 0.3 and doc.doc_id is null").count() == 1
    assert score_toxicity(docs.limit(0), unlabelled).count() == 0
