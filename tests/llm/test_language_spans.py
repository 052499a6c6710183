"""Language spans: the labelling against all label sequences, and accuracy on made-up languages."""

import itertools
import random

import numpy as np

from shelfwise.llm.language_spans import best_labels, label_languages, learn_languages


def test_labels_score_best_of_all_sequences():
    rng = np.random.default_rng(3)
    lengths = [0, 1, 5, 3, 5, 0, 2]
    begins = np.concatenate([[0], np.cumsum(lengths)])
    scores = -rng.random((begins[-1], 3)).astype(np.float32) * 4
    labels = best_labels(scores, begins, penalty=1.5)
    value = lambda own, choice: sum(own[i, k] for i, k in enumerate(choice)) - 1.5 * sum(a != b for a, b in itertools.pairwise(choice))
    for start, end in itertools.pairwise(begins):
        own = scores[start:end]
        best = max(value(own, choice) for choice in itertools.product(range(3), repeat=end - start))
        assert abs(value(own, labels[start:end]) - best) < 1e-5


def test_mixed_texts_and_scripts(spark):
    rng = random.Random(7)
    parts = {"aa": ["tor", "mel", "ani"], "bb": ["zuk", "wix", "ögö"], "ru": ["про", "ста", "нем"]}
    say = lambda lang, n: " ".join("".join(rng.choices(parts[lang], k=rng.randint(1, 4))) for _ in range(n))
    rows = [(i, say(lang := ["aa", "bb", "ru"][i % 3], rng.randint(3, 60)), lang) for i in range(300)]
    mixed = say("aa", 20) + ". " + say("bb", 15)
    odd = [(1000, mixed, None), (1001, None, "aa"), (1002, "", None), (1003, "12 + 3!", "aa"), (None, say("ru", 9).upper(), None), (1004, say("bb", 20_000), None), (1005, "日本", None), rows[0]]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string")
    got = label_languages(docs, learn_languages(docs.where("doc_id % 2 = 0"))).collect()
    assert len(got) == len(rows + odd)
    found = {row.doc_id: row for row in got}
    assert all(found[doc_id].lang_pred == lang for doc_id, _, lang in rows)
    border = mixed.index(".")
    assert [tuple(span) for span in found[1000].spans] == [(0, border, "aa"), (border + 2, len(mixed), "bb")]
    assert {found[i].lang_pred for i in (1001, 1002, 1003)} == {"und"} and found[None].lang_pred == "ru" and found[1004].lang_pred == "bb"
    assert found[1005].lang_pred in parts and all(0 <= row.score <= 1 for row in got)
    assert label_languages(docs, learn_languages(docs.limit(0))).where("lang_pred != 'und'").count() == 0
    assert label_languages(docs.limit(0), None).count() == 0
