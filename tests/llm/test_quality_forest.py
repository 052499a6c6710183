"""Rule statistics against plain loops, and anomalies in made-up documents."""

import random
import re
from collections import Counter

from shelfwise.llm.quality_forest import judge_quality, rule_statistics


def _expected(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(zip(words, words[1:], words[2:]))
    covered = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


def test_statistics_and_verdicts(spark):
    rng = random.Random(9)
    say = lambda n: " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 9))) for _ in range(n))
    good = [(i, say(rng.randint(60, 200)).capitalize() + ".\n" + say(20), None) for i in range(300)]
    bad = [(1000 + i, "!! ".join(say(80).upper().split()), None) for i in range(15)] + [(1015 + i, "$$% ".join(say(80).split()), None) for i in range(15)]
    odd = [(2000, None, "x"), (2001, "", None), (2002, "a b c a b c\n\nA\n A\nA \x0b\x85é z", None), (None, "a b\na b\n \na b", None), (2003, "x " * 30_000, None), good[0]]
    docs = spark.createDataFrame(good + bad + odd, "doc_id long, text string, good string")
    texts = {doc_id: text for doc_id, text, _ in good + bad + odd}
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    rows = rule_statistics(docs).collect()
    assert len(rows) == len(good + bad + odd)
    for row in rows:
        assert tuple(row[name] for name in names) == _expected(texts[row.doc_id]), row.doc_id
    labels = spark.createDataFrame([(i, 1) for i in range(0, 300, 2)] + [(1000 + i, 0) for i in range(0, 30, 2)] + [(None, 0), (4, None)], "doc_id long, quality int")
    verdicts = {row.doc_id: row.is_anomalous for row in judge_quality(docs, labels).collect()}
    assert sum(verdicts[doc_id] for doc_id, *_ in bad) >= 27
    assert sum(verdicts[doc_id] for doc_id, *_ in good) <= 6
    assert judge_quality(docs.limit(0), labels.limit(0)).count() == 0
    assert judge_quality(docs, labels.limit(0)).where("is_anomalous").count() == 0
