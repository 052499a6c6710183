"""Mixing laws: targets, whole words, repeats, order and repeatable results."""

import random
from collections import defaultdict

import pytest

from shelfwise.llm.curriculum_mix import in_training_order, plan_mix, share_targets, staged_weight

SCHEDULES = [staged_weight(weight, drift) for weight, drift in ((1, -0.5), (2, 0.0), (3, 0.5))]
DOCS = "doc_id long, text string, source string, size string, span string"


def test_targets_share_all_words_and_stop_at_the_repeat_limit():
    targets = share_targets([100, 1000, 10, 0], [1, 2, 3, 1])
    assert targets[2] == 30 and targets[3] == 0
    assert sum(targets) == pytest.approx(1110)
    assert targets[0] == 300 and targets[1] == pytest.approx(780)


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(3)
    rows = [(i, "w\x0b " * rng.randint(0, 30) + "é b", rng.choice(["b", "a", "é", "big", "big", "big", None]), "clash", None) for i in range(900)]
    rows += [(None, "no id here", "a", None, None), (7, None, "a", None, None), (8, "", "b", None, None), (1, rows[1][1], rows[1][2], None, None)]
    return spark.createDataFrame(rows, DOCS)


def test_each_source_meets_its_target_to_the_word(docs):
    rows = plan_mix(docs, SCHEDULES).collect()
    assert len(rows) == docs.count()
    by_source = defaultdict(list)
    for row in rows:
        by_source[row.source].append(row)
        assert 0 <= row.taken <= 3 * row.size
        assert len(row.positions) <= 3 and all(0 <= position <= 1 for position in row.positions)
        assert (row.taken > 0) == (len(row.positions) > 0)
    for own in by_source.values():
        assert sum(row.size for row in own) == own[0].source_size
        assert sum(row.taken for row in own) == int(own[0].target)
    again = plan_mix(docs.repartition(7), SCHEDULES).collect()
    assert sorted(map(str, again)) == sorted(map(str, rows))


def test_falling_sources_come_early_and_rising_ones_late(docs):
    order = in_training_order(plan_mix(docs, SCHEDULES)).collect()
    first = [row.positions[0] for row in order if row.positions]
    assert first == sorted(first) and all(not row.positions for row in order[len(first):])
    half = defaultdict(lambda: [0, 0])
    for row in order:
        for position in row.positions:
            half[row.source][position >= 0.5] += 1
    assert half["a"][0] > half["a"][1] and half["big"][0] < half["big"][1]


def test_empty_table(spark):
    assert plan_mix(spark.createDataFrame([], DOCS), SCHEDULES).count() == 0
