"""The corpus jobs on small given tables, their columns recomputed by plain Python."""

import hashlib
import os
import re
import zlib

import pytest

from shelfwise.llm import queries

SPACE = b" \t\n\x0b\x0c\r"


@pytest.fixture(scope="module")
def odd_texts(spark, request):
    folder = os.path.join(os.environ.get("TEST_DATA_DIR") or pytest.skip("TEST_DATA_DIR is not set"), "odd")
    return folder, {row.doc_id: row.text for row in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()}


def _words(text):
    return (text or "").encode().split()


def _is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 4 == 2


def _luhn(digits):
    total = 0
    for place, digit in enumerate(reversed(digits)):
        value = int(digit) * (1 + place % 2)
        total += value - 9 * (value > 9)
    return total % 10 == 0


def test_quality_columns(spark, odd_texts):
    folder, texts = odd_texts
    rows = queries.quality_verdicts(spark, folder).collect()
    assert {row.doc_id for row in rows} == texts.keys()
    for row in rows:
        text, words = texts[row.doc_id] or "", _words(texts[row.doc_id])
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        repeated = {i + step for i, window in enumerate(windows) if windows.count(window) > 1 for step in range(3)} if len(words) < 400 else None
        lines = [line for line in text.split("\n") if _words(line)]
        assert (row.n_words, row.word_chars) == (len(words), sum(len(word.decode()) for word in words))
        assert (row.n_symbols, row.n_dup_lines) == (len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)))
        assert repeated is None or row.n_repeat_words == len(repeated)
        assert row.base_failed == (row.n_words < 50 or 2 * row.n_repeat_words > row.n_words) and not (row.base_failed and row.kept)


def test_language_and_toxicity_columns(spark, odd_texts):
    folder, texts = odd_texts
    languages = queries.language_labels(spark, folder).collect()
    toxic = queries.clause_toxicity(spark, folder).collect()
    assert {row.doc_id for row in languages} == {row.doc_id for row in toxic} == texts.keys()
    for row in languages:
        assert row.held_out == _is_held_out(row.doc_id) and 0 <= row.score <= 1
        assert (row.lang_pred == "und") == (not re.search(r"[^\W\d_]", texts[row.doc_id] or ""))
    for row in toxic:
        assert row.held_out == _is_held_out(row.doc_id) and 0 <= row.score <= 1 and row.predicted == (row.score >= queries.TOXIC_SCORE)


def test_contamination_columns(spark, odd_texts):
    folder, texts = odd_texts
    split = lambda text: re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    windows = {}
    for row in spark.read.parquet(f"{folder}/benchmark.parquet").where("item_id IS NOT NULL").collect():
        words = split(row.text)
        for i in range(max(1, len(words) - 12) if words else 0):
            windows.setdefault(tuple(words[i:i + 13]), set()).add(str(row.item_id))
    lengths = {len(window) for window in windows}
    for row in queries.benchmark_contamination(spark, folder).collect():
        words, hit, items = split(texts[row.doc_id]), set(), set()
        for length in lengths:
            for i in range(len(words) - length + 1):
                if found := windows.get(tuple(words[i:i + length])):
                    hit.update(range(i, i + length))
                    items |= found
        digest = hashlib.sha256(",".join(sorted(items)).encode()).hexdigest()
        assert (row.n_words, row.n_hit, row.n_items, row.items_sha256) == (len(words), len(hit), len(items), digest)
        assert row.contaminated == (len(hit) > 0 and 20 * len(hit) >= len(words))


def test_personal_data_columns(spark, odd_texts):
    folder, texts = odd_texts
    formats = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda found: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda found: all(int(part) <= 255 for part in found.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda found: 12 <= len(digits := re.sub(r"\D", "", found)) <= 19 and _luhn(digits)),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda found: 9 <= len(re.sub(r"\D", "", found)) <= 15),
    }
    for row in queries.personal_data(spark, folder).collect():
        spans = [(found.start(), place, f"{kind}:{found.start()}:{found.end()}")
                 for place, (kind, (pattern, is_valid)) in enumerate(formats.items())
                 for found in re.finditer(pattern, texts[row.doc_id] or "") if is_valid(found.group())]
        assert [row[f"n_{kind}"] for kind in formats] == [sum(place == at for _, place, _ in spans) for at in range(4)]
        assert row.base_sha256 == hashlib.sha256(",".join(span for *_, span in sorted(spans)).encode()).hexdigest()
        assert {span for *_, span in spans} <= set(row.spans.split(","))


def test_mix_and_archive_columns(spark, odd_texts):
    folder, texts = odd_texts
    mix = queries.curriculum_positions(spark, folder).collect()
    assert {row.doc_id: row.size for row in mix} == {doc_id: len(_words(text)) for doc_id, text in texts.items()}
    assert all(0 <= row.taken <= 3 * row.size and len(row.positions) <= 3 for row in mix)
    pages = {row.page_id: (row.html or "").encode() for row in spark.read.parquet(f"{folder}/pages.parquet").collect()}
    first = {}
    for page_id, payload in sorted(pages.items()):
        first.setdefault(payload, page_id)
    for row in queries.archived_pages(spark, folder).collect():
        payload = pages[row.page_id]
        assert row.payload_bytes == len(payload)
        assert (row.record_type, row.refers_to) == (("response", None) if first[payload] == row.page_id else ("revisit", first[payload]))
