"""CSV ingestion against reference SQL, hand-written edge lines, and the partition law."""

from __future__ import annotations

import random
import re

import pytest

from shelfwise.plans import ingestion as jobs
from shelfwise.plans import ingestion_sql as ref
from shelfwise.sources import csv_lines
from tests.compare import assert_same_rows
from tests.conftest import duck_for


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_parsed_and_quarantined_match_reference(spark, request, folder):
    data = request.getfixturevalue(folder)
    duck = duck_for(data)
    assert_same_rows(jobs.parsed_interactions(spark, data), duck.execute(ref.PARSED_INTERACTIONS_SQL).fetchall())
    assert_same_rows(jobs.ingest_quarantine(spark, data), duck.execute(ref.QUARANTINE_SQL).fetchall())


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_every_line_lands_in_exactly_one_state(spark, request, folder):
    data = request.getfixturevalue(folder)
    states = jobs.classified_lines(spark, data).groupBy("status").count().collect()
    total = duck_for(data).execute("SELECT count(*) FROM interaction_lines").fetchone()[0]
    assert sum(r["count"] for r in states) == total
    assert {r["status"] for r in states} <= {"skipped", "parsed", "bad"}


# Made-up export lines covering each rule.
EDGE_LINES = [
    ("\ufeffuser_id,book_id,is_read,rating,is_reviewed", "skipped", None),
    ("user_id,book_id,is_read,rating,is_reviewed\r", "skipped", None),
    ("   ", "skipped", None),
    ("", "skipped", None),
    ("1,2,1,4.0,0", "parsed", (1, 2, 1, 4.0, 0)),
    ("1,2,1,4.0,0\r", "parsed", (1, 2, 1, 4.0, 0)),
    (' "7" , 8 ,0,,1', "parsed", (7, 8, 0, None, 1)),
    ("0007,8,0,-1,1", "parsed", (7, 8, 0, -1.0, 1)),
    ("1,2,1,55,0", "parsed", (1, 2, 1, 55.0, 0)),
    ("2147483647,1,1,3,0", "parsed", (2147483647, 1, 1, 3.0, 0)),
    ("2147483648,1,1,3,0", "bad", None),
    ("0,1,1,3,0", "bad", None),
    ("1,2,true,3,0", "bad", None),
    ("1,2,2,3,0", "bad", None),
    ("1,2,1,five,0", "bad", None),
    ("1,2,1,NA,0", "bad", None),
    ("1,2,1,1e0,0", "bad", None),
    ("1,2,1,+3,0", "bad", None),
    ("1,2,1,3.,0", "bad", None),
    ("1,2,1,3", "bad", None),
    ("1,2,1,3,0,9", "bad", None),
    ("x" * 30000, "bad", None),
    ("1,2,1,3,0\r\r", "parsed", (1, 2, 1, 3.0, 0)),
]


def test_edge_lines(spark):
    lines = spark.createDataFrame(
        [("f.csv", i + 1, text) for i, (text, _, _) in enumerate(EDGE_LINES)], "file_name string, line_no bigint, line string"
    )
    got = {r["line_no"]: r for r in csv_lines.classify_lines(lines).collect()}
    for i, (text, status, values) in enumerate(EDGE_LINES):
        row = got[i + 1]
        assert row["status"] == status, text[:40]
        if values:
            assert (row["user_id"], row["book_id"], row["is_read"], row["rating"], row["is_reviewed"]) == values
        if status == "bad":
            assert row["line"] == text


def test_ingest_writes_typed_table_and_quarantine(spark, small_dir, tmp_path):
    typed = jobs.ingest_interaction_csv(spark, small_dir, str(tmp_path))
    duck = duck_for(small_dir)
    assert_same_rows(typed, duck.execute(ref.PARSED_INTERACTIONS_SQL).fetchall())
    quarantine = spark.read.parquet(str(tmp_path / "quarantine"))
    assert_same_rows(quarantine, duck.execute(ref.QUARANTINE_SQL).fetchall())


def _python_parse(line: str):
    """The parsing rules written plainly in Python, as an independent check."""
    body = line[:-1] if line.endswith("\r") else line
    if body.strip(" \t\n\x0b\f\r") == "":
        return "skipped", None
    if (body[1:] if body.startswith("\ufeff") else body) == "user_id,book_id,is_read,rating,is_reviewed":
        return "skipped", None
    parts = body.split(",")
    if len(parts) != 5:
        return "bad", None
    fields = []
    for p in parts:
        t = p.strip(" \t\n\x0b\f\r")
        if len(t) >= 2 and t[0] == '"' and t[-1] == '"':
            t = t[1:-1]
        fields.append(t)
    user, book, read, rating, reviewed = fields
    for ident in (user, book):
        if not re.fullmatch(r"[0-9]+", ident) or not 1 <= int(ident) <= 2147483647:
            return "bad", None
    if read not in ("0", "1") or reviewed not in ("0", "1"):
        return "bad", None
    if rating != "" and not re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", rating):
        return "bad", None
    return "parsed", (int(user), int(book), int(read), float(rating) if rating else None, int(reviewed))


def test_random_lines_match_plain_python_rules(spark):
    rng = random.Random(11)
    # Made-up field tokens, valid and invalid, mixed with spaces and quotes.
    tokens = ["1", "0", "7", "007", "2147483647", "2147483648", "99999999999", "", "4.5", "-1", "3.", ".5",
              "1e0", "NA", "five", "true", "2", "x", "0.0", "12.25"]

    def field():
        t = rng.choice(tokens)
        if rng.random() < 0.2:
            t = f'"{t}"'
        if rng.random() < 0.2:
            t = rng.choice([" ", "\t", "  "]) + t + rng.choice(["", " ", "\r"])
        return t

    lines = []
    for _ in range(600):
        n = rng.choice([5, 5, 5, 5, 4, 6, 1])
        line = ",".join(field() for _ in range(n))
        if rng.random() < 0.05:
            line += "\r"
        lines.append(line)
    lines += ["", " \t", "\ufeffuser_id,book_id,is_read,rating,is_reviewed"]
    df = spark.createDataFrame([("r.csv", i + 1, t) for i, t in enumerate(lines)], "file_name string, line_no bigint, line string")
    got = {r["line_no"]: r for r in csv_lines.classify_lines(df).collect()}
    for i, text in enumerate(lines):
        status, values = _python_parse(text)
        row = got[i + 1]
        assert row["status"] == status, repr(text)
        if values:
            actual = (row["user_id"], row["book_id"], row["is_read"], row["rating"], row["is_reviewed"])
            assert actual[:3] == values[:3] and actual[4] == values[4], repr(text)
            assert (actual[3] is None) == (values[3] is None)
            if values[3] is not None:
                assert abs(actual[3] - values[3]) <= 1e-6 * max(1.0, abs(values[3]))
