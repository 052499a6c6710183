"""Fixed formats against Python's regular expressions, and discovery from context (all data is made up)."""

import random
import re

from shelfwise.llm.pii_bootstrap import find_personal_data, span_list

FORMATS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _luhn(digits):
    return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def _expected(text):
    spans = []
    for place, (kind, pattern) in enumerate(FORMATS.items()):
        for match in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", match[0])
            valid = {"email": True, "ip": all(int(part) <= 255 for part in match[0].split(".")) if kind == "ip" else False,
                     "card": 12 <= len(digits) <= 19 and _luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]
            if valid:
                spans.append((match.start(), place, match.end(), kind))
    return ",".join(f"{kind}:{start}:{stop}" for start, _, stop, kind in sorted(spans))


def test_fixed_formats(spark):
    rng = random.Random(1)
    pieces = ["a.b@c-d.example.org", "x@y", "%@a.b.c@d.e", "1.2.3.4", "300.1.1.1", "1.2.3.4.5.6.7.8", "0001.02.255.0", "4111 1111 1111 1111", "4111-1111-1111-1112",
              "79927398713", "4012888888881881", "+1 (555) 010-9999", "+12", "+44 20 7946 0018.", "é", "𝒳", " ", " ", ", ", "\n", "+", "@", "5", "-"]
    texts = ["".join(rng.choice(pieces) for _ in range(rng.randint(1, 14))) for _ in range(400)]
    texts += [None, ""]
    # Texts on which a pattern that backtracks would not end; the values are what the formats find in them.
    long = {"a" * 200_000: "", "7" * 200_000: "", "1 " * 50_000: "", "a." * 50_000 + "@b" + ".c" * 50_000: "email:0:200002", "+1" * 20_000: ""}
    texts += long
    docs = spark.createDataFrame([(i, text, "clash") for i, text in enumerate(texts)] + [(None, texts[0], None), (0, texts[0], "clash")], "doc_id long, text string, base string")
    got = find_personal_data(docs).select("doc_id", span_list("base").alias("base")).collect()
    assert len(got) == len(texts) + 2
    for row in got:
        text = texts[row.doc_id or 0]
        assert row.base == (long[text] if text in long else _expected(text)), (text or "")[:200]


def test_context_reveals_identifiers_of_unknown_form(spark):
    rows = [(i, f"Text {'w' * (i % 7)} and call me at +1 (555) 010-{1000 + i} today") for i in range(30)]
    rows += [(100, "Please call me at 555-010-777 now"), (101, "the part number 555-010-778 is out"), (102, "version 12.10.2026 of it")]
    got = {row.doc_id: row for row in find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).select("doc_id", span_list("base").alias("base"), span_list("spans").alias("spans")).collect()}
    assert (got[100].base, got[100].spans) == ("", "phone:18:29")
    assert got[101].spans == got[102].spans == ""
    assert all(got[i].spans.startswith(got[i].base) and got[i].base for i in range(30))
    assert find_personal_data(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_labels_and_following_words_reveal_identifiers(spark):
    # All numbers and addresses are made up for the test.
    seeds = [(i, f"w{'x' * i} Tel: +1 (555) 010-{1000 + i} and y{'x' * i} Email: user{i}@example.org and z{'x' * i} +1 (555) 010-{2000 + i} (mobile)") for i in range(20)]
    cases = {
        "Tel: 555-010-777": "phone:5:16", "so Tel: 555 010 777, yes": "phone:8:19", "Email: jane at example dot org": "email:7:30",
        "ask 555-010-778 (mobile)": "phone:4:15", "Tel: 555-010-771 Tel: 555-010-772": "phone:5:16,phone:22:33", "Tel: +1 (555) 010-9999 Tel: 555-010-773": "phone:5:22,phone:28:39",
        "this and 555-010-779 that": "", "and version 12.10.2026 and more": "", "look at example dot org": "",
    }
    rows = seeds + [(100 + i, text) for i, text in enumerate(cases)] + [(200 + i, "this and that and more") for i in range(20)]
    found = find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).where("doc_id between 100 and 199")
    assert {list(cases)[row.doc_id - 100]: row.spans for row in found.select("doc_id", span_list("spans").alias("spans")).collect()} == cases
