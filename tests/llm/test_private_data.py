"""Personal data spans against plain regular expressions, and worked examples. All names and numbers are made up for the test."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from sensorstats.llm import private_data

FINDER = private_data.Finder()


def _luhn(digits: str) -> bool:
    values = [int(d) * (2 if i % 2 else 1) for i, d in enumerate(reversed(digits))]
    return sum(v - 9 if v > 9 else v for v in values) % 10 == 0


def by_patterns(text: str) -> list[tuple[str, int, int]]:
    found = [("email", m) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [("ip", m) for m in re.finditer(r"[0-9]+(\.[0-9]+){3}", text) if all(int(x) < 256 for x in m[0].split("."))]
    for m in re.finditer(r"[0-9]([ -]?[0-9])+", text):
        digits = re.sub("[^0-9]", "", m[0])
        found += [("card", m)] if 16 <= len(digits) <= 19 and _luhn(digits) else []
    found += [("phone", m) for m in re.finditer(r"\+[0-9][ ().0-9-]+[0-9]", text) if 8 <= len(re.sub("[^0-9]", "", m[0])) <= 15]
    return [(kind, m.start(), m.end()) for kind, m in found]


def test_plain_spans_equal_the_patterns_on_random_texts():
    random.seed(4)
    bits = [
        "@", ".", "a", "b.c", "1", "0", "255", "256", ".1", "+", "+1", " ", "-", "(", ")", "é", "x@y.z", "10.0.0.1", "4111 1111 1111 1111",
        "::", ":", " at ", "(at)", "[dot]", "000001", "card", "٣", "\n",
    ]
    for _ in range(20_000):
        text = "".join(random.choices(bits, k=random.randint(0, 14)))
        assert [tuple(s[:3]) for s in FINDER.spans(text) if s.plain] == by_patterns(text), text


@pytest.mark.parametrize(
    ("text", "kind", "span"),
    [
        ("write to josé.lópez@exämple.org now", "email", "josé.lópez@exämple.org"),
        ("john.doe (at) mail (dot) example (dot) org", "email", "john.doe (at) mail (dot) example (dot) org"),
        ("jane at mail dot example dot org.", "email", "jane at mail dot example dot org"),
        ("IBAN: DE89 3704 0044 0532 0130 00 is mine", "account", "DE89 3704 0044 0532 0130 00"),
        ("my account no. 12345678.", "account", "12345678"),
        ("Phone: (212) 555-0123", "phone", "(212) 555-0123"),
        ("from 2001:db8:85a3::8a2e:370:7334 at 12:30:45", "ip", "2001:db8:85a3::8a2e:370:7334"),
        ("Amex 378282246310005", "card", "378282246310005"),
    ],
)
def test_parsers_find_what_the_patterns_miss(text, kind, span):
    assert [(s.kind, text[s.start : s.end], s.plain) for s in FINDER.spans(text)] == [(kind, span, False)]
    assert private_data.masked(text, FINDER.spans(text)) == text.replace(span, f"<{kind}>")


@pytest.mark.parametrize(
    "text",
    ["", "meet me at example.org today", "std::vector a::b, chapter 3.2.1 of 12:30:45", "hotel 12345678, card games 2019", "AB12 XY34 account is closed", "e = mc @ 3"],
)
def test_texts_without_personal_data_have_no_spans(text):
    assert FINDER.spans(text) == []


def test_long_runs_take_time_in_proportion():
    run = "a." * 200_000
    assert [s.start for s in FINDER.spans(f"{run}b@x.org {'1.' * 200_000} {'1 ' * 200_000}@{run}") if s.kind == "email"] == [0]


def test_documents_with_missing_texts_and_clashing_columns(spark, tmp_path):
    texts = ["a@b.example and +1 (212) 555-0123, 10.0.0.300", None, "", "🙂 c@d.example", "🙂 c@d.example"]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)] + [(None, "1.2.3.4", None, None)], "doc_id bigint, text string, spans string, n_ip int")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    docs.limit(0).write.parquet(f"{tmp_path}/none/documents.parquet")
    assert private_data.document_private_data(spark, f"{tmp_path}/none").count() == 0
    got = {r["doc_id"]: r for r in private_data.document_private_data(spark, str(tmp_path)).collect()}
    digest = lambda listed: hashlib.sha256(listed.encode()).hexdigest()
    assert tuple(got[0])[1:] == (1, 0, 0, 1, digest("email:0:11,phone:16:33"), "email:0:11,phone:16:33")
    assert tuple(got[1])[1:] == tuple(got[2])[1:] == (0, 0, 0, 0, digest(""), "")
    assert got[3]["spans"] == got[4]["spans"] == "email:2:13" and got[None]["n_ip"] == 1
