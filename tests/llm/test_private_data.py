"""Personal data: patterns against their plain regular expressions, disclosing words against counting by hand.

Every address, number and name here is made up for the tests.
"""

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from carepath.llm.private_data import emails, passes_luhn, personal_spans, personal_values, sanitised

SCHEMA = "doc_id long, text string, base string"


@settings(max_examples=500, deadline=None)
@given(st.text(alphabet="ab.@-%1", max_size=25))
def test_emails_equal_the_plain_pattern(text):
    plain = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    assert list(emails(text)) == [m.span() for m in plain.finditer(text)]


@settings(max_examples=500, deadline=None)
@given(st.text(alphabet="0123 .-+()", max_size=45))
def test_numbers_equal_the_plain_patterns(text):
    def digits(m):
        return re.sub("[^0-9]", "", m[0])

    expected = [(m.start(), "ip", m.end()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
                if all(int(p) <= 255 for p in m[0].split("."))]
    expected += [(m.start(), "card", m.end()) for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text)
                 if 12 <= len(digits(m)) <= 19 and passes_luhn(digits(m))]
    expected += [(m.start(), "phone", m.end()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 9 <= len(digits(m)) <= 15]
    assert sorted((a, k, b) for a, k, b, _ in personal_values(text)) == sorted(expected)


def test_long_runs_take_linear_time():
    for run in ("a" * 2_000_000, "1" * 2_000_000, "1." * 1_000_000, "@" * 1_000_000, "+1" + " " * 2_000_000, "0" * 5000 + ".0.0.0"):
        personal_values(run)


def test_words_that_give_a_value_away(spark):
    about = ["Ask Tamsin first, then write to t.w@mail.example.com today", "Mail t.w@mail.example.com or see Tamsin about lunch",
             "Tamsin (t.w@mail.example.com) answers later"]
    others = ["Write to someone today or ask first", "The answers come later, see lunch plans then about", None, "", "mail first or later"] * 4
    rows = [(n, text, "clash") for n, text in enumerate(about + others)] + [(None, about[0], "")]
    found = personal_spans(spark.createDataFrame(rows, SCHEMA)).collect()
    texts = dict((n, t) for n, t, _ in rows)
    marked = [(r.doc_id, s.kind, texts[r.doc_id][s.start:s.stop]) for r in found for s in r.spans]
    assert len(found) == len(rows)
    assert {(k, t) for _, k, t in marked} == {("email", "t.w@mail.example.com"), ("term", "Tamsin")}
    assert sorted(n for n, k, _ in marked if k == "term" and n is not None) == [0, 1, 2]
    clean = {r.doc_id: r.text for r in sanitised(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert clean[2] == " ([email]) answers later" and clean[5] is None and clean[6] == ""


def test_copies_are_no_evidence(spark):
    rows = [(n, "Call Brannoc at +1 (377) 555-0271 now", "") for n in range(50)]
    found = personal_spans(spark.createDataFrame(rows, SCHEMA)).collect()
    assert all([s.kind for s in r.spans] == ["phone"] for r in found)
    assert personal_spans(spark.createDataFrame([], SCHEMA)).count() == 0


def test_words_far_from_a_value_give_it_away(spark):
    fillers = ["amber birch cedar dune ember fjord", "grove heath inlet jetty knoll lagoon", "marsh nook orchard pond quarry ridge"]
    rows = [(n, f"Tamsin {filler * 9} t.w@mail.example.com", "") for n, filler in enumerate(fillers)]
    rows += [(9, " ".join(fillers * 30), "")]
    found = {r.doc_id: [(s.kind, s.start) for s in r.spans] for r in personal_spans(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert all(("term", 0) in found[n] and len(found[n]) == 2 for n in range(3)) and found[9] == []
