"""No part of a found name stays in a text (names and numbers made up for the test)."""

from __future__ import annotations

import re

from copurchase.llm.surrogates import replace_personal_data

GONE = {
    1: ("Mr John Smith called. Smith said that John Smith left, and Smith's dog, too.", ["John", "Smith"]),
    2: ("Dr. Anna Lee and Prof. Dr. Paul Rot agree.", ["Anna", "Lee", "Paul", "Rot"]),
    3: ("Mr McDonald, Mrs Anna Maria Smith, Mrs Smith-Jones and Mr O'Brien met; O'Brien spoke.", ["Donald", "Anna", "Maria", "Smith", "Jones", "Brien"]),
    4: ("Call 017-555-7713 or (017) 555 7713.", ["555", "7713"]),
    5: ("Señora García vio a García.", ["García"]),
}
KEPT = {
    10: "monkey: aaaaaaaaaaaaaaaaaaaaaaaaaaaa",
    11: "On 2024-01-31 John Smith read 10 000 pages of version 1.2.3.",
    12: "The Doctor is in. Drive on.",
    13: None,
    14: "",
}


def test_names_go_with_all_their_mentions(spark):
    rows = [(i, t) for i, (t, _) in GONE.items()] + list(KEPT.items())
    got = {r.doc_id: r for r in replace_personal_data(spark.createDataFrame(rows, "doc_id long, text string"), "k").collect()}
    for i, (text, parts) in GONE.items():
        assert not [p for p in parts if p in got[i].text], got[i].text
        assert len(re.findall(r"\w+", got[i].text)) >= len(re.findall(r"\w+", text)) - 3
    assert {i: (got[i].text, got[i].n_replaced) for i in KEPT} == {i: (t, 0) for i, t in KEPT.items()}
    first, second, third = re.fullmatch(r"Mr (\w+ (\w+)) called\. (\w+) said that \1 left, and \2's dog, too\.", got[1].text).groups()
    assert second == third and first.endswith(second) and got[1].n_replaced == 4
