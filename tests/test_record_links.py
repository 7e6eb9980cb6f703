"""Record linkage on small rows. All people, IDs and names are made up for the tests."""

from __future__ import annotations

import random

from coopaudit.plans import record_links
from tests.rows import day

RECORDS = "record_id long, identification string, full_name string, gender string, birth_date date"
WORDS = [a + b + c for a in ("Ro", "Lu", "Vé", "Di") for b in ("sa", "mi", "pe", "do") for c in ("", "n", "ra", "los")]


def people(size):
    draw = random.Random(2)
    return [
        (n, str(70_000_000 + n), " ".join(draw.sample(WORDS, 3)), draw.choice(["F", "M"]), day(f"19{draw.randint(50, 99)}-{draw.randint(1, 12):02}-{draw.randint(1, 28):02}"))
        for n in range(size)
    ]


def test_people_registered_twice_are_linked(spark):
    rows = people(600)
    named = lambda n, **new: tuple({**dict(zip(["record_id", "identification", "full_name", "gender", "birth_date"], rows[n])), **new}.values())
    copies = [
        named(5, record_id=1005, identification="70000905", full_name=rows[5][2].upper().replace("A", "E", 1)),  # one digit, one letter
        named(6, record_id=1006, identification=" 071000006.0 ", birth_date=None),
        named(7, record_id=1007, identification="12"),  # quite another ID
        named(8, record_id=1008, identification=None),
        (1009, "N/A", None, None, None), (1010, None, "", "F", day("1980-01-01")), (1011, None, "", "F", day("1980-01-01")),
    ]
    made_up = [(2000 + n, "999", *rows[300 + n][2:]) for n in range(0, 40)]  # an ID that fills the field
    found = record_links.link_records(spark.createDataFrame(rows + copies + made_up, RECORDS)).collect()
    pairs = [(r.record_a, r.record_b) for r in found]
    assert set(pairs) == {(n, 1000 + n) for n in (5, 6, 7, 8)} | {(300 + n, 2000 + n) for n in range(40)}
    assert len(pairs) == len(set(pairs)) and all(0.9 <= r.probability <= 1 for r in found)


def test_nobody_is_linked_without_reason(spark):
    df = spark.createDataFrame(people(600), RECORDS)
    assert record_links.link_records(df).collect() == record_links.link_records(df.limit(0)).collect() == []
