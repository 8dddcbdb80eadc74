"""Sign-ups linked to people: measured by the cards that some gave, and stable where it has to be."""

import os

import pytest
from pyspark.sql import functions as F

from tidewater.operators import linking


@pytest.fixture(scope="module")
def signups(spark):
    return spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "customer_signups.parquet"))


def test_cards_cases_and_spaces_change_nothing(signups):
    found = sorted(linking.linked_people(signups)[0].collect())
    changed = signups.withColumns({"loyalty_card": F.lit("x"), "name": F.concat(F.lit("  "), F.upper("name")),
                                   "email": F.concat(F.upper("email"), F.lit(" "))}).repartition(5)
    assert sorted(linking.linked_people(changed)[0].collect()) == found


def test_odd_signups(spark):
    # Made-up people: a household, a phone that many share, and sign-ups without any contact data.
    rows = [(i, "Ann Ample", "ann@example.com", "(000) 1", "1 Way St.", "1", None) for i in (1, 2)]
    rows += [(3, "Ample, Ann", "ANN@example.com ", "0001", "1 way street", "1", None), (4, "Bob Ample", "bob@example.com", "0001", "1 Way Street", "1", None)]
    rows += [(10, None, None, None, None, "1", None), (11, " ", "", "-", " ", "1", None)]
    rows += [(100 + i, f"{chr(97 + i % 26) * 5} {chr(97 + i // 26) * 7}", f"p{i}@example.com", "0009", None, None, None) for i in range(500)]
    table = spark.createDataFrame(rows, "signup_id BIGINT, name STRING, email STRING, phone STRING, street STRING, postcode STRING, city STRING")
    people = {r[0]: r[1] for r in linking.linked_people(table)[0].collect()}
    assert len(people) == len(rows) and people[1] == people[2] == people[3] == 1 and people[4] == 4
    assert (people[10], people[11]) == (10, 11) and len({people[100 + i] for i in range(500)}) == 500
    assert linking.linked_people(table.limit(0))[0].count() == 0


def test_chains_are_joined_whole(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40) if i != 20] + [(100, 7)], "a BIGINT, b BIGINT")
    groups = {r["id"]: r["group"] for r in linking.joined(links).collect()}
    assert groups == {**{i: 0 if i <= 20 else 21 for i in range(41)}, 100: 0}
