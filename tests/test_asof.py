"""The latest earlier event of a key, against a plain search."""

import datetime as dt
import random

from opsledger.operators import latest_before

START = dt.datetime(2023, 1, 1)


def test_equals_a_plain_search(spark):
    rng = random.Random(5)

    def moment():
        return START + dt.timedelta(minutes=rng.choice([rng.randrange(200), rng.randrange(5000)]))

    keys = ["a", "a", "a", "b", "c", None]
    events = [(rng.choice(keys), moment(), i, rng.choice("xyz")) for i in range(300)] + [("b", None, 999, "x")]
    asked = [(i, rng.choice([*keys, "unseen"]), moment()) for i in range(300)] + [(300, "a", None), (301, "a", START - dt.timedelta(days=1))]
    found = latest_before(spark.createDataFrame(asked, "id int, who string, at timestamp_ntz"),
                          spark.createDataFrame(events, "who string, seen timestamp_ntz, no int, what string"),
                          "who", "at", "seen", ["no"])

    def latest(who, at):
        fit = [e for e in events if who is not None and e[0] == who and at and e[1] and e[1] <= at]
        return max(fit, key=lambda e: (e[1], e[2]))[2] if fit else None

    rows = found.select("id", "latest.no").collect()
    assert len(rows) == len(asked)
    assert dict(rows) == {i: latest(who, at) for i, who, at in asked}


def test_repeated_rows_stay(spark):
    twice = spark.createDataFrame([(1, "a", START)] * 2, "id int, who string, at timestamp_ntz")
    none = spark.createDataFrame([], "who string, seen timestamp_ntz, no int")
    assert latest_before(twice, none, "who", "at", "seen", ["no"]).collect() == [(1, "a", START, None)] * 2
