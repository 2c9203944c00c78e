"""Query corrections against the edit distance of every pair."""

from __future__ import annotations

import random

import pytest

from logsift.operators import spelling


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def plain_corrections(users, most, ratio):
    found = {}
    for query, n in users.items():
        near = [
            (d, -m, other) for other, m in users.items()
            if m >= ratio * n and (d := distance(query, other)) <= min(most, len(query) // 4)
        ]
        if near:
            d, fewer, other = min(near, key=lambda c: (*c[:2], c[2].encode()))
            found[query] = (other, d, n, -fewer)
    return found


@pytest.mark.parametrize("most, ratio", [(1, 2.0), (2, 10.0), (3, 1.5)])
def test_corrections_match_every_pair(spark, most, ratio):
    rng = random.Random(most)
    users = {"": 900, "é" * 7: 30, "é" * 8: 1, "𝒳yz😀" * 2: 50, "𝒳yz" * 2 + "😀": 2}
    for length in [3, 4, 5, 7, 8, 9, 15, 16, 17, 22, 23, 24, 25, 26, 31, 32, 33, 40, 120]:
        word = "".join(rng.choices("ab cd", k=length))
        users[word] = rng.choice([10, 100, 1000])
        for _ in range(14):
            typed = list(word)
            for _ in range(rng.randint(1, most + 1)):
                at = rng.randrange(len(typed) + 1)
                typed[at : at + rng.randint(0, 1)] = rng.choice(["", "a", "x"])
            users.setdefault("".join(typed), rng.choice([1, 2, 10, 99]))
    table = spark.createDataFrame(list(users.items()), "query STRING, n_users BIGINT")
    got = {r.query: tuple(r)[1:] for r in spelling.query_corrections(table, most, ratio).collect()}
    wanted = plain_corrections(users, most, ratio)
    assert len(wanted) > 20 and got == wanted


def test_nothing_to_correct(spark):
    none = spark.createDataFrame([], "query STRING, n_users BIGINT")
    assert spelling.query_corrections(none).count() == 0
