"""Differences of table versions against plain collections of rows."""

import random
from collections import Counter, defaultdict

from crease.operators.changes import rows_with_keys, table_changes

COLUMNS = ["key", "name", "size", "share"]
SCHEMA = "key string, name string, size long, share double"


def plain_changes(before, after):
    sides = [defaultdict(Counter), defaultdict(Counter)]
    for side, rows in zip(sides, (before, after)):
        for row in rows:
            side[row[0]][row] += 1
    old, new = sides
    out = {}
    for key in {*old, *new}:
        a, b = old[key], new[key]
        if a == b:
            continue
        columns = None
        if a and b:
            columns = sorted(c for i, c in enumerate(COLUMNS) if Counter(r[i] for r in a.elements()) != Counter(r[i] for r in b.elements()))
        out[key] = ("inserted" if not a else "deleted" if not b else "changed", a.total(), b.total(), columns)
    return out


def test_changes_equal_plain_collections(spark):
    rng = random.Random(3)

    def version():
        return [(rng.choice([None, *"abcdefghij"]), rng.choice([None, "x", "null", ""]), rng.choice([None, 1, 2]), rng.choice([0.5, None]))
                for _ in range(30)]

    # Key k has the same values in each column, but in other rows.
    same = [("s", "x", 1, 0.1), ("s", "x", 1, 0.1), ("s", None, None, None)]
    before = version() + same + [("k", "x", 1, 0.5), ("k", "y", 2, 0.5), ("gone", None, None, None)]
    after = version() + same[::-1] + [("k", "x", 2, 0.5), ("k", "y", 1, 0.5), ("new", None, 1, None), ("new", None, 1, None)]
    old, new = (spark.createDataFrame(rows, SCHEMA) for rows in (before, after))
    found = {r[0]: tuple(r)[1:] for r in table_changes(old, new, "key").collect()}
    assert found == plain_changes(before, after)
    assert found["k"] == ("changed", 2, 2, []) and found["new"] == ("inserted", 0, 2, None) and "s" not in found
    back = {r[0]: tuple(r)[1:] for r in table_changes(new, old, "key").collect()}
    turned = {"inserted": "deleted", "deleted": "inserted", "changed": "changed"}
    assert back == {k: (turned[c], b, a, columns) for k, (c, a, b, columns) in found.items()}


def test_only_rows_of_changed_keys_are_moved_whole(spark):
    # Long made-up texts that no compression makes small.
    old = spark.range(3000).selectExpr("cast(id AS string) AS key", "concat_ws('', transform(sequence(1, 20), i -> md5(concat(id, '-', i)))) AS text")
    new = old.selectExpr("key", "if(key = '7', 'other', text) AS text")
    rows = rows_with_keys(old, new.where("text = 'other'"), "key")
    assert [r[0] for r in rows.collect()] == ["7"]
    assert "Exchange hashpartitioning(key" not in rows._jdf.queryExecution().executedPlan().toString()
    assert [tuple(r) for r in table_changes(old, new, "key").collect()] == [("7", "changed", 1, 1, ["text"])]
