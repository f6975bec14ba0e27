"""Card rows without a match."""

from crease.operators.quality import orphan_card_rows


def test_orphans_are_counted_without_a_join(spark):
    def ids(*values):
        return spark.createDataFrame([(v,) for v in values], "match_id string")

    found = orphan_card_rows({"batting": ids("1", "2", "2", None), "bowling": ids("3", "1", None, None)}, ids("1", "1", "4", None))
    assert sorted(map(tuple, found.collect()), key=str) == sorted(
        [("batting", "2", 2), ("batting", None, 1), ("bowling", "3", 1), ("bowling", None, 2)], key=str)
    assert "Join" not in found._jdf.queryExecution().executedPlan().toString()
