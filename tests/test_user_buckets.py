"""Copying buckets between tables of one layout."""

from sessionmart.sources.user_buckets import UserTable


def test_copied_buckets_hold_the_same_rows(spark, tmp_path):
    rows = spark.createDataFrame([("app", user, user * 10) for user in range(50)] + [("web", 1, 7)], "project string, user_id long, id long")
    source, target = (UserTable(spark, f"{tmp_path}/{name}", 3, rows.schema) for name in ("source", "target"))
    source.replace(rows, source.buckets_of(rows))
    app = {bucket for bucket in source.buckets_of(rows) if bucket[0] == "app"}
    target.copy(source, app)
    assert sorted(target.read().collect()) == sorted(source.read(app).collect()) and target.read().count() == 50
    plan = source._stored(app)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan


def test_rows_that_stay_are_stored_beside_new_ones_without_a_shuffle(spark, tmp_path):
    schema = "project string, user_id long, id long"
    old = spark.createDataFrame([("app", user, user) for user in range(50)] + [("web", 1, 7), (None, 2, 8)], schema)
    new = spark.createDataFrame([("app", 3, 100), ("", 4, 101)], schema)
    source, target = (UserTable(spark, f"{tmp_path}/{name}", 3, old.schema) for name in ("source", "target"))
    buckets = source.buckets_of(old.union(new))
    source.replace(old, buckets)
    kept = source.read(buckets).where("id % 2 = 1")
    target.replace(new, buckets, as_they_lie=kept)
    stayed = [("app", user, user) for user in range(1, 50, 2)] + [("web", 1, 7)]
    order = lambda row: (row[0] or "", row[2])
    assert sorted(map(tuple, target.read().collect()), key=order) == sorted([*stayed, ("app", 3, 100), ("", 4, 101)], key=order)
    # The written files of kept rows come from the reading tasks.
    assert "Exchange" not in target._in_folders(kept)._jdf.queryExecution().executedPlan().toString()
