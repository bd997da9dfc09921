from conftest import assert_same, duck

from changeflow.plans.snapshot_merge import daily_snapshot_merge, merge_position_order
from changeflow.plans.snapshot_merge_sql import DAILY_SNAPSHOT_MERGE_SQL, POSITION_ORDER_MERGE_SQL


def test_daily_merge_matches_sql(spark, sf_dir):
    out = daily_snapshot_merge(spark, sf_dir)
    assert out.columns[-1] == "dt" and dict(out.dtypes)["create_time"] == "timestamp_ntz"
    assert_same(out, duck(sf_dir), DAILY_SNAPSHOT_MERGE_SQL)


def test_position_order_merge_matches_sql(spark, sf_dir):
    assert_same(merge_position_order(spark, sf_dir), duck(sf_dir), POSITION_ORDER_MERGE_SQL)


def test_backfill_matches_day_by_day_sql(spark, data_root):
    import os
    from conftest import rows_of, sql_rows
    from changeflow.plans.snapshot_merge import backfill_daily_snapshots
    from changeflow.plans.snapshot_merge_sql import backfill_day_sql
    data_dir = os.path.join(data_root, "odd")
    con = duck(data_dir)
    con.execute("CREATE TABLE prev AS SELECT * EXCLUDE (dt) FROM package_snapshot WHERE dt = '2024-03-02'")
    want = []
    for i in range(3, 10):
        day = f"2024-03-{i:02d}"
        con.execute(f"CREATE TABLE next AS {backfill_day_sql(day)}")
        want += sql_rows(con, "SELECT * FROM next")
        con.execute("DROP TABLE prev")
        con.execute("CREATE TABLE prev AS SELECT * EXCLUDE (dt) FROM next")
        con.execute("DROP TABLE next")
    got = rows_of(backfill_daily_snapshots(spark, data_dir))
    assert len(got) == len(want) and got == sorted(want, key=repr)


def test_merge_from_compaction_equals_merge_from_log(spark, data_root):
    import os
    from changeflow.plans.snapshot_merge import merge_from_compaction
    data_dir = os.path.join(data_root, "odd")
    assert_same(merge_from_compaction(spark, data_dir), duck(data_dir), DAILY_SNAPSHOT_MERGE_SQL)


def test_backfill_reruns_from_a_published_day(spark, data_root, scratch):
    import os
    from conftest import rows_of
    from pyspark.sql import functions as F
    from changeflow.plans.snapshot_merge import backfill_daily_snapshots
    data_dir = os.path.join(data_root, "odd")
    root = os.path.join(scratch, "chain")
    full = rows_of(backfill_daily_snapshots(spark, data_dir, table_root=root))
    later = rows_of(backfill_daily_snapshots(spark, data_dir, start_dt="2024-03-05", first_dt="2024-03-06",
                                             table_root=root))
    assert later == [r for r in full if r[-1] >= "2024-03-06"]


def test_land_and_merge_equals_position_order_merge(spark, data_root, scratch):
    import os
    from changeflow.plans.landing_merge import land_and_merge
    from changeflow.plans.snapshot_merge_sql import POSITION_ORDER_MERGE_SQL
    for folder in ("sf0.01", "odd"):
        data_dir = os.path.join(data_root, folder)
        out = land_and_merge(spark, data_dir, out_root=os.path.join(scratch, folder))
        assert_same(out, duck(data_dir), POSITION_ORDER_MERGE_SQL)
