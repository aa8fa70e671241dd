from tests.support import collect_sorted_rows
from tillhouse.session import with_session_conf


def test_job_conf_does_not_leak_into_shared_session(spark, many_partitions):
    original_conf = spark.conf.getAll
    df = with_session_conf(spark.range(10), {"spark.sql.shuffle.partitions": 3})
    distinct_df = df.selectExpr("id % 5").distinct()
    assert (
        distinct_df.rdd.getNumPartitions() == 3
        and len(collect_sorted_rows(distinct_df)) == 5
    )
    assert spark.conf.getAll == original_conf
