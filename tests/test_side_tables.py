"""Test that each micro-batch joins against the current version of a lookup table."""

import pytest

from tests.streams import TopicLog, wait_for_stream, delete_last_commit
from tests.support import feed, collect_sorted_rows
from tillhouse.streaming.departments import add_departments, publish_directory


@pytest.mark.parametrize("broadcast_bytes", [2**20, -1], ids=["broadcast", "shuffled"])
def test_new_lookup_version_applies_only_to_later_batches(
    spark, tmp_path, configure, job_log, broadcast_bytes
):
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_bytes)
    configure("spark.sql.shuffle.partitions", 2)
    log = TopicLog(tmp_path / "log", "staff")
    lookup_path = str(tmp_path / "staff directory")
    job = add_departments(log.read(spark), lookup_path, str(tmp_path / "job"))

    def publish(*lines):
        return publish_directory(
            feed(spark, ["header", *lines]), lookup_path, f"{tmp_path}/rejects"
        )

    def send(*payloads):
        log.append((0, 0, payload) for payload in payloads)
        wait_for_stream(query)

    query = job.start("50 milliseconds")
    try:
        send("1|early|5")
        assert (
            publish("1|Al|sales|1|1", "1|Al|stores|1|1", "2|Bo||1|1", "3|Cy|x|unpaid|1")
            == 1
        )
        send("1|a|5", "1|a|5", "2|b|6", "3|c|7", "junk", None)
        assert publish("3|Cy|kitchen|1|1") == 2
        send("1|a|8", "3|c|9")
    finally:
        query.stop()

    # Simulate a crash so the last batch is replayed after an empty lookup version is published.
    delete_last_commit(tmp_path / "job")
    assert publish() == 3
    log.append([(0, 0, "3|c|10")])
    assert collect_sorted_rows(
        job.run().select("offset_no", "empid", "edition", "dept")
    ) == [
        (0, 1, None, None),
        (1, 1, 1, "stores"),
        (2, 1, 1, "stores"),
        (3, 2, 1, ""),
        (4, 3, 1, None),
        (7, 1, 2, None),
        (8, 3, 2, "kitchen"),
        (9, 3, 3, None),
    ]
    assert (
        "added 2 rows to rejects" in job_log.text
        and "set aside 1 rejected" in job_log.text
    )
