from acrewatch.plans import harvest
from acrewatch.session import session_settings
from tests.support import (
    county,
    record,
    response,
    collect_sorted_rows,
    site,
    square,
    write_inputs,
)


def test_small_response_files_are_packed_into_fewer_tasks(spark, tmp_path):
    tables_dir = write_inputs(
        tmp_path / "tables",
        sites=[site(1)],
        boundaries=[county(1, [square(9.5, 49.5)])],
    )
    sc = spark.sparkContext
    responses_dir = tmp_path / "saved" / "yield_responses"
    num_files = 40 * sc.defaultParallelism
    responses_dir.mkdir(parents=True)
    # These responses are synthetic.
    for response_id in range(1, num_files + 1):
        (responses_dir / f"{response_id}.json").write_text(
            response(response_id, [record(str(response_id))])["payload"]
        )

    settings = {
        f"spark.acrewatch.substitute.{name}": tables_dir
        for name in ("sites", "boundaries")
    }
    tracker = sc.statusTracker()
    previous_job_ids = set(tracker.getJobIdsForGroup())
    with session_settings(
        spark, settings | {"spark.sql.files.maxPartitionBytes": "8m"}
    ):
        assert collect_sorted_rows(
            harvest.site_crop_statistics(spark, str(responses_dir.parent)), "value"
        ) == [(num_files,)]
    jobs = [
        tracker.getJobInfo(job_id)
        for job_id in set(tracker.getJobIdsForGroup()) - previous_job_ids
    ]
    stages = filter(
        None,
        (tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds),
    )
    assert max(stage.numTasks for stage in stages) < num_files / 4
