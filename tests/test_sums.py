"""Arrays of many partitions are added up by few tasks."""

import numpy as np

from folio.llm.sums import add_up


def test_many_partitions_are_added_up_by_few_tasks(spark):
    def total(batches):
        ids = np.concatenate([np.zeros(0), *(b["id"].to_numpy() for b in batches)])
        return np.array([ids.sum(), len(ids), 1.0])

    context, parts = spark.sparkContext, 60
    context.setJobGroup("sums", "adding up")
    try:
        got = add_up(spark.range(1000).repartition(parts, "id").select("id"), total, np.zeros(3))
        status = context.statusTracker()
        # The last stages add up the arrays; the first one spreads the rows.
        stages = [status.getStageInfo(s) for j in status.getJobIdsForGroup("sums") for s in status.getJobInfo(j).stageIds]
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    assert got.tolist() == [499_500, 1000, parts]
    assert max(s.numTasks for s in stages if s) <= 2 * context.defaultParallelism
