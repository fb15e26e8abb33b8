from stayledger.plans import runs
from stayledger.session import run_folder


def test_a_run_is_reused_only_over_unchanged_input(spark):
    source, made = run_folder(spark, "test_runs"), []

    def job():
        return runs.run_once(spark, "test_job", source, made.append)

    spark.range(5).write.parquet(f"{source}/t.parquet")
    first = job()
    assert job() == first and made == [first]
    spark.range(5, 7).write.mode("append").parquet(f"{source}/t.parquet")
    second = job()
    assert second != first and job() == second and made == [first, second]
