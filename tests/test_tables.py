"""Tables with repeated rows."""

import pytest

from stayledger.sources.tables import without_copies


@pytest.fixture
def services(spark):
    rows = [(i, f"service {i}") for i in range(2000)] + [(5, "service 5"), (None, "a"), (None, "a")]
    return spark.createDataFrame(rows, "service_id long, description string")


def test_each_key_stays_once(services):
    kept = [r.service_id for r in without_copies(services, "service_id").collect()]
    assert sorted(k for k in kept if k is not None) == list(range(2000)) and kept.count(None) == 1


def test_rows_of_single_keys_are_not_shuffled(spark, services, tmp_path):
    services.write.parquet(str(tmp_path / "rows"))
    kept = without_copies(spark.read.parquet(str(tmp_path / "rows")), "service_id")
    single = kept._jdf.queryExecution().optimizedPlan().children().head().toString()
    assert "Aggregate" not in single and "LeftAnti" in single
