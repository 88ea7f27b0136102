import pyarrow as pa
import pytest
from reelwright.runtime import parking


@pytest.mark.parametrize("is_mounted", [True, False])
def test_restores_offloaded_columns_for_reordered_duplicate_and_null_rows(
    spark, monkeypatch, configure, is_mounted
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    monkeypatch.setattr(parking, "_FILE_BYTES", 500)
    if not is_mounted:
        monkeypatch.setattr(parking, "mounted_path", lambda uri: None)
    df = spark.range(0, 90, numPartitions=3).selectExpr(
        "id", "sequence(0, id % 4) AS run", "string(id) AS name"
    )
    offloaded_df, loader = parking.offload_columns(df, "run", "name")
    assert (offloaded_df.dtypes[1] == ("parked", "bigint")) == is_mounted

    row_ids = [89, 0, None, 41, 0, 13]
    offloaded_table = offloaded_df.toArrow().sort_by("id")
    assert loader.restore(offloaded_table.take(row_ids)).to_pydict() == {
        "id": row_ids,
        "run": [
            None if row_id is None else list(range(row_id % 4 + 1))
            for row_id in row_ids
        ],
        "name": [None if row_id is None else str(row_id) for row_id in row_ids],
    }
    assert loader(offloaded_table["parked"].take(pa.nulls(2, pa.int64())))[
        "run"
    ].to_pylist() == [None, None]
