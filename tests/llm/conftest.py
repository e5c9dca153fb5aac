import pytest
from pyspark.sql.readwriter import DataFrameWriter


@pytest.fixture
def plans(configure, monkeypatch, capsys):
    """Provide a function that returns the physical plans of all Parquet writes so far and a DataFrame as one string."""
    configure(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.maxMetadataStringLength": "1000",
        }
    )
    original_parquet = DataFrameWriter.parquet

    def explain_and_write(writer, path):
        writer._df.explain()
        original_parquet(writer, path)

    def capture_plans(result_df):
        result_df.explain()
        return capsys.readouterr().out

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    return capture_plans
