import pandas as pd

from cohortwise.llm.__main__ import main
from tests.support import get_current_version_path, data_folder


def test_cli_runs_job_and_writes_output(spark, tmp_path):
    source = data_folder("sf0.001")
    main(["quality_scores", "--input", source, "--output", str(tmp_path)])
    output_df = pd.read_parquet(
        get_current_version_path(tmp_path / "quality_scores.parquet")
    )
    assert sorted(output_df.doc_id) == sorted(
        pd.read_parquet(f"{source}/documents.parquet").doc_id
    )
