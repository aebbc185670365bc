from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException

from tagwarden import DataFolder
from tagwarden.llm.__main__ import main
from tests.support import assert_same_rows


def test_job_writes_one_row_per_document_and_does_not_overwrite_output(
    spark, small_tables, tmp_path
):
    args = [
        "quality_scores",
        f"--data={small_tables}",
        f"--output={tmp_path / 'scores'}",
    ]
    main(args)
    with pytest.raises(AnalysisException, match="already exists"):
        main(args)
    expected_ids = (
        DataFolder(spark, str(small_tables))
        .read("documents")
        .select("doc_id")
        .collect()
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "scores")).select("doc_id"), expected_ids
    )
