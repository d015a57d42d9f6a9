import pytest

from factorloom.llm.__main__ import JOBS, main
from tests.llm.corpora import read_rows


def test_jobs_are_listed_and_run_by_name(spark, small_dir, tmp_path, capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(job.__name__ in help_text for job in JOBS)
    main(["page_texts", small_dir, f"{tmp_path}/texts"])
    assert spark.read.parquet(f"{tmp_path}/texts").count() == len(
        read_rows(small_dir, "pages")
    )
