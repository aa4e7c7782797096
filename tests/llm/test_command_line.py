import pytest

from txnrisk.llm.__main__ import main


def test_writes_query_result_to_new_directory(spark, data_root, tmp_path):
    main(["token_counts", f"{data_root}/sf0.001", str(tmp_path / "counts")])
    assert (
        spark.read.parquet(str(tmp_path / "counts")).filter("n_tokens > 0").count()
        == 200
    )


def test_rejects_unknown_query_and_lists_valid_choices(capsys):
    with pytest.raises(SystemExit):
        main(["nothing", "in", "out"])
    assert "quality_scores" in capsys.readouterr().err
