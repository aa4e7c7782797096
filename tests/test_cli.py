import pytest

from txnrisk import cli
from txnrisk.plans.scores import RISK_SCORES
from txnrisk.plans.summaries import FRAUD_SUMMARY
from txnrisk.sources.schemas import TXNS
from txnrisk.sources.store import Store
from txnrisk.sources.tables import table_path

from .plain_results import assert_matches_reference


@pytest.fixture
def store(spark, tmp_path, awkward_bank):
    store_path = str(tmp_path / "store")
    assert cli.main(["create", store_path, "--input", awkward_bank]) == 0
    return store_path


def test_nightly_summary_matches_reference(spark, store, awkward_bank, tmp_path):
    assert (
        cli.main(
            [
                "nightly",
                store,
                awkward_bank,
                "--progress",
                f"{tmp_path}/p",
                "--at",
                "2025-07-15T02:00",
            ]
        )
        == 0
    )
    assert_matches_reference(
        Store.open(spark, store).read(FRAUD_SUMMARY),
        awkward_bank,
        "plans/nightly_summary",
    )


@pytest.mark.parametrize(
    ("command", "table", "statement"),
    [
        ("merge-accounts", "accounts", "plans/merged_accounts"),
        ("stream-queue", "live_queue", "streaming/live_queue"),
    ],
)
def test_job_output_is_queryable_with_sql(
    spark, store, awkward_bank, tmp_path, command, table, statement
):
    feed_paths = [
        table_path(awkward_bank, feed)
        for feed in (cli.BATCH_JOBS | cli.STREAMS)[command].feeds
    ]
    progress_args = ["--progress", f"{tmp_path}/p"] if command in cli.STREAMS else []
    assert cli.main([command, store, *feed_paths, *progress_args]) == 0
    assert (
        cli.main(
            ["sql", store, f"SELECT * FROM {table}", "--output", f"{tmp_path}/out"]
        )
        == 0
    )
    assert_matches_reference(
        spark.read.parquet(f"{tmp_path}/out"), awkward_bank, statement
    )


def test_failed_load_preserves_existing_store(spark, store, tmp_path):
    assert cli.main(["create", store, "--input", f"{tmp_path}/nothing"]) == 1
    assert not Store.open(spark, store).read(TXNS).isEmpty()


def test_rejects_nonexistent_store(spark, tmp_path, capsys):
    assert cli.main(["scan", f"{tmp_path}/typo"]) == 1
    assert "there is no store" in capsys.readouterr().err


def test_query_prints_results(spark, awkward_bank, capsys):
    assert cli.main(["query", "fraud_by_merchant_category", awkward_bank]) == 0
    assert "gambling" in capsys.readouterr().out


def test_rejects_invalid_and_missing_inputs(
    spark, store, awkward_bank, tmp_path, capsys
):
    assert cli.main(["load-payments", store, f"{awkward_bank}/accounts.parquet"]) == 1
    assert "is no txn_feed" in capsys.readouterr().err
    assert cli.main(["insert", store, "txns", f"{awkward_bank}/txn_feed.parquet"]) == 1
    assert "txns has no column" in capsys.readouterr().err
    assert (
        cli.main(
            ["stream-audit", store, f"{tmp_path}/typo", "--progress", f"{tmp_path}/p"]
        )
        == 1
    )
    assert Store.open(spark, store).snapshot().version == 1


def test_rules_file_overrides_default_policy(spark, store, tmp_path):
    rules_path = tmp_path / "policy.toml"
    rules_path.write_text(
        "velocity_span = {days = 900}\nvelocity_max_count = 0\nvelocity_points = 77"
    )
    assert cli.main(["store-scores", store, "--rules", str(rules_path)]) == 0
    assert (
        Store.open(spark, store)
        .read(RISK_SCORES)
        .agg({"total_risk_score": "min"})
        .first()[0]
        == 77
    )


@pytest.mark.parametrize(
    "text",
    ["velocity_span = 10", "velocity_points = -1", "round_unit = 0", "speed = 3"],
)
def test_rejects_invalid_rules_file(tmp_path, capsys, text):
    rules_path = tmp_path / "policy.toml"
    rules_path.write_text(text)
    with pytest.raises(SystemExit):
        cli.main(["scan", "anywhere", "--rules", str(rules_path)])
    assert text.split()[0] in capsys.readouterr().err
