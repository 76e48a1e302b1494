"""End-to-end CLI tests, from the settings file to the printed output."""

from pathlib import Path

import pytest

from tests.building import write_export, write_parquet_rows
from tests.comparing import rows, values
from tests.small_shop import ROWS
from tillback.cli import SECRET_ENV_VAR, main
from tillback.queries.catalog import all_queries

SETTINGS_TOML = """
enabled = true
purge_enabled = true

[[scopes]]
shop_ids = [1, 2]
voucher_enabled = true
percent = 12.5
valid_days = 3

[links]
order = "{shop_url}/checkout"
"""


@pytest.fixture
def tillback(spark, capsys):
    def run_cli(command_line):
        main(command_line.split(), spark)
        return capsys.readouterr().out.replace(" ", "")

    return run_cli


def test_daily_workflow_end_to_end(tillback, store, tmp_path, monkeypatch):
    # The secret is a dummy value for this test.
    monkeypatch.setenv(SECRET_ENV_VAR, "salt")
    (tmp_path / "settings.toml").write_text(SETTINGS_TOML)
    tillback(
        f"load --input {write_export(tmp_path / 'export', ROWS)} --store {tmp_path}/snapshot"
    )
    path_args = f"--input {tmp_path}/snapshot --store {store.root}"
    shop_args = f"{path_args} --now 2024-01-31T12:00"
    campaign_args = f"{shop_args} --settings {tmp_path}/settings.toml"

    assert tillback(f"preview {campaign_args}") == "7\n"
    summary = tillback(f"run {campaign_args}")
    assert "|message_added|6|" in summary and "|voucher_deleted|2|" in summary
    assert "finishedbefore" in tillback(f"run {campaign_args}")
    assert "|2024-01-31|1|6|0|0.00|" in tillback(f"report {shop_args}")

    assert "voucher_added6" in tillback(
        f"export {path_args} --run-id 2024-01-31 --target {tmp_path}"
    )

    tillback(f"archive --store {store.root} --now 2024-06-01")
    tillback(f"compact --store {store.root} --table outbox")
    assert tillback(f"preview {campaign_args}") == "3\n"
    assert "|2024-01-31|1|6|0|0.00|inserted|" in tillback(f"refresh {shop_args}")


def test_updates_snapshot_from_csv_and_change_feed(tillback, store, tmp_path):
    # The customer records are synthetic.
    lines = [
        "id_customer,firstname,lastname,email,active,optin",
        "1,A,,a@b,true,",
        "2,B,,b,,true",
    ]
    (tmp_path / "customers.csv").write_bytes("\r\n".join(lines).encode())
    tillback(f"customers --csv {tmp_path}/customers.csv --crlf --store {store.root}")
    assert rows(store.read("shop_customer")) == [(1, "A", None, "a@b", True, None)]
    assert values(store.read("shop_customer_quarantine"), "status") == ["bad_email"]

    day = "2024-01-30"
    rows_by_table = {
        "cart": [(1,)],
        "cart_event": [(1, 2, 1, 1, 1, day, "update", day, day)],
    }
    tillback(
        f"merge --input {write_export(tmp_path / 'export', rows_by_table)} --store {store.root}"
    )
    assert rows(store.read("cart"), "id_cart", "outcome") == [
        (1, "kept"),
        (2, "inserted"),
    ]


def test_processes_delivery_reports_and_privacy_requests(tillback, store, tmp_path):
    reports = [(1, 8, "bounced", "2024-02-01", "c1@mail.example", 550)]
    requests = [(1, 2, "erase"), (2, 2, "access")]
    rows_by_table = ROWS | {"mail_delivery": reports, "privacy_request": requests}
    input_arg = f"--input {write_export(tmp_path / 'export', rows_by_table)}"
    (tmp_path / "on.toml").write_text("enabled = true")
    tillback(
        f"run {input_arg} --store {store.root} --now 2024-01-31 --settings {tmp_path}/on.toml"
    )

    assert "|bounced|1|" in tillback(f"deliveries {input_arg} --store {store.root}")
    assert values(store.read("blocked_addresses"), "address") == ["c1@mail.example"]
    tillback(f"access {input_arg} --target {tmp_path}/copies")
    assert any("First2" in file.read_text() for file in tmp_path.glob("copies/part-*"))
    assert "outbox/store_version=1/" in tillback(
        f"erase {input_arg} --store {store.root}"
    )
    assert values(store.read("outbox").filter("to_name IS NULL"), "id_customer") == [2]


def test_queries_md_matches_query_docstrings():
    queries_md = (Path(__file__).parents[1] / "QUERIES.md").read_text()
    for name, query in all_queries().items():
        assert f"| `{name}` | {query.__doc__.splitlines()[0]} |" in queries_md


def test_query_accepts_now_option_and_writes_output(spark, tillback, tmp_path):
    export_dir = write_export(tmp_path / "export", ROWS)
    tillback(
        f"query carts_recent --input {export_dir} --now 2024-02-07 --output {tmp_path}/out"
    )
    assert values(spark.read.parquet(f"{tmp_path}/out"), "id_cart") == [4, 5]
    with pytest.raises(SystemExit, match="does not take --now"):
        tillback(f"query html_escape --input {export_dir} --now 2024-02-07")


@pytest.mark.parametrize(
    "job, stored, column, expected",
    [
        ("ingest", "cart_event", "id_event", [1]),
        ("carts", "cart_state", "updates", [1]),
        ("conversion", "live_conversion", "nb_used", [0, 1, 2, 2]),
        ("recovered", "message_outcomes", "id_log_email", [1, 2, 3, 5, 6]),
    ],
)
def test_follow_streams_inbox_files_to_store(
    tillback, store, tmp_path, job, stored, column, expected
):
    day = "2024-01-30"
    rows_by_table = {
        **ROWS,
        "cart_event": [(1, 1, 1, 1, 1, day, "update", day, "2025-01-01")] * 2,
    }
    for name, table_rows in rows_by_table.items():
        write_parquet_rows(tmp_path / "inbox" / name / "1.parquet", name, table_rows)
    export_dir = write_export(tmp_path / "export", ROWS)
    tillback(
        f"follow {job} --inbox {tmp_path}/inbox --store {store.root} --input {export_dir}"
    )
    assert values(store.read(stored), column) == expected
