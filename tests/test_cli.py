import pytest

from basketry.cli import main
from basketry.plans.ingest import export_tables
from basketry.plans.warehouse import Warehouse
from basketry.streaming.follower import Follower
from tests.expected import rows
from tests.shops import item_log, order, promo, write_shop

FIRST, LATE, SECOND = (
    order(f"o{day}", f"2023-05-0{day} 10:00:00", [("a", day)]) for day in (1, 2, 3)
)
CATALOG = {
    "logs": [item_log("a", "2023-01-01 00:00:00", 5)],
    "promos": [promo("a", "2023-01-01", "2023-01-02")],
}


@pytest.fixture
def landing(tmp_path):
    return tmp_path / "landing"


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


def run(*args: str, **options) -> int:
    return main([*args, *(f"--{name}={value}" for name, value in options.items())])


def test_build_load_repair_and_report_end_to_end(spark, tmp_path, landing, warehouse):
    def run_and_get_units_sold(command: str, orders: list) -> int:
        write_shop(landing, orders, **CATALOG)
        assert run(command, landing=landing, warehouse=warehouse.folder) == 0
        assert (
            run(
                "run",
                "category_ranking",
                source=warehouse.folder,
                output=tmp_path / command,
            )
            == 0
        )
        return spark.read.parquet(str(tmp_path / command)).first().total_units_sold

    assert run_and_get_units_sold("build", [SECOND]) == 3
    assert run_and_get_units_sold("load", [SECOND, LATE]) == 3
    assert run_and_get_units_sold("repair", [SECOND, LATE]) == 5
    assert run("test", source=warehouse.folder) == 0
    write_shop(landing, [SECOND, LATE, LATE], **CATALOG)
    assert run("test", source=warehouse.folder) == 1


def test_parameters_are_passed_to_analysis(spark, tmp_path, landing):
    source = write_shop(landing, [FIRST, LATE, SECOND], **CATALOG)
    periods_arg = "--set=periods=early::2023-05-02,rest:2023-05-02"
    assert (
        run(
            "run",
            "period_business_report",
            periods_arg,
            source=source,
            output=tmp_path / "out",
        )
        == 0
    )
    assert rows(spark.read.parquet(str(tmp_path / "out")), "period", "units_sold") == [
        ("early", 1),
        ("rest", 5),
    ]
    for setting, expected_error in [
        ("from=2023-05-01", "it has: start, end"),
        ("start=May", "Cannot read"),
    ]:
        with pytest.raises(SystemExit, match=expected_error):
            run("run", "revenue_monthly", source=source, set=setting)


def test_ingest_and_follow_commands_load_export_files(landing, warehouse):
    landing.mkdir()
    # Synthetic export file.
    (landing / "may.csv").write_text("2023-05-01 10:00:00 Z,k,ann,1200,1,3,9.90,[]\n")
    assert run("ingest", exports=landing, warehouse=warehouse.folder) == 0
    assert (
        run("follow", "exported_orders", inbox=landing, warehouse=warehouse.folder) == 0
    )
    for table in (
        export_tables(warehouse)[0],
        Follower(warehouse).table("exported_orders"),
    ):
        assert rows(table.read(), "file_name", "total_basket_value") == [
            ("may.csv", 9.9)
        ]


def test_list_command_prints_analysis_descriptions(capsys):
    assert run("list") == 0
    assert "What couriers were paid each day." in capsys.readouterr().out
