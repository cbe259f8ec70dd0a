"""End-to-end CLI tests, from argument parsing to written output."""

import json
import shutil

import pytest

from clickglow.cli import main
from clickglow.jobs import all_jobs
from clickglow.sinks.table_store import TableStore
from clickglow.sinks.tables import VersionedTable

RECOMMEND_COMMAND = (
    "recommend --catalog c --quarantine q --checkpoint k --topic folder:in"
)


def test_list_describes_every_job(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(all_jobs())
    assert all(line.endswith(".") for line in lines)


def test_run_forwards_scoring_options(spark, rough, tmp_path):
    options = f"--weights view=3 --default-weight 2 --result {tmp_path}/result"
    main(f"run event_weights --data {rough.dir} {options}".split())
    weights_df = spark.read.parquet(f"{tmp_path}/result").select("weight").distinct()
    assert {row.weight for row in weights_df.collect()} == {2.0, 3.0}


def test_publish_ingest_and_recommend_end_to_end(spark, rough, tmp_path):
    (tmp_path / "clicks").mkdir()
    shutil.copy(f"{rough.dir}/shop_events.parquet", tmp_path / "clicks")
    stream_args = (
        f"--topic folder:{tmp_path}/topic --checkpoint {tmp_path}/checkpoint --once"
    )
    main(f"publish --events {tmp_path}/clicks {stream_args}".split())

    main(f"ingest --table {tmp_path}/landed {stream_args}".split())
    ingested_df = spark.read.parquet(f"{tmp_path}/landed").filter(
        "destination = 'events'"
    )
    assert ingested_df.count() == rough.value("SELECT count(user_id) FROM shop_events")

    main(f"account --ledger {tmp_path}/ledger {stream_args}".split())
    ledger = VersionedTable(spark, f"{tmp_path}/ledger").read().collect()
    assert sum(row.messages for row in ledger) == rough.value(
        "SELECT count(*) FROM shop_events"
    )
    assert {(row.first_offset, row.missing_offsets) for row in ledger} == {(0, 0)}

    main(
        f"recommend {stream_args} --timing event_clock --top-n 3 --store-table {tmp_path}/store "
        f"--catalog {rough.dir}/product_catalog.parquet --quarantine {tmp_path}/quarantine "
        f"--saved-state {rough.dir}/affinity_state.parquet".split()
    )
    guest_df = (
        TableStore(spark, f"{tmp_path}/store")
        .entries(now_ms=0)
        .filter("user_id = 'guest'")
    )
    assert sorted(row.rank for row in guest_df.collect()) == [1, 2, 3]

    main(
        f"save-state --checkpoint {tmp_path}/checkpoint --saved-state {tmp_path}/saved".split()
    )
    saved_state = (
        spark.read.parquet(f"{tmp_path}/saved").filter("user_id = 'guest'").first()
    )
    served_products = [row.product_id for row in guest_df.orderBy("rank").collect()]
    assert list(json.loads(saved_state.payload))[:3] == served_products


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        ("run no_such_job --data d", "invalid choice"),
        ("run top_n --data d --half-life-s 0", "half_life_s must be"),
        ("run top_n --data d --ttl-s 5", "takes no serving options"),
        (
            f"{RECOMMEND_COMMAND} --store-table s --write-mode sometimes",
            "invalid choice",
        ),
        (f"{RECOMMEND_COMMAND} --store-table s --once", "never end"),
        (f"{RECOMMEND_COMMAND} --store-client unittest.mock:MagicMock", "needs a host"),
        (
            f"{RECOMMEND_COMMAND} --store-client json:Missing --host h",
            "no such store client",
        ),
        (
            "ingest --table t --checkpoint k --topic kafka:clicks",
            "kafka.bootstrap.servers",
        ),
    ],
)
def test_invalid_arguments_fail_fast(capsys, arguments, complaint):
    with pytest.raises(SystemExit):
        main(arguments.split())
    assert complaint in capsys.readouterr().err
