"""Tests for the shuffle and storage costs of import and erasure. Customers and malformed lines are synthetic."""

import bz2
import gzip

import pytest
from pyspark.sql.functions import col

from tallylake import DEFAULT_RULES, Lake
from tallylake.operators.key_screen import KeyBloomFilter
from tallylake.operators.sizing import BROADCAST_BYTES, SMALL_INPUT_BYTES
from tallylake.plans.erasure import erase_customers
from tallylake.plans.event_import import import_events, import_silver
from tallylake.sources import bronze, silver
from tests.support import (
    KEY,
    START,
    event,
    frame,
    local_path,
    object_key,
    settings,
    values,
)


@pytest.fixture
def requests(spark):
    return frame(
        "erasure_requests",
        [{"erasureId": 1, "customerId": "leaver", "requestedAt": START}],
    )


def test_imported_bronze_stays_compressed_and_is_erased_without_a_copy_or_shuffle(
    lake, requests, monkeypatch
):
    events = [
        event(n, f"t{n}", customerId="stayer" if n else "leaver") for n in range(200)
    ]
    import_events(frame("transaction_events", events), lake, DEFAULT_RULES, KEY)
    for func_name in ("read_paths", "write_line_files"):
        monkeypatch.setattr(
            bronze,
            func_name,
            lambda *_: pytest.fail("the lines that stay were copied or shuffled"),
        )
    assert erase_customers(requests, lake, KEY).deleted_rows["bronze"] == 1
    [(line_count, stored_bytes)] = values(
        lake.bronze.inventory(), "lineCount", "byteCount"
    )
    assert line_count == 199
    assert 4 * stored_bytes < sum(map(len, values(lake.bronze.read(), "line")))


def test_initial_import_writes_one_silver_file_per_day_without_shuffling_pseudonyms(
    lake, monkeypatch
):
    events = [
        event(n, f"t{n % 150}", occurredAt=f"2024-03-0{1 + n % 3}") for n in range(200)
    ]
    with monkeypatch.context() as patch:
        patch.setattr(
            silver,
            "gather_partitions",
            lambda *_: pytest.fail("pseudonymised rows were shuffled"),
        )
        import_silver(frame("transaction_events", []), lake, DEFAULT_RULES, KEY)
        assert (lake.silver.versions.current().number, lake.silver.superseded()) == (
            0,
            [],
        )
        import_silver(
            frame("transaction_events", events[:100]), lake, DEFAULT_RULES, KEY, "first"
        )
    assert len(lake.silver.read().inputFiles()) == 3
    assert lake.silver.changes_since(0) == silver.Changes(
        1, ["2024-03-01", "2024-03-02", "2024-03-03"], True
    )
    import_silver(
        frame("transaction_events", events), lake, DEFAULT_RULES, KEY, "second"
    )
    assert [lake.silver.read(batch).count() for batch in ("first", "second", None)] == [
        100,
        50,
        150,
    ]


def test_delete_lines_preserves_remaining_bytes_and_order_across_codecs(lake):
    retained = b'z\r\n\n{"cut\n\xff\xfe\nz\r\na\n'
    root = local_path(lake.bronze.events_folder()).parent
    content = b"\xef\xbb\xbfgone\n" + retained + b"gone"
    files = {
        "a.json": content,
        "a b.gz": gzip.compress(content),
        "a.bz2": bz2.compress(content),
        "all": b"gone\n",
    }
    paths = [
        root / object_key(f"2024-03-1{day}", name) for day, name in enumerate(files)
    ]
    for path in paths:
        path.parent.mkdir(parents=True)
        path.write_bytes(files[path.name])
    lake.bronze.delete_lines(lake.bronze.read_located().filter(col("line") == "gone"))
    [plain], [gzipped], [decompressed], emptied = (
        [file.read_bytes() for file in path.parent.iterdir()] for path in paths
    )
    assert (plain, gzip.decompress(gzipped), decompressed, emptied) == (
        retained,
        retained,
        retained,
        [],
    )


def test_bloom_filter_flags_all_duplicate_keys_with_few_false_positives(spark):
    df = spark.range(11_000).select(
        (col("id") % 10_000).alias("block"), col("id").alias("words")
    )
    candidate_rows, unique_rows = map(
        values, KeyBloomFilter(df, ["block"], min_rows=2).split(df)
    )
    assert sorted(candidate_rows + unique_rows) == values(df)
    assert min(unique_rows)[0] >= 1000 and len(candidate_rows) < 2200


def test_bloom_filter_plans_match_default_plans_in_every_layer(
    spark, requests, tmp_path
):
    ids = [None, "", *(f"t{n % 700}" for n in range(1000))]
    events = [
        event(
            n,
            transaction_id,
            customerId="stayer" if n % 3 else "leaver",
            occurredAt=f"2024-03-0{n % 4}",
        )
        for n, transaction_id in enumerate(ids, start=1)
    ]

    def import_and_erase(lake_name: str) -> list:
        lake = Lake(spark, tmp_path / lake_name)
        import_events(frame("transaction_events", events), lake, DEFAULT_RULES, KEY)
        deleted_counts = erase_customers(requests, lake, KEY).deleted_rows
        tables = (
            lake.raw,
            lake.imported_identifiers,
            lake.errors,
            lake.bronze,
            lake.silver,
        )
        return [
            deleted_counts,
            *(values(table.read()) for table in tables),
            values(lake.gold.account_days()),
        ]

    # A Bloom filter this small produces many false positives, which must not be deleted.
    with settings(spark, {BROADCAST_BYTES: 250, SMALL_INPUT_BYTES: 0}):
        bloom_result = import_and_erase("screened")
    assert bloom_result == import_and_erase("plain")
