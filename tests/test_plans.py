"""Tests for the physical plan properties that the jobs rely on at scale."""

import io
import re
from contextlib import redirect_stdout

import pytest
from tallylake.operators.sizing import BROADCAST_BYTES, SMALL_INPUT_BYTES
from tallylake.operators.store_joins import semi_join_stored, anti_join_stored
from tallylake.queries import gold, ingest
from tallylake.sources.inputs import read_for_parsing
from tests.support import (
    SECRET,
    frame,
    payload,
    settings,
    transaction,
    values,
    write_tables,
)


def explain_plan(df, mode: str = "simple") -> str:
    untruncated_metadata = settings(
        df.sparkSession, {"spark.sql.maxMetadataStringLength": 1000}
    )
    with untruncated_metadata, redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def test_report_prunes_columns_deduplicates_before_shuffle_and_avoids_global_sort(
    spark, sample_dir
):
    plan = explain_plan(gold.top_daily_spend(spark, sample_dir))
    read_columns = re.findall(
        r"(\w+):", re.search(r"ReadSchema: struct<(.*)>", plan)[1]
    )
    assert read_columns == [
        "messageSeq",
        "transactionId",
        "accountId",
        "occurredAt",
        "amountCents",
    ]
    assert re.search(r"PushedFilters: .*IsNotNull\(transactionId\)", plan)
    assert re.search(
        r"Exchange hashpartitioning\(transactionId.*\n.*WindowGroupLimit.*Partial", plan
    )
    assert plan.count("Exchange") == 2
    assert "TakeOrderedAndProject" in plan


@pytest.mark.parametrize(
    ("query", "parses"),
    [
        (ingest.unwrap_envelopes, 2),
        (ingest.transform_records, 2),
        (ingest.apply_rule_sets, 1),
    ],
)
def test_json_is_parsed_once_without_python_udfs(spark, sample_dir, query, parses):
    plan = explain_plan(query(spark, sample_dir))
    assert plan.count("from_json") == parses
    assert not re.search("Python|Pandas|Arrow", plan)


def test_plan_size_is_independent_of_rule_set_count(spark, tmp_path):
    def count_plan_words(num_rule_sets: int) -> int:
        rule_sets = [
            {"ruleSet": str(n), "rulesJson": f'{{"$.f{n}": "hash"}}'}
            for n in range(num_rule_sets)
        ]
        data_dir = write_tables(
            tmp_path / str(num_rule_sets),
            field_rules=rule_sets,
            webhook_payloads=[payload(1, "{}")],
        )
        return len(explain_plan(ingest.apply_rule_sets(spark, data_dir)).split())

    assert count_plan_words(500) == count_plan_words(5)


def test_pseudonymization_avoids_shuffle_and_does_not_leak_key_in_plans(
    spark, sample_dir
):
    result_df = ingest.pseudonymize_transactions(spark, sample_dir)
    result_df.collect()
    plans = (
        explain_plan(result_df, "extended") + explain_plan(result_df, "formatted")
    ).lower()
    assert "exchange" not in plans
    for pad in (0x00, 0x36, 0x5C):
        assert bytes(byte ^ pad for byte in SECRET.encode()).hex() not in plans
    assert SECRET not in plans


@pytest.mark.parametrize("one_file", [True, False])
def test_input_is_repartitioned_only_when_cores_would_be_idle(
    spark, large_plans, tmp_path, one_file
):
    cores = spark.sparkContext.defaultParallelism
    for file_index in range(1 if one_file else cores):
        write_tables(tmp_path, webhook_payloads=[payload(file_index, transaction())])
    plan = explain_plan(read_for_parsing(spark, str(tmp_path), "webhook_payloads"))
    assert ("Exchange" in plan) == (one_file and cores > 1)


def test_small_batch_is_merged_without_shuffling_stored_table(spark):
    with settings(
        spark, {SMALL_INPUT_BYTES: 0, "spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        assert "hashpartitioning" not in explain_plan(
            anti_join_stored(spark.range(10), spark.range(10**12), ["id"])
        )


@pytest.mark.parametrize(
    ("limit", "broadcasts", "screens"),
    [(20_000, 2, False), (5000, 1, True), (100, 0, False)],
)
def test_all_join_strategies_return_same_rows(
    spark, large_plans, limit, broadcasts, screens
):
    batch_df = spark.range(-500, 500)
    stored_df = spark.range(100_000)
    with settings(spark, {BROADCAST_BYTES: limit}):
        new_df = anti_join_stored(batch_df, stored_df, ["id"])
        matched_df = semi_join_stored(stored_df, batch_df, ["id"])
    assert (
        explain_plan(new_df).count("BroadcastExchange"),
        "bit_or" in explain_plan(new_df),
    ) == (broadcasts, screens)
    assert (values(new_df, "id"), values(matched_df, "id")) == (
        list(range(-500, 0)),
        list(range(500)),
    )
