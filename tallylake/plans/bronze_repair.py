"""Bronze repair jobs: move misplaced lines to the correct day partition and backfill missing ones from raw."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    md5,
    octet_length,
    when,
    zeroifnull,
)

from tallylake.functions.dates import parse_date_prefix
from tallylake.functions.folders import (
    extract_key_prefix,
    partition_path,
    partition_values_from_time,
)
from tallylake.functions.hashing import HashKey
from tallylake.functions.json_values import as_string, as_text
from tallylake.operators.dedup import TRANSACTION_KEY
from tallylake.operators.delivery import EVENT_TIME, with_bronze_lines
from tallylake.operators.parsing import VARIANT_MAP, VARIANT, evaluate_once, parse_json
from tallylake.operators.pseudonymize import first_missing_field
from tallylake.plans.delivery import validate_silver_settings
from tallylake.plans.refresh import merge_lines, refresh_gold
from tallylake.rules import FieldRules
from tallylake.schemas import DAY_PARTITION_COLUMNS, STRING, schema
from tallylake.sources.lake import Lake
from tallylake.sources.scratch import materialize
from tallylake.sources.table import batch_name

_RECOVERY_NAME = "recovery"


def relocate_misfiled_lines(lake: Lake) -> DataFrame:
    """Move misplaced lines, byte for byte, to their event date's partition. Only their source files are rewritten.

    Returns, per ``folder``, the original line count, the counts moved out and in, and the final line and byte counts.
    """
    located_df = _with_target_folder(lake.bronze.read_located())
    line_counts_df = materialize(
        located_df.groupBy("path", "folder", "home").agg(count("*").alias("lines"))
    )
    moves_df = line_counts_df.filter(col("home") != col("folder"))

    def reassign_object_keys(lines_df: DataFrame) -> DataFrame:
        return _with_target_folder(lines_df).withColumn(
            "objectKey", concat("home", md5("objectKey"))
        )

    lake.bronze.change_files(moves_df, reassign_object_keys)
    lake.sync_catalog(lake.bronze.days())

    by_folder = lake.bronze.read_located().groupBy(
        extract_key_prefix("objectKey").alias("folder")
    )
    stats_df = by_folder.agg(
        count("*").alias("linesAfter"),
        F.sum(octet_length("line") + 1).alias("bytesAfter"),
    )
    metrics = {
        "linesBefore": (line_counts_df, "folder"),
        "movedOut": (moves_df, "folder"),
        "movedIn": (moves_df, "home"),
    }
    for name, (df, folder_col) in metrics.items():
        stats_df = stats_df.unionByName(
            df.select(folder_col, "lines").toDF("folder", name),
            allowMissingColumns=True,
        )
    totals = (
        zeroifnull(F.sum(name)).alias(name)
        for name in [*metrics, "linesAfter", "bytesAfter"]
    )
    return stats_df.groupBy("folder").agg(*totals)


def recover_from_raw(lake: Lake, rules: FieldRules, key: HashKey) -> DataFrame:
    """Backfill raw items whose id is missing from bronze, and propagate them to silver and gold.

    Returns each appended ``line`` with its ``transactionId`` and ``queueSeq``. Existing data is unchanged, and a rerun
    appends nothing. Lines from earlier recoveries are merged too, in case one was interrupted before reaching silver.
    """
    validate_silver_settings(rules, key)
    payload = col("payload")
    bronze_df = parse_json(
        lake.bronze.read_located(), "line", schema(transactionId=STRING), "record"
    )
    bronze_ids_df = bronze_df.select(
        col("record.transactionId").alias("deliveredId")
    ).distinct()
    stored_id = (
        key.digest(*TRANSACTION_KEY)
        if set(TRANSACTION_KEY) <= set(rules.hashed)
        else col(*TRANSACTION_KEY)
    )
    missing_df = lake.raw.read().join(
        bronze_ids_df, stored_id == col("deliveredId"), "left_anti"
    )
    parsed_df = evaluate_once(
        parse_json(missing_df, "item", VARIANT_MAP, "payload"),
        "eventTime",
        as_text(payload[EVENT_TIME]),
    )
    validated_df = parsed_df.withColumn("reason", first_missing_field(payload, rules))
    valid_df = validated_df.filter(
        col("reason").isNull() & parse_date_prefix("eventTime").isNotNull()
    )
    lines_df = materialize(
        with_bronze_lines(valid_df, rules, key).select(
            *TRANSACTION_KEY, "queueSeq", "line", *DAY_PARTITION_COLUMNS
        )
    )
    if not lines_df.isEmpty():
        lake.bronze.append(lines_df, batch_name(lines_df, _RECOVERY_NAME))
    lake.sync_catalog(
        merge_lines(lake.bronze.read_numbered(batch=f"{_RECOVERY_NAME}-*"), lake)
    )
    refresh_gold(lake)
    return lines_df.drop(*DAY_PARTITION_COLUMNS)


def _with_target_folder(lines_df: DataFrame) -> DataFrame:
    """Add each line's current (``folder``) and target (``home``) partition, equal if it has no valid event date."""
    event_time = as_string(col("record")[EVENT_TIME])
    parsed_df = parse_json(
        lines_df, "line", schema(**{EVENT_TIME: VARIANT}), "record"
    ).withColumns(partition_values_from_time(event_time))
    target_folder = when(
        parse_date_prefix(event_time).isNotNull(), partition_path()
    ).otherwise(extract_key_prefix("objectKey"))
    return parsed_df.select(
        *lines_df.columns,
        extract_key_prefix("objectKey").alias("folder"),
        target_folder.alias("home"),
    )
