"""Size input splits and shuffle partitions so that tasks stay small as the input grows.

Spark sizes scan tasks by bytes on disk. Invoice lines compress 20x, so a task with the default
128 MB split would have to sort or group gigabytes of data and would spill.
"""

import math
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

_SPLIT_SETTING = "spark.sql.files.maxPartitionBytes"
_SPLIT_BYTES = 8 << 20
_OPEN_COST_SETTING = "spark.sql.files.openCostInBytes"
_OPEN_COST_BYTES = 128 << 10
_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
_ADAPTIVE_PARTITIONS_SETTING = (
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
)
# A post-shuffle task may hold its rows twice: once for grouping and once sorted for the write.
_PARTITION_BYTES = _SPLIT_BYTES // 2


def read_with_small_splits(
    spark: SparkSession, read: Callable[[SparkSession], DataFrame]
) -> DataFrame:
    """Call ``read`` with input splits capped at 8 MB, except where the data cannot be split further.

    A scan takes its split size from the session that created it. It is created in a cloned session
    and passed back through a view, so the caller's settings and other scans are unaffected.
    """
    return _transfer_to_session(
        spark, read(_session_with_capped_setting(spark, _SPLIT_SETTING, _SPLIT_BYTES))
    )


def read_with_packed_splits(
    spark: SparkSession, read: Callable[[SparkSession], DataFrame]
) -> DataFrame:
    """Call ``read`` with up to about 1,000 small files packed into each task instead of the default 32.

    This reduces driver overhead, since every task reports to the driver however little it reads.
    """
    return _transfer_to_session(
        spark,
        read(_session_with_capped_setting(spark, _OPEN_COST_SETTING, _OPEN_COST_BYTES)),
    )


def with_small_shuffle_partitions(rows: DataFrame) -> DataFrame:
    """Return ``rows`` in a session with at least one shuffle partition per 4 MB of input files.

    Unlike ``repartition``, this lets map-side aggregation combine heavily duplicated rows before the shuffle.
    """
    conf = rows.sparkSession.conf
    required_partitions = math.ceil(_input_file_bytes(rows) / _PARTITION_BYTES)
    if required_partitions <= int(
        conf.get(_ADAPTIVE_PARTITIONS_SETTING, None) or conf.get(_PARTITIONS_SETTING)
    ):
        return rows
    return with_settings(
        rows,
        dict.fromkeys(
            (_PARTITIONS_SETTING, _ADAPTIVE_PARTITIONS_SETTING), required_partitions
        ),
    )


def with_settings(rows: DataFrame, settings: dict[str, int]) -> DataFrame:
    """Return ``rows`` in a cloned session, so that ``settings`` apply only to jobs run from the result."""
    return _transfer_to_session(_clone_session(rows.sparkSession, settings), rows)


def _input_file_bytes(rows: DataFrame) -> int:
    """Return the total size of the input files. Other sources are ignored because Spark's estimates are unreliable."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    sources = (leaves.apply(index) for index in range(leaves.size()))
    relations = (
        source.relation()
        for source in sources
        if source.nodeName() == "LogicalRelation"
    )
    return sum(
        relation.sizeInBytes()
        for relation in relations
        if relation.getClass().getSimpleName() == "HadoopFsRelation"
    )


def _session_with_capped_setting(
    spark: SparkSession, setting: str, size: int
) -> SparkSession:
    configured_bytes = (
        spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
            spark.conf.get(setting)
        )
    )
    return _clone_session(spark, {setting: min(configured_bytes, size)})


def _clone_session(spark: SparkSession, settings: dict[str, int]) -> SparkSession:
    cloned_session = SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession()
    )
    for name, value in settings.items():
        cloned_session.conf.set(name, value)
    return cloned_session


def _transfer_to_session(spark: SparkSession, rows: DataFrame) -> DataFrame:
    view_name = f"tillroll_{uuid.uuid4().hex}"
    rows.createGlobalTempView(view_name)
    try:
        return spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)
