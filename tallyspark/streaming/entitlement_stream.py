"""Entitlement changes applied as they are submitted.

Changes may arrive in any order and however late.  After every micro-batch the
user table is what the changes received so far give in id order.  For that, all
changes are kept, and the users that a batch is about are worked out anew from
the starting table and all their changes.  Other users keep their rows.

The changes of each batch are added to those before.  The user table and the
rejected changes are written in full, which is a row for each user or refusal.
One commit covers them all, so a batch that was cut short leaves no trace, and
a batch that is repeated after a restart gives the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tallyspark.operators.access import change_key, entitlement_states, judged_changes, rejected_changes
from tallyspark.streaming import versions

CHANGE_SCHEMA = T.StructType([
    T.StructField("change_id", T.LongType()),
    T.StructField("changed_at", T.TimestampType()),
    T.StructField("action", T.StringType()),
    T.StructField("username", T.StringType()),
    T.StructField("display_name", T.StringType()),
    T.StructField("role", T.StringType()),
    T.StructField("grants", T.ArrayType(T.StringType())),
])
USER_SCHEMA = T.StructType([
    T.StructField("username", T.StringType()),
    T.StructField("display_name", T.StringType()),
    T.StructField("role", T.StringType()),
    T.StructField("grants", T.ArrayType(T.StringType())),
])
REJECTED_SCHEMA = T.StructType([
    *(f for f in CHANGE_SCHEMA.fields if f.name != "changed_at"), T.StructField("reason", T.StringType()),
])


def _read(spark: SparkSession, root: str, name: str, schema: T.StructType, version: int | None) -> DataFrame:
    """One version of a table that is written in full, or an empty table."""
    if version is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(versions.version_path(f"{root}/{name}", version))


def initialise(users: DataFrame, root: str) -> None:
    """Write the starting user table, unless there is one."""
    spark = users.sparkSession
    if versions.latest_version(spark, root) is None:
        users.select(*USER_SCHEMA.names).write.mode("overwrite").parquet(versions.version_path(f"{root}/users", 0))
        versions.commit(spark, root, 0)


def apply_batch(spark: SparkSession, root: str, arrived: DataFrame, version: int) -> None:
    """Bring the tables up to date with newly arrived changes, as ``version``.

    Only older versions are read, so a repeated batch gives the same result.
    """
    last = versions.latest_version(spark, root, before=version)
    write = lambda df, name: df.write.mode("overwrite").parquet(versions.version_path(f"{root}/{name}", version))
    arrived.select(*CHANGE_SCHEMA.names).write.mode("overwrite").parquet(f"{root}/changes/batch={version}")
    with_batch = T.StructType([*CHANGE_SCHEMA.fields, T.StructField("batch", T.LongType())])
    changes = spark.read.schema(with_batch).parquet(f"{root}/changes").where(F.col("batch") <= version)
    key = change_key(F.col("action"), F.col("username"))
    about = changes.where(F.col("batch") == version).select(key.alias("_user")).distinct()
    of_these = lambda df, name, how: df.join(about, name.eqNullSafe(F.col("_user")), how)
    judged = judged_changes(of_these(_read(spark, root, "users", USER_SCHEMA, 0), F.col("username"), "left_semi"),
                            of_these(changes, key, "left_semi"))
    users = of_these(_read(spark, root, "users", USER_SCHEMA, last), F.col("username"), "left_anti")
    rejected = of_these(_read(spark, root, "rejected", REJECTED_SCHEMA, last or None), key, "left_anti")
    write(users.unionByName(entitlement_states(judged).where("current").select(*USER_SCHEMA.names)), "users")
    write(rejected.unionByName(rejected_changes(judged)), "rejected")
    versions.commit(spark, root, version)


def start_entitlement_stream(spark: SparkSession, source: str, root: str, checkpoint_dir: str, available_now: bool = True,
                             interval: str = "1 minute", max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Stream change files from ``source`` into the user table under ``root``.

    Call ``initialise`` first.  Version n+1 of the tables belongs to micro-batch n.
    """
    reader = spark.readStream.schema(CHANGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        apply_batch(batch.sparkSession, root, batch, batch_id + 1)

    writer = reader.parquet(source).writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(per_batch)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def current_users(spark: SparkSession, root: str) -> DataFrame:
    return _read(spark, root, "users", USER_SCHEMA, versions.latest_version(spark, root))


def rejected_log(spark: SparkSession, root: str) -> DataFrame:
    """Every refused change among those received so far."""
    return _read(spark, root, "rejected", REJECTED_SCHEMA, versions.latest_version(spark, root) or None)
