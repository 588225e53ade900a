"""Import of a dump of the seven stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricetide.operators import importing as ops
from pricetide.session import stored
from pricetide.sources.tables import load_table, table_path


def import_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many rows of each table can be taken over."""
    return ops.import_report(ops.judged_tables({name: load_table(spark, tables_dir, name) for name in ops.ORDER}))


def import_snapshot_job(spark: SparkSession, tables_dir: str, out_dir: str) -> dict[str, str]:
    """Write the kept rows as a tables folder that every job reads, and the refused ones to ``import_quarantine``."""
    judged = {name: stored(df) for name, df in ops.judged_tables({name: load_table(spark, tables_dir, name) for name in ops.ORDER}).items()}
    paths = {name: table_path(out_dir, name) for name in (*ops.ORDER, "import_quarantine")}
    for name, df in judged.items():
        df.where("refused IS NULL").drop("refused").write.mode("overwrite").parquet(paths[name])
    ops.quarantined(judged).write.mode("overwrite").parquet(paths["import_quarantine"])
    return paths
