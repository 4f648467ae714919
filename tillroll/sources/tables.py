"""Tables: the Parquet folder the analyses read, and catalog tables they write.

Input tables live in one folder as ``<folder>/<name>.parquet``. Results
and loaded tables are catalog tables (Parquet under the session's
warehouse), so a rerun replaces them instead of adding to them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tillroll.schemas import ddl


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of an input folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def orders_table(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "order_detail")


def products_table(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "sku_detail")


def customers_table(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "customer_detail")


def dump_lines_table(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "dump_lines")


def _quoted(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def qualified(spark: SparkSession, name: str) -> str:
    """``name`` qualified with the current database.

    A qualified name always means the catalog table, even while a
    temporary view of the same short name exists.
    """
    if "." in name:
        return name
    return f"{spark.catalog.currentDatabase()}.{name}"


def recreate_table(spark: SparkSession, name: str, schema: T.StructType) -> DataFrame:
    """Drop ``name`` if present and create it empty with exactly ``schema``.

    Running it twice leaves the same state: an empty Parquet catalog table.
    """
    full = qualified(spark, name)
    spark.sql(f"DROP TABLE IF EXISTS {_quoted(full)}")
    spark.sql(f"CREATE TABLE {_quoted(full)} ({ddl(schema)}) USING parquet")
    return spark.table(full)


def append_table(df: DataFrame, name: str) -> None:
    """Append rows to an existing table, matching columns by name.

    Existing rows are never touched and duplicates are kept. Values are
    cast to the table's types by the ANSI store rules, so a lossy or
    impossible conversion fails instead of writing nulls.
    """
    df.write.mode("append").saveAsTable(qualified(df.sparkSession, name))


def _reads_table(df: DataFrame, full: str) -> bool:
    """Whether ``df`` reads any file of table ``full`` (file listings only)."""
    spark = df.sparkSession
    if not spark.catalog.tableExists(full):
        return False
    target = set(spark.table(full).inputFiles())
    return bool(target) and not target.isdisjoint(df.inputFiles())


def overwrite_table(df: DataFrame, name: str, swap: bool = False) -> DataFrame:
    """Replace a table, schema included, with ``df``.

    Written in place when ``df`` does not read the table. When it does, or
    when ``swap`` asks for it (readers keep querying the table), the result
    is first written under a staging name and then swapped in, so the table
    is never read half written; that rename is a copy on object stores, so
    it is only paid when needed.
    """
    spark = df.sparkSession
    full = qualified(spark, name)
    if not swap and not _reads_table(df, full):
        df.write.mode("overwrite").format("parquet").saveAsTable(full)
        return spark.table(full)
    staging = f"{full}__staging"
    spark.sql(f"DROP TABLE IF EXISTS {_quoted(staging)}")
    df.write.mode("overwrite").format("parquet").saveAsTable(staging)
    spark.sql(f"DROP TABLE IF EXISTS {_quoted(full)}")
    spark.sql(f"ALTER TABLE {_quoted(staging)} RENAME TO {_quoted(full)}")
    return spark.table(full)


def run_sql(spark: SparkSession, text: str, tables: dict[str, DataFrame]) -> DataFrame:
    """Run ``text`` with ``tables`` visible as temporary views under their names.

    The statement is analysed while the views exist; they are dropped
    afterwards, so they never shadow catalog tables of the same names.
    Temporary views that the caller had under those names come back.
    """
    held = {view: spark.table(view) for view in tables
            if spark.catalog.tableExists(view) and spark.catalog.getTable(view).isTemporary}
    for view, df in tables.items():
        df.createOrReplaceTempView(view)
    try:
        result = spark.sql(text)
    finally:
        for view in tables:
            spark.catalog.dropTempView(view)
        for view, df in held.items():
            df.createOrReplaceTempView(view)
    return result


def rename_positional(df: DataFrame, names: list[str]) -> DataFrame:
    """Replace every column name by position; a list of another length is an error."""
    if len(names) != len(df.columns):
        raise ValueError(f"{len(names)} names given for {len(df.columns)} columns")
    return df.toDF(*names)
