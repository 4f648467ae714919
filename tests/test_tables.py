"""Catalog tables: recreate, append by name, overwrite, and SQL over named tables."""

from __future__ import annotations

import uuid

import pytest

from tillroll.plans import ingest, scalars
from tillroll.schemas import ORDER_SCHEMA, PRODUCT_SCHEMA
from tillroll.sources import tables
from tillroll.sources.conform import conform_products


def test_recreate_is_idempotent_and_typed(spark):
    name = f"t_{uuid.uuid4().hex[:8]}"
    spark.range(3).write.saveAsTable(name)
    tables.recreate_table(spark, name, ORDER_SCHEMA)
    t = tables.recreate_table(spark, name, ORDER_SCHEMA)
    assert t.schema == ORDER_SCHEMA and t.count() == 0


def test_append_matches_columns_by_name(spark, sf0001):
    name = f"p_{uuid.uuid4().hex[:8]}"
    rows = conform_products(tables.products_table(spark, sf0001))
    tables.recreate_table(spark, name, PRODUCT_SCHEMA)
    tables.append_table(rows, name)
    tables.append_table(rows.select(*reversed(rows.columns)), name)
    got = sorted(map(tuple, spark.table(name).collect()), key=str)
    want = sorted(map(tuple, rows.collect()), key=str)
    assert got == sorted(want * 2, key=str)


def test_overwrite_replaces_schema_even_when_reading_itself(spark):
    name = f"o_{uuid.uuid4().hex[:8]}"
    spark.range(4).write.saveAsTable(name)
    doubled = spark.table(name).selectExpr("id * 2 AS twice")
    t = tables.overwrite_table(doubled, name)
    assert t.columns == ["twice"] and sorted(r.twice for r in t.collect()) == [0, 2, 4, 6]


def test_rename_positional_needs_one_name_per_column(spark):
    df = spark.range(2).selectExpr("id AS a", "id AS b")
    assert tables.rename_positional(df, ["x", "y"]).columns == ["x", "y"]
    with pytest.raises(ValueError):
        tables.rename_positional(df, ["x"])


def test_views_never_shadow_loaded_tables(spark, sf0001):
    # A SQL run leaves no view behind, and a load into a name that a view
    # also uses still replaces the catalog table.
    scalars.cte_compose(spark, sf0001).collect()
    assert not any(t.name == "order_detail" and t.isTemporary
                   for t in spark.catalog.listTables())
    spark.range(1).createOrReplaceTempView("order_detail")
    loaded = ingest.load_order_lines(spark, sf0001)
    first = loaded.count()
    assert loaded.schema == ORDER_SCHEMA and first > 0
    spark.catalog.dropTempView("order_detail")
    assert ingest.load_order_lines(spark, sf0001).count() == first


def test_sql_over_tables_leaves_the_callers_views_alone(spark):
    spark.range(3).createOrReplaceTempView("held_view")
    views = {"held_view": spark.range(5), "new_view": spark.range(1)}
    for _ in range(2):
        result = tables.run_sql(spark, "SELECT a.id FROM held_view a CROSS JOIN new_view", views)
        assert result.count() == 5 and spark.table("held_view").count() == 3
    assert not spark.catalog.tableExists("new_view")
    spark.catalog.dropTempView("held_view")
