"""Typed scans, catalog publishing, index-ordered layouts and JDBC ranges."""

import pytest
from pyspark.sql import functions as F

from stockroom.schema import SCHEMAS
from stockroom.sources import catalog, layout
from stockroom.sources.jdbc import key_range_predicates
from stockroom.sources.tables import load_entities
from tests.fixtures import golden_tables


def test_typed_scans_use_declared_schemas(spark, data_dir):
    t = load_entities(spark, f"{data_dir}/sf0.001")
    for name in ("stock", "purchase_order", "stock_change"):
        assert t[name].schema == SCHEMAS[name]


def test_clustered_copies_keep_every_row(spark, tmp_path):
    t = golden_tables(spark, stock=[(1, 5, None, 2, 1), (1, 5, None, 2, 1), (2, None, None, 1, 1)])
    paths = layout.write_index_layouts(t, str(tmp_path), partitions=2)
    back = spark.read.parquet(paths["stock_by_product_supplier"])
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, t["stock"].collect()), key=str)
    for name, table, _ in layout.INDEX_LAYOUTS:
        assert spark.read.parquet(paths[name]).count() == t[table].count()
    names = spark.read.parquet(paths["product_by_name"]).select(F.spark_partition_id().alias("p"), "Name").collect()
    by_part = {}
    for r in names:
        by_part.setdefault(r.p, []).append(r.Name)
    assert all(v == sorted(v) for v in by_part.values())


def test_publish_and_query_views_with_bound_parameters(spark, tmp_path):
    t = golden_tables(spark)
    names = catalog.publish_tables(spark, {"product": t["product"]}, "shop_test", location=str(tmp_path / "db"))
    assert spark.table(names[0]).count() == 6
    catalog.publish_tables(spark, {"product": t["product"].limit(2)}, "shop_test")
    assert spark.table(names[0]).count() == 2
    catalog.register_views(t)
    row = catalog.query(spark, "SELECT Qty FROM purchase_history WHERE Order_Number = :n AND Product = :p",
                        n=1, p="Ryzen 5 Processor").first()
    assert row.Qty == 3


@pytest.mark.parametrize("lower,upper,parts", [(0, 99, 4), (5, 5, 3), (0, 10, 1), (-50, 1000, 7)])
def test_jdbc_ranges_cover_every_key_once(lower, upper, parts):
    preds = key_range_predicates("ID", lower, upper, parts)
    assert 1 <= len(preds) <= parts
    for key in [None, lower - 100, lower, (lower + upper) // 2, upper, upper + 100]:
        hits = sum(1 for p in preds if _holds(p, key))
        assert hits == 1, (key, preds)


def _holds(pred: str, key) -> bool:
    if pred == "1=1":
        return True
    if key is None:
        return "IS NULL" in pred
    expr = pred.replace("ID", str(key)).replace(" AND ", " and ").replace(" OR ", " or ")
    expr = expr.replace(f"{key} IS NULL", "False")
    return bool(eval(expr))


def test_publishing_never_deletes_older_files(spark, tmp_path):
    t = golden_tables(spark)
    first, second = str(tmp_path / "first"), str(tmp_path / "second")
    [name] = catalog.publish_tables(spark, {"vendor": t["vendor"]}, "shop_keep", location=str(tmp_path / "db"), out=first)
    catalog.publish_tables(spark, {"vendor": t["vendor"].limit(1)}, "shop_keep", out=second)
    assert spark.table(name).count() == 1
    assert spark.read.parquet(f"{first}/vendor").count() == 3
    # A managed table of the same name is left alone rather than dropped.
    t["vendor"].write.saveAsTable("shop_keep.managed_vendor")
    with pytest.raises(ValueError, match="managed"):
        catalog.publish_tables(spark, {"managed_vendor": t["vendor"]}, "shop_keep", out=str(tmp_path / "third"))
    assert spark.table("shop_keep.managed_vendor").count() == 3
