"""Index-ordered layouts.

The source speeds up five lookups with B-tree indexes. On Parquet the same
effect comes from the file layout: a copy of the table range-partitioned and
sorted on the index keys keeps each key range in few files and row groups,
so the min/max statistics let a filtered scan skip the rest. A second sort
order needs a second copy.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame

from stockroom.session import run_concurrently

# The five index key lists of the source, and the lookups each one serves:
# supplier links by product; products by category and brand; products by
# name; stock by product, supplier and quantity ("smart fill"); supplier
# contacts by name and e-mail.
INDEX_LAYOUTS: tuple[tuple[str, str, tuple[str, ...]], ...] = (
    ("product_supplier_by_link", "product_supplier", ("Product_ID", "Supplier_ID")),
    ("product_by_category_brand", "product", ("Category_ID", "Brand")),
    ("product_by_name", "product", ("Name",)),
    ("stock_by_product_supplier", "stock", ("Product_ID", "Supplier_ID", "Quantity")),
    ("vendor_by_name_email", "vendor", ("Name", "Email")),
)


def clustered_write(df: DataFrame, path: str, keys: tuple[str, ...] | list[str],
                    partitions: int | None = None) -> None:
    """Write ``df`` to a new folder ``path``, range-partitioned and sorted on ``keys``.

    Layout never changes content: every row, repeated rows included, is
    written once with its values unchanged. An existing ``path`` is an
    error, never overwritten. Without ``partitions``, the session's shuffle
    settings decide the number of files.
    """
    (
        df.repartitionByRange(*([partitions] if partitions else []), *keys)
        .sortWithinPartitions(*keys)
        .write.mode("errorifexists")
        .parquet(path)
    )


def write_index_layouts(tables: Mapping[str, DataFrame], out: str, partitions: int | None = None) -> dict[str, str]:
    """Write the five index-ordered copies under ``out``; returns name → path."""
    paths = {name: f"{out.rstrip('/')}/{name}" for name, _, _ in INDEX_LAYOUTS}
    # The copies are independent: their writes run side by side.
    run_concurrently([
        partial(clustered_write, tables[table], paths[name], keys, partitions) for name, table, keys in INDEX_LAYOUTS
    ])
    return paths
