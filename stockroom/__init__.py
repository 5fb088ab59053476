"""stockroom: inventory and procurement analytics for a computer-parts shop, on Spark.

From the shop's tables (categories, products, suppliers, stock, purchase
orders and their lines, till receipts and logs) it builds the catalog,
availability, sourcing and purchase-history reports, supplier and product
lookups, dashboard figures and alerts, data-quality checks and bulk table
maintenance, as DataFrame operators and batch or streaming jobs.
"""

__version__ = "0.1.0"
