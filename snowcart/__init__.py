"""snowcart: a Spark-native sales warehouse for a retailer of connected home devices.

It loads a snowflake schema of sales, products, clients, stores and
geography, checks its keys and business rules with distributed data-quality
jobs, and reports on it with the DataFrame API over Parquet.
"""

from snowcart.warehouse import Warehouse

__all__ = ["Warehouse"]
