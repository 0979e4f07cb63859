"""Where the test tables lie, and how results are compared."""

import os

RAW = ["shop_orders", "order_items", "order_payments", "order_reviews", "customers", "products", "sellers", "geolocation"]


def data_root() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 table folders."""
    return os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(data_root(), name)


def row_key(row):
    return tuple((v is None, str(v)) for v in row)


def sorted_rows(rows):
    return sorted((tuple(r) for r in rows), key=row_key)


def duckdb_views(folder: str):
    import duckdb

    con = duckdb.connect()
    for t in RAW:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con
