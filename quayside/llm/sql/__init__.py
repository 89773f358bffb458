"""Brute-force DuckDB SQL reference implementations of three corpus queries, used to verify them in tests."""

from importlib.resources import files

NEAR_DUPLICATE_GROUPS_SQL = (files(__name__) / "near_duplicate_groups.sql").read_text(
    encoding="utf-8"
)
TEXTS_WITHOUT_FREQUENT_LINES_SQL = (
    files(__name__) / "texts_without_frequent_lines.sql"
).read_text(encoding="utf-8")
GREATEST_INNER_PRODUCTS_SQL = (
    files(__name__) / "greatest_inner_products.sql"
).read_text(encoding="utf-8")
