"""Where the warehouse's products and customers and their documents disagree."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstar.functions.dedupe import latest_by
from shopstar.operators import documents as D
from shopstar.sources.tables import read_table


def _text(path: str) -> Column:
    """The text at a path of a document, or null if there is none or it is no text."""
    return F.expr(f"IF({D.is_string(D.vtype('v', path))}, try_variant_get(v, '{path}', 'string'), NULL)")


def _latest_documents(docs: DataFrame, key: str, fields: dict[str, Column]) -> DataFrame:
    """The latest document of each key, reduced to ``fields``; documents without the key as text are left out."""
    parsed = D.parse_body(docs).select("doc_id", "exported_at", _text(f"$.{key}").alias("key"),
                                       *[value.alias(f"doc_{name}") for name, value in fields.items()], F.lit(True).alias("in_docs"))
    return latest_by(parsed.where("key != ''"), ["key"], [F.col("exported_at"), F.col("doc_id")]).drop("doc_id", "exported_at")


def compare(entity: str, rows: DataFrame, documents: DataFrame, fields: list[str]) -> DataFrame:
    """``entity, key, issue``: keys on one side only, and fields that differ. Both sides have one row for each key."""
    both = rows.withColumn("in_rows", F.lit(True)).join(documents, "key", "full")
    issue = F.when(F.col("in_docs").isNull(), F.array(F.lit("no_document"))).when(
        F.col("in_rows").isNull(), F.array(F.lit("no_row"))).otherwise(F.array_compact(F.array(
            *[F.when(~F.col(f).eqNullSafe(F.col(f"doc_{f}")), F.lit(f)) for f in fields])))
    return both.select(F.lit(entity).alias("entity"), "key", F.explode(issue).alias("issue"))


def reconcile_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products and customers that only the tables or only the documents have, and prices and names that differ.

    Of several rows or documents with one key the latest counts. A price that is no JSON number differs from any; a name
    that is no text counts as missing. Each side is reduced to one short row per key before the only join.
    """
    number = D.is_number(D.vtype("v", "$.price.current"))
    price = F.expr(f"IF({number}, try_variant_get(v, '$.price.current', 'decimal(38,10)'), NULL)")
    products = latest_by(read_table(spark, data_dir, "products").where("product_key IS NOT NULL").select(
        F.col("product_key").alias("key"), "unit_price", "updated_at", "product_id"), ["key"], [F.col("updated_at"), F.col("product_id")])
    customers = latest_by(read_table(spark, data_dir, "customers").where("customer_key IS NOT NULL").select(
        F.col("customer_key").alias("key"), "first_name", "last_name", "updated_at", "customer_id"), ["key"],
        [F.col("updated_at"), F.col("customer_id")])
    names = {name: _text(f"$.{name}") for name in ("first_name", "last_name")}
    return compare("products", products, _latest_documents(read_table(spark, data_dir, "product_docs"), "product_key",
                                                           {"unit_price": price}), ["unit_price"]).unionByName(
        compare("customers", customers, _latest_documents(read_table(spark, data_dir, "customer_docs"), "customer_key", names),
                list(names)))


RECONCILE_STORES_SQL = """
WITH p AS (SELECT DISTINCT ON (product_key) product_key AS key, unit_price FROM products
           ORDER BY product_key, updated_at DESC, product_id DESC),
c AS (SELECT DISTINCT ON (customer_key) customer_key AS key, first_name, last_name FROM customers
      ORDER BY customer_key, updated_at DESC, customer_id DESC),
pd AS (SELECT DISTINCT ON (key) body->>'$.product_key' AS key, CASE WHEN json_type(body, '$.price.current') IN
              ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(body->>'$.price.current' AS DECIMAL(28,10)) END AS price
       FROM product_docs WHERE json_valid(body) AND json_type(body, '$.product_key') = 'VARCHAR' AND body->>'$.product_key' <> ''
       ORDER BY key, exported_at DESC, doc_id DESC),
cd AS (SELECT DISTINCT ON (key) body->>'$.customer_key' AS key,
              CASE WHEN json_type(body, '$.first_name') = 'VARCHAR' THEN body->>'$.first_name' END AS first_name,
              CASE WHEN json_type(body, '$.last_name') = 'VARCHAR' THEN body->>'$.last_name' END AS last_name
       FROM customer_docs WHERE json_valid(body) AND json_type(body, '$.customer_key') = 'VARCHAR' AND body->>'$.customer_key' <> ''
       ORDER BY key, exported_at DESC, doc_id DESC)
SELECT 'products' AS entity, key, 'no_document' AS issue FROM p ANTI JOIN pd USING (key)
UNION ALL SELECT 'products', key, 'no_row' FROM pd ANTI JOIN p USING (key)
UNION ALL SELECT 'products', key, 'unit_price' FROM p JOIN pd USING (key) WHERE unit_price IS DISTINCT FROM price
UNION ALL SELECT 'customers', key, 'no_document' FROM c ANTI JOIN cd USING (key)
UNION ALL SELECT 'customers', key, 'no_row' FROM cd ANTI JOIN c USING (key)
UNION ALL SELECT 'customers', key, 'first_name' FROM c JOIN cd USING (key) WHERE c.first_name IS DISTINCT FROM cd.first_name
UNION ALL SELECT 'customers', key, 'last_name' FROM c JOIN cd USING (key) WHERE c.last_name IS DISTINCT FROM cd.last_name
"""
