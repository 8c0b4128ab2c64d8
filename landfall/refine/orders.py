"""Flatten nested fields in raw orders and check orders against the customer feed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    expr,
    get,
    lit,
    posexplode,
    schema_of_variant,
    substring_index,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from landfall.operators.joins import lookup_join
from landfall.refine.customers import normalise_customer_id

# The variant types, as reported by `schema_of_variant`, that may be cast to each SQL type.
_ACCEPTED_VARIANT_TYPES = {
    "string": ["STRING"],
    "bigint": ["BIGINT"],
    "double": ["BIGINT", "DECIMAL", "DOUBLE"],
    "boolean": ["BOOLEAN"],
}


def explode_order_items(orders: DataFrame) -> DataFrame:
    """Explode the ``items`` JSON array into one typed row per item. Fields of the wrong JSON type become null.

    Duplicate keys resolve to the last value, as in the loader. Spark only supports this through a session config.
    """
    orders.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    items = _parse_json_strict("items", "array<variant>")
    express = _extract_field(col("shipping"), "express", "boolean")
    item = col("item")
    return (
        orders.withColumn("shipping", _parse_json_strict("shipping", "variant"))
        .select("_source_row_uuid", "order_id", "items", express)
        .select("*", posexplode(items).alias("item_no", "item"))
        .select(
            "_source_row_uuid",
            "item_no",
            "order_id",
            _extract_field(item, "sku", "string"),
            _extract_field(item, "qty", "bigint"),
            _extract_field(item, "price", "double"),
            "express",
        )
    )


def find_early_arriving_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Find customers whose orders were loaded before their customer record or have no matching record.

    Orders are pre-aggregated by customer and load before the join, so a hot key such as a guest account
    contributes at most one row per load.
    """
    first_loads = customers.groupBy(normalise_customer_id("id")).agg(
        F.min("_ingestion_timestamp").alias("customer_loaded_at")
    )
    order_counts = (
        orders.groupBy(normalise_customer_id("customer_id"), "_ingestion_timestamp")
        .count()
        .filter("customer_id is not null")
    )
    return (
        lookup_join(
            order_counts,
            first_loads,
            ["customer_id"],
            "left",
            spread_by="_ingestion_timestamp",
        )
        .groupBy("customer_id")
        .agg(
            expr("sum(count) as order_rows"),
            expr(
                "sum(if(customer_loaded_at <= _ingestion_timestamp, 0, count)) as early_rows"
            ),
            expr("min(_ingestion_timestamp) as first_order_loaded_at"),
            expr("min(customer_loaded_at) as customer_loaded_at"),
        )
        .filter("early_rows > 0")
    )


def _parse_json_strict(json_column: str, sql_type: str) -> Column:
    """Parse a JSON column as ``sql_type``, returning null unless the entire string is valid JSON of that type.

    ``try_parse_json`` ignores trailing content after the first value. To detect it, wrap the text in an array
    with its own hash as a sentinel, which is the second element only if the text is exactly one value.
    """
    sentinel = xxhash64(json_column)
    parsed = try_parse_json(
        concat(lit("["), json_column, lit(","), sentinel.cast("string"), lit("]"))
    )
    validated = F.filter(
        array(parsed), lambda pair: try_variant_get(pair, "$[1]", "bigint") == sentinel
    )
    return try_variant_get(get(validated, 0), "$[0]", sql_type)


def _extract_field(variant: Column, field_name: str, sql_type: str) -> Column:
    field = try_variant_get(variant, f"$.{field_name}", "variant")
    is_accepted_type = substring_index(schema_of_variant(field), "(", 1).isin(
        _ACCEPTED_VARIANT_TYPES[sql_type]
    )
    return when(is_accepted_type, try_variant_get(field, "$", sql_type)).alias(
        field_name
    )
