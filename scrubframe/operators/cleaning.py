"""Cleaning and imputation operators for raw, all-text tables.

Each operator is a `DataFrame -> DataFrame` step (or a column expression) that composes with
`DataFrame.transform`. All of them are row-local projections: Catalyst collapses a chain of them
into one projection inside the scan's whole-stage code generation, so cleaning costs no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scrubframe.config import SalesConfig
from scrubframe.functions import fold, null_if_token, read_double


def lookup_value(key: Column, mapping: Sequence[tuple], default: Column | None = None) -> Column:
    """Constant lookup as a chain of comparisons: key -> value, else `default` (NULL)."""
    expr = None
    for k, v in mapping:
        cond = key == F.lit(k)
        expr = F.when(cond, F.lit(v)) if expr is None else expr.when(cond, F.lit(v))
    if expr is None:
        return default if default is not None else F.lit(None)
    return expr.otherwise(default) if default is not None else expr


def project_columns(df: DataFrame, mapping: Mapping[str, str | Column]) -> DataFrame:
    """Select, rename and derive columns: output name -> source column name or expression."""
    return df.select(*[(F.col(v) if isinstance(v, str) else v).alias(k) for k, v in mapping.items()])


def fill_display(df: DataFrame, columns: Iterable[str], token: str = "N/A") -> DataFrame:
    """Show NULL as a display token in the listed text columns."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(token)) for c in columns})


def null_sentinels(df: DataFrame, tokens_by_column: Mapping[str, Iterable[str]]) -> DataFrame:
    """Turn per-column placeholder tokens (case and trailing spaces ignored) into NULL."""
    return df.withColumns({c: null_if_token(c, tokens) for c, tokens in tokens_by_column.items()})


def cast_numeric(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Read text columns as finite doubles; unreadable text, NaN and infinities become NULL."""
    return df.withColumns({c: read_double(c) for c in columns})


def fill_defaults(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Replace NULL by a per-column default value."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in defaults.items()})


def menu_price(item: Column, cfg: SalesConfig = SalesConfig()) -> Column:
    """Menu price of an item matched ignoring case and trailing spaces; NULL when off the menu."""
    return lookup_value(fold(item), [(name.lower(), price) for name, price in cfg.menu])


def price_label(price: Column, cfg: SalesConfig = SalesConfig()) -> Column:
    """Item label for a unit price; NULL for prices without a label."""
    return lookup_value(price, cfg.price_labels)


def ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator, NULL when either is NULL or the denominator is 0."""
    return F.try_divide(numerator, F.nullif(denominator, F.lit(0.0)))


def impute_price(item: Column, quantity: Column, price: Column, total: Column, cfg: SalesConfig = SalesConfig()) -> Column:
    """First of: menu price, total / quantity, recorded price, the default price."""
    return F.coalesce(menu_price(item, cfg), ratio(total, quantity), price, F.lit(cfg.default_price))


def infer_item(item: Column, item_price: Column, cfg: SalesConfig = SalesConfig()) -> Column:
    """The item, or for a missing one the label of its unit price."""
    return F.coalesce(item, price_label(item_price, cfg))


def infer_category(df: DataFrame, column: str, value: str, labels: Sequence[tuple], output: str | None = None) -> DataFrame:
    """Name a missing category from a value column, with labels per value (other values stay NULL)."""
    return df.withColumn(output or column, F.coalesce(F.col(column), lookup_value(F.col(value), labels)))


def impute_quantity(quantity: Column, total: Column, item_price: Column, cfg: SalesConfig = SalesConfig()) -> Column:
    """First of: quantity, total / unit price, the default quantity."""
    return F.coalesce(quantity, ratio(total, item_price), F.lit(cfg.default_quantity))


def impute_total(total: Column, quantity: Column, item_price: Column, cfg: SalesConfig = SalesConfig()) -> Column:
    """The recorded total, else unit price times (quantity, else the default quantity)."""
    return F.coalesce(total, item_price * F.coalesce(quantity, F.lit(cfg.default_quantity)))


def parse_sales_fields(raw: DataFrame, cfg: SalesConfig = SalesConfig()) -> DataFrame:
    """Null the placeholder tokens of every business column and read the three amounts.

    Adds `_item, _quantity, _price, _total, _payment, _location, _date`; the raw columns stay.
    """
    t = cfg.sentinels
    return raw.withColumns(
        {
            "_item": null_if_token("item", t),
            "_quantity": read_double(null_if_token("quantity", t)),
            "_price": read_double(null_if_token("price_per_unit", t)),
            "_total": read_double(null_if_token("total_spent", t)),
            "_payment": null_if_token("payment_method", t),
            "_location": null_if_token("location", t),
            "_date": null_if_token("transaction_date", t),
        }
    )


PARSED_SALES_COLUMNS = ("_item", "_quantity", "_price", "_total", "_payment", "_location", "_date")

CLEANED_SALES_COLUMNS = (
    "new_item",
    "item_price",
    "new_quantity",
    "new_total_spent",
    "new_payment_method",
    "new_location",
    "new_transaction_date",
)


def impute_sales(raw: DataFrame, cfg: SalesConfig = SalesConfig(), keep_parsed: bool = False) -> DataFrame:
    """Clean and impute raw café rows, one output row per input row.

    Keeps every raw column and adds the seven cleaned columns. The unit price is chosen first;
    item, quantity and total are then derived from the un-imputed values and that price.
    """
    parsed = parse_sales_fields(raw, cfg).withColumn(
        "item_price", impute_price(F.col("_item"), F.col("_quantity"), F.col("_price"), F.col("_total"), cfg)
    )
    cleaned = parsed.withColumns(
        {
            "new_item": infer_item(F.col("_item"), F.col("item_price"), cfg),
            "new_quantity": impute_quantity(F.col("_quantity"), F.col("_total"), F.col("item_price"), cfg),
            "new_total_spent": impute_total(F.col("_total"), F.col("_quantity"), F.col("item_price"), cfg),
            "new_payment_method": F.coalesce(F.col("_payment"), F.lit(cfg.missing_category)),
            "new_location": F.coalesce(F.col("_location"), F.lit(cfg.missing_category)),
            "new_transaction_date": F.coalesce(F.col("_date"), F.lit(cfg.missing_date)),
        }
    )
    return cleaned if keep_parsed else cleaned.drop(*PARSED_SALES_COLUMNS)


def imputation_sources(parsed: DataFrame, cfg: SalesConfig = SalesConfig()) -> DataFrame:
    """Which rule produced each imputed value, for rows of `impute_sales(..., keep_parsed=True)`."""
    return parsed.withColumns(
        {
            "item_price_source": F.when(menu_price(F.col("_item"), cfg).isNotNull(), "menu")
            .when(ratio(F.col("_total"), F.col("_quantity")).isNotNull(), "ratio")
            .when(F.col("_price").isNotNull(), "recorded")
            .otherwise("default"),
            "new_item_source": F.when(F.col("_item").isNotNull(), "given")
            .when(F.col("new_item").isNotNull(), "label")
            .otherwise("none"),
            "new_quantity_source": F.when(F.col("_quantity").isNotNull(), "given")
            .when(ratio(F.col("_total"), F.col("item_price")).isNotNull(), "ratio")
            .otherwise("default"),
            "new_total_spent_source": F.when(F.col("_total").isNotNull(), "given").otherwise("computed"),
        }
    )
