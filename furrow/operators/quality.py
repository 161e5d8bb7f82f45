"""Rules that decide whether a feed record fits its relational table.

Each rule set returns the first failing reason (or null), so accepted rows
and rejects come from one pass: ``where(reason is null)`` feeds the table
and the rest go to a reject table with their reason.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from furrow import schemas


def _any_null(cols) -> Column:
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(c).isNull()
    return cond


def _all_null(cols) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNull()
    return cond


def rounded_money(price: Column) -> Column:
    """A float price rounded half up to cents; null when NaN, infinite or beyond DECIMAL(10,2)."""
    finite = ~F.isnan(price) & (F.abs(price) != F.lit(float("inf")))
    return F.when(finite, (price.cast("double")).try_cast(schemas.MONEY))


def sales_reject_reason() -> Column:
    """null_value, null_field, too_long or bad_price for a sales generator record; null when it fits."""
    fields = schemas.SALES_VALUE_FIELDS
    too_long = (
        (F.length("transaction_id") > schemas.SALES_ID_MAX_LEN)
        | (F.length("product_id") > schemas.SALES_ID_MAX_LEN)
        | (F.length("category") > schemas.SALES_CATEGORY_MAX_LEN)
    )
    return (
        F.when(_all_null(fields), F.lit("null_value"))
        .when(_any_null(fields), F.lit("null_field"))
        .when(too_long, F.lit("too_long"))
        .when(rounded_money(F.col("price")).isNull(), F.lit("bad_price"))
    )


def rounded_humidity(humidity: Column) -> Column:
    """Humidity rounded half away from zero to a 32-bit int; null when it does not fit."""
    return (F.round(humidity.cast("double"), 0)).try_cast("int")


def sensor_reject_reason() -> Column:
    """Why a telemetry record cannot be stored in the readings table; null when it fits."""
    fields = schemas.SENSOR_VALUE_FIELDS
    return (
        F.when(_all_null(fields), F.lit("null_value"))
        .when(_any_null(fields), F.lit("null_field"))
        .when(F.length("sensor_id") > schemas.SENSOR_ID_MAX_LEN, F.lit("too_long"))
        .when(F.length("status") > schemas.SENSOR_STATUS_MAX_LEN, F.lit("too_long"))
        .when(F.isnan("temperature") | F.isnan("humidity"), F.lit("nan_value"))
        .when(rounded_humidity(F.col("humidity")).isNull(), F.lit("humidity_range"))
    )
