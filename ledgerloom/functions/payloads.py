"""Shape checks and field access for landed JSON payloads.

Payloads are parsed once into Spark's VARIANT type, which records the JSON type of
every field, so a field sent as text can be told apart from a number and a
truncated document from a valid one without any Python code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that reads as a plain decimal number, with optional surrounding blanks.
DECIMAL_TEXT = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)\s*$"

# Sources whose payloads this package understands, and the getter methods of
# each pool platform.
CEX_SOURCES = ("cex_last", "cex_list", "cex_book")
GETTER_MIN_RESULTS = {"get_pool_data": 4, "get_token_roots": 2, "get_balances": 3}
GETTER_NUMBER_POSITIONS = {"get_pool_data": (0, 1), "get_token_roots": (), "get_balances": (1, 2)}
POOL_SOURCES = ("riverswap", "tidevault")


def variant(payload: Column) -> Column:
    return F.try_parse_json(payload)


def json_type(v: Column, path: str) -> Column:
    """Upper-case JSON type name of the value at ``path`` (null when absent)."""
    return F.schema_of_variant(F.try_variant_get(v, path, "variant"))


def is_text(v: Column, path: str) -> Column:
    return F.coalesce(json_type(v, path) == "STRING", F.lit(False))


def is_number(v: Column, path: str) -> Column:
    t = json_type(v, path)
    return F.coalesce(t.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")
                      | t.startswith("DECIMAL"), F.lit(False))


def text_at(v: Column, path: str) -> Column:
    return F.try_variant_get(v, path, "string")


def numeric_text_ok(v: Column, path: str) -> Column:
    """A number, or text that reads as a decimal number."""
    return is_number(v, path) | (is_text(v, path) & text_at(v, path).rlike(DECIMAL_TEXT))


def number_at(v: Column, path: str) -> Column:
    """The value at ``path`` as a double, whether sent as a number or as text."""
    return F.trim(text_at(v, path)).try_cast("double")


def array_size(v: Column, path: str) -> Column:
    return F.size(F.try_variant_get(v, path, "array<variant>"))


def blank(payload: Column) -> Column:
    return payload.isNull() | (F.trim(payload) == "")


def shape_ok(source: Column, method: Column, v: Column) -> Column:
    """True when a parsed payload has the shape its source promises."""
    cex_last = (F.startswith(F.schema_of_variant(v), F.lit("OBJECT"))
                & is_text(v, "$.lastPrice") & text_at(v, "$.lastPrice").rlike(DECIMAL_TEXT)
                & is_text(v, "$.quoteVolume") & text_at(v, "$.quoteVolume").rlike(DECIMAL_TEXT))
    cex_list = (F.coalesce(array_size(v, "$") > 0, F.lit(False))
                & numeric_text_ok(v, "$[0].last") & numeric_text_ok(v, "$[0].quote_volume"))
    cex_book = (F.coalesce(json_type(v, "$.success") == "BOOLEAN", F.lit(False))
                & F.coalesce(F.startswith(json_type(v, "$.data"), F.lit("ARRAY")), F.lit(False)))
    getter = F.lit(False)
    for name, need in GETTER_MIN_RESULTS.items():
        ok = F.coalesce(array_size(v, "$.result") >= need, F.lit(False))
        for pos in GETTER_NUMBER_POSITIONS[name]:
            ok = ok & numeric_text_ok(v, f"$.result[{pos}]")
        getter = F.when(method == name, ok).otherwise(getter)
    return (F.when(source == "cex_last", cex_last)
            .when(source == "cex_list", cex_list)
            .when(source == "cex_book", cex_book)
            .when(source.isin(*POOL_SOURCES), getter)
            .otherwise(F.lit(False)))


def failure_reason(source: Column, method: Column, payload: Column, v: Column) -> Column:
    """Why a landed payload is unusable ('source', 'empty', 'invalid', 'shape'), or null."""
    known = source.isin(*CEX_SOURCES, *POOL_SOURCES)
    return (F.when(~known, F.lit("source"))
            .when(blank(payload), F.lit("empty"))
            .when(v.isNull(), F.lit("invalid"))
            .when(~shape_ok(source, method, v), F.lit("shape")))
