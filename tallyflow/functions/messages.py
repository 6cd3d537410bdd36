"""Tolerant parsing of output messages into (productId, count).

The rule:

* the UTF-8 value must be a JSON object, or the record is dirty;
* ``count`` may be absent, null or empty text (count is null), a JSON boolean
  (1 or 0), or a number or numeric text that, truncated toward zero, fits a
  32-bit integer; anything else makes the record dirty;
* ``productId`` is the field's string as decoded, another JSON value as its
  JSON text, or null when absent or null;
* a dirty record has null productId and count.

Everything runs as built-in SQL expressions over Spark's VARIANT type, so the
parse stays in the JVM and inside generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def message_fields(value: Column) -> dict[str, Column]:
    """Columns ``productId``, ``count`` and ``is_valid`` parsed from a string value."""
    return message_fields_from_doc(strict_json(value), value)


END = "end of value"


def strict_json(value: Column) -> Column:
    """The parsed JSON value (VARIANT), null unless the text is one JSON value and nothing else.

    Spark's parser stops after the first value. Inside an array whose last
    element is a mark, text behind the value breaks the array or moves the mark.
    """
    array = F.call_function("try_parse_json", F.concat(F.lit("["), value, F.lit(f', "{END}"]')))
    mark = F.call_function("try_variant_get", array, F.lit("$[1]"), F.lit("string"))
    more = F.call_function("variant_get", array, F.lit("$[2]"))
    return F.when((mark == END) & more.isNull(), F.call_function("variant_get", array, F.lit("$[0]")))


def number_text(value: Column, field: str) -> Column:
    """The number in ``field`` of a JSON object as it is written there, null where the field holds something else.

    Goes through the strings, numbers and brackets of ``value`` and keeps count of
    the open brackets, so fields of the same name further inside don't matter.
    """
    tokens = F.regexp_extract_all(value, F.lit(r'"(?:[^"\\]|\\.)*+"|[{}\[\]:]|-?[0-9][0-9.eE+-]*'), F.lit(0))

    def step(state: Column, token: Column) -> Column:
        here = (state["open"] == 1) & (state["last"] == ":") & (state["before"] == f'"{field}"')
        return F.struct(
            (state["open"] + F.when(token.isin("{", "["), 1).when(token.isin("}", "]"), -1).otherwise(0)).alias("open"),
            state["last"].alias("before"), token.alias("last"),
            F.when(here & token.rlike("^[-0-9]"), token).otherwise(state["found"]).alias("found"))

    start = F.struct(F.lit(0).alias("open"), F.lit("").alias("before"), F.lit("").alias("last"),
                     F.lit(None).cast("string").alias("found"))
    return F.aggregate(tokens, start, step)["found"]


def message_fields_from_doc(doc: Column, value: Column) -> dict[str, Column]:
    """The same fields from an already parsed ``value`` (VARIANT, null when unparsable)."""
    doc_type = F.call_function("schema_of_variant", doc)
    is_object = doc.isNotNull() & doc_type.startswith("OBJECT")

    count = F.call_function("variant_get", doc, F.lit("$.count"))
    count_type = F.call_function("schema_of_variant", count)
    count_text = F.call_function("try_variant_get", count, F.lit("$"), F.lit("string"))
    count_empty = (count.isNull() | (count_type == "VOID")
                   | ((count_type == "STRING") & (count_text == "")))
    count_num = F.call_function("try_variant_get", count, F.lit("$"), F.lit("decimal(38,10)"))
    # Truncate toward zero, then require the 32-bit range.
    truncated = F.when(count_num >= 0, F.floor(count_num)).otherwise(F.ceil(count_num))
    # Plain notation is cut at the point as text, so no digit is rounded away first.
    digits = F.regexp_extract(count_text, r"^\s*([+-]?[0-9]*)(?:\.[0-9]*)?\s*$", 1)
    truncated = F.when(count_num.isNotNull() & digits.rlike("[0-9]"), digits.try_cast("decimal(38,0)")) \
        .otherwise(truncated.cast("decimal(38,0)"))
    fits = truncated.between(F.lit(-2147483648), F.lit(2147483647))
    valid = is_object & (count_empty | (truncated.isNotNull() & fits))

    product = F.call_function("variant_get", doc, F.lit("$.productId"))
    product_type = F.call_function("schema_of_variant", product)
    product_text = F.when(product.isNull() | (product_type == "VOID"), F.lit(None).cast("string")) \
        .when(product_type == "STRING",
              F.call_function("try_variant_get", product, F.lit("$"), F.lit("string"))) \
        .when(product_type.rlike("DECIMAL|DOUBLE|FLOAT"),
              F.coalesce(number_text(value, "productId"), F.to_json(product))) \
        .otherwise(F.to_json(product))

    return {
        "productId": F.when(valid, product_text),
        "count": F.when(valid & ~count_empty, truncated.cast("int")),
        "is_valid": F.coalesce(valid, F.lit(False)),
    }


def parse_message(value: Column) -> Column:
    """The parsed message as a struct (productId, count), null when dirty."""
    f = message_fields(value)
    return F.when(f["is_valid"], F.struct(f["productId"].alias("productId"),
                                          f["count"].alias("count")))
