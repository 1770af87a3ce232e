"""Strict JSON parsing, and typed access to ``VARIANT`` values without Spark's lenient type coercion."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "misfit",
}


def with_json_object(
    df: DataFrame, output_col: str, text: Column, schema: str
) -> DataFrame:
    """Parse ``text`` with the DDL ``schema`` into ``output_col``; null unless it is exactly one complete JSON object.

    ``from_json`` alone accepts truncated input and trailing content, so the text is wrapped in an envelope that
    ends with the text's checksum. The parser reaches the checksum only after reading a well-formed value. When a
    field does not match ``schema``, the parser skips ahead and may hide a syntax error, so those few rows are
    validated by a second parse that converts none of their fields.

    JSON allows duplicate keys, but Spark drops the whole ``VARIANT`` unless the session permits them. There is no
    per-call option, so as a side effect this enables the setting on the session of ``df``.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    checksum = F.xxhash64(text)
    envelope = F.concat(
        F.lit('{"items":['),
        text,
        F.lit('],"seal":'),
        checksum.cast("string"),
        F.lit("}"),
    )
    parsed = F.from_json(
        envelope,
        f"items array<struct<{schema}>>, seal bigint, misfit string",
        _STRICT_JSON_OPTIONS,
    )
    is_object = (
        text.rlike(r"\A\s*\{")
        & (F.col("_parsed.seal") == checksum)
        & (F.array_size("_parsed.items") == 1)
        & (
            F.col("_parsed.misfit").isNull()
            | (
                F.from_json(envelope, "seal bigint", _STRICT_JSON_OPTIONS)["seal"]
                == checksum
            )
        )
    )
    # Exploding a one-element array blocks predicate pushdown, which would re-parse the text for downstream filters.
    parsed_df = df.withColumn("_parsed", F.explode(F.array(parsed)))
    return parsed_df.withColumn(
        output_col, F.explode(F.array(F.when(is_object, F.get("_parsed.items", 0))))
    ).drop("_parsed")


def json_number(value: Column) -> Column:
    """Extract a JSON number as a double. Strings such as ``"3"``, booleans and all other types become null."""
    is_number = F.schema_of_variant(value).substr(1, 4).isin("BIGI", "DECI", "DOUB")
    return F.when(is_number, F.try_variant_get(value, "$", "double"))


def json_as_long(value: Column) -> Column:
    """Extract an integral JSON number, such as ``3`` or ``3.0``, as a long. Anything else becomes null."""
    long_value = F.try_variant_get(value, "$", "bigint")
    return F.when(long_value == json_number(value), long_value)


def json_first_element(value: Column) -> Column:
    """Return the first element of a JSON array, or SQL null if there is none. A JSON null counts as an element."""
    return F.try_variant_get(value, "$[0]", "variant")


def json_as_double_array(value: Column) -> Column:
    """Convert a JSON array to an array of doubles, with null for each non-numeric element."""
    return F.transform(F.try_variant_get(value, "$", "array<variant>"), json_number)
