"""JSON message body decoding with built-in expressions.

A body is ``{"id", "gateway", "equipment", "fields": {PROP: {"time": ms, "value": any}}}``.
Decoding keeps the document order of ``fields`` (``pos``), keeps the JSON type of
each value (so ``1``, ``1.0``, ``"1"`` stay distinct), and gives a reason instead
of failing when a body cannot be decoded.

Nearly every body is read by one parse on the JVM side: the body and an end mark in an array,
with ``fields`` as ``map<string, struct<time: bigint, value: variant>>``.  It counts only if
nothing in the text was unexpected.  Values that are an object, an array or a negative zero
need a second parse for their text.

The other bodies, which mostly are set aside, are read step by step to find the reason:

1. the body and an end mark in ``[...]`` as an array of a header struct whose
   members are text -- reaching the mark as second element means the body is
   exactly one JSON value, and the header keeps ``fields`` as compact JSON text;
2. ``fields`` as ``map<string, struct<time: bigint, value: variant>>`` --
   document order and repeated names are kept; a time that is missing, null,
   quoted or fractional reads as null (the record is set aside), a sample that
   is not an object fails the whole map (likewise); each value is typed
   through ``schema_of_variant``;
3. only for bodies that may hold an object, an array or a negative zero: ``fields`` as
   ``map<string, struct<value: string>>`` to get that value's compact text with
   its member order intact (a variant sorts object members).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

# Reasons a record is set aside, in the order they are checked.
QUARANTINE_REASONS = ["null_key", "null_body", "bad_json", "no_fields", "bad_sample"]

# A body whose parse left nothing unread, with its samples and with the texts of its values.
BODY_SCHEMA = "body array<struct<id:string,gateway:string,equipment:string,fields:{fields},end_of_body:boolean>>, unread string"
HEADER_ARRAY_SCHEMA = "array<struct<id:string,gateway:string,equipment:string,fields:string,end_of_body:boolean>>"
# Follows the body in the array: reached only if the body is one whole JSON value.
END_MARK = '{"end_of_body":true}'
STRICT = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
STRICT_WHOLE = STRICT.replace(")", ", 'columnNameOfCorruptRecord', 'unread')")
SAMPLES_SCHEMA = "map<string,struct<time:bigint,value:variant>>"
VALUE_TEXT_SCHEMA = "map<string,struct<value:string>>"

# Values whose text is needed.
TEXT_VALUE = r'"value"[ \\t\\r\\n]*:[ \\t\\r\\n]*([{\\[]|-0)'

# Variant type names (as schema_of_variant prints them) per value kind.
_LONG_TYPES = "('BIGINT','INT','SMALLINT','TINYINT')"
_KIND_SQL = f"""CASE
  WHEN vt IS NULL OR vt = 'VOID' THEN 'null'
  WHEN vt IN {_LONG_TYPES} THEN 'long'
  WHEN vt = 'BOOLEAN' THEN 'boolean'
  WHEN vt = 'STRING' THEN 'string'
  WHEN vt LIKE 'DECIMAL%' OR vt IN ('DOUBLE','FLOAT') THEN 'double'
  WHEN vt LIKE 'OBJECT%' OR vt LIKE 'ARRAY%' THEN 'json'
  ELSE 'string' END"""


def value_sql(v: str, vt: str, text: str) -> dict[str, str]:
    """SQL of the typed value columns of a sample: its variant, the variant's type and its text."""
    # An object that repeats a member has no variant, but its text shows what it is.
    no_variant = f"{v} IS NULL AND coalesce(left({text}, 1) IN ('{{', '['), false)"
    as_double = f"variant_get({v}, '$', 'double')"
    # A number too large for a double is kept as text.
    infinite = f"{vt} = 'DOUBLE' AND abs({as_double}) = double('Infinity')"
    return {
        "value_kind": f"CASE WHEN {no_variant} THEN 'json' WHEN {infinite} THEN 'string' ELSE {_KIND_SQL.replace('vt', vt)} END",
        "value_long": f"CASE WHEN {vt} IN {_LONG_TYPES} THEN variant_get({v}, '$', 'bigint') END",
        # A variant decimal has no negative zero, the text keeps the sign of -0.0.
        "value_double": f"""CASE WHEN {vt} LIKE 'DECIMAL%' AND startswith({text}, '-') AND {as_double} = 0 THEN CAST('-0.0' AS DOUBLE)
                                 WHEN {infinite} THEN NULL
                                 WHEN {vt} LIKE 'DECIMAL%' OR {vt} IN ('DOUBLE','FLOAT') THEN {as_double} END""",
        "value_bool": f"CASE WHEN {vt} = 'BOOLEAN' THEN variant_get({v}, '$', 'boolean') END",
        "value_string": f"""CASE WHEN {vt} = 'STRING' THEN variant_get({v}, '$', 'string')
                                 WHEN {infinite} THEN string({as_double})
                                 WHEN {vt} LIKE 'OBJECT%' OR {vt} LIKE 'ARRAY%' OR ({no_variant}) THEN {text} END""",
    }


def parse_bodies(df: DataFrame, body_col: str = "body_text", key_col: str = "key_text") -> DataFrame:
    """Add ``reason``, ``msg_id``, ``gateway_id``, ``equipment_id`` and ``samples`` to a frame
    holding body and key text.

    ``reason`` is null when the record decodes; ``samples`` is then the array, in document order,
    of ``struct<pos, prop_id, time_ms, variant, value_text>`` keeping only the last entry of a
    repeated name (null when the record is set aside).  Most jobs need one row for each sample;
    ``type_readings`` types the values there, which is much faster than inside an array.

    Each step is a column that the next ones use more than once, so the optimizer keeps it
    and no body is parsed twice.
    """
    def whole(fields: str) -> str:
        return f"""from_json(concat('{{"body":[', {body_col}, ',{END_MARK}]}}'), '{BODY_SCHEMA.format(fields=fields)}', {STRICT_WHOLE})"""

    # An end mark of its own, or names written with escapes: read step by step.
    at_once = f"""CASE WHEN _o.unread IS NULL AND size(_o.body) = 2 AND _o.body[1].end_of_body AND _o.body[0].fields IS NOT NULL
        AND NOT contains({body_col}, 'end_of_body') AND NOT contains({body_col}, '\\\\u') THEN _o.body[0] END"""
    one_object = f"""CASE WHEN size(_w) = 2 AND _w[1].end_of_body AND _w[0] IS NOT NULL
        AND regexp_like({body_col}, '^[ \\t\\r\\n]*[{{]') THEN _w[0] END"""
    # A text that looks like an object is not one; only bodies with a text there pay for the closer look.
    is_object = (f"""(NOT regexp_like({body_col}, '"fields"[ \\t\\r\\n]*:[ \\t\\r\\n]*"') """
                 f"""OR from_json(concat('[', {body_col}, ']'), 'array<struct<fields:map<string,string>>>')[0].fields IS NOT NULL)""")
    reason = f"""CASE WHEN {key_col} IS NULL THEN 'null_key'
        WHEN {body_col} IS NULL THEN 'null_body'
        WHEN _p IS NULL AND _h IS NULL THEN 'bad_json'
        WHEN _p IS NULL AND (NOT coalesce(startswith(_h.fields, '{{'), false) OR NOT {is_object}) THEN 'no_fields'
        WHEN _raw IS NULL OR exists(map_values(_raw), x -> x.time IS NULL) THEN 'bad_sample' END"""
    # Value texts, parsed only for bodies that may need them: objects, arrays and negative zeros.
    # ``fields`` is compact text, so a value follows its name directly.
    needs_text = " OR ".join(f"contains(_h.fields, '\"value\":{start}')" for start in ("{", "[", "-0"))
    texts = f"""CASE WHEN _p IS NOT NULL THEN
        CASE WHEN regexp_like({body_col}, '{TEXT_VALUE}') THEN map_values({whole(VALUE_TEXT_SCHEMA)}.body[0].fields).value END
        WHEN {needs_text} THEN map_values(from_json(_h.fields, '{VALUE_TEXT_SCHEMA}')).value END"""
    lists = {"pos": "CASE WHEN size(_raw) > 0 THEN sequence(0, size(_raw) - 1) ELSE cast(array() AS array<int>) END",
             "prop_id": "map_keys(_raw)", "time_ms": "map_values(_raw).time", "variant": "map_values(_raw).value",
             "value_text": f"coalesce({texts}, cast(array() AS array<string>))"}
    # Only bodies that repeat a property name pay for removing the earlier entries.
    kept = """CASE WHEN reason IS NOT NULL THEN NULL WHEN size(array_distinct(samples.prop_id)) = size(samples) THEN samples
        ELSE filter(samples, x -> NOT exists(samples, y -> y.prop_id = x.prop_id AND y.pos > x.pos)) END"""
    out = df.withColumn("_o", F.expr(whole(SAMPLES_SCHEMA))).withColumn("_p", F.expr(at_once))
    out = out.withColumn("_w", F.expr(f"CASE WHEN _p IS NULL THEN from_json(concat('[', {body_col}, ',{END_MARK}]'), '{HEADER_ARRAY_SCHEMA}', {STRICT}) END"))
    out = out.withColumn("_h", F.expr(one_object))
    out = out.withColumn("_raw", F.expr(f"CASE WHEN _p IS NOT NULL THEN _p.fields WHEN startswith(_h.fields, '{{') THEN from_json(_h.fields, '{SAMPLES_SCHEMA}') END"))
    out = out.select(*df.columns, F.expr(reason).alias("reason"), *[F.expr(f"CASE WHEN _p IS NOT NULL THEN _p.{c} ELSE _h.{c} END").alias(f"{n}_id")
                       for c, n in (("id", "msg"), ("gateway", "gateway"), ("equipment", "equipment"))],
                     F.struct(*[F.expr(e).alias(c) for c, e in lists.items()]).alias("_lists"))
    out = out.withColumn("samples", F.arrays_zip(*[F.col(f"_lists.{c}") for c in lists])).drop("_lists")
    return out.withColumn("samples", F.expr(kept))


def type_samples(parsed: DataFrame) -> DataFrame:
    """Parsed bodies with typed ``samples``: ``array<struct<pos, prop_id, time_ms, value_kind,
    value_long, value_double, value_bool, value_string>>``."""
    values = ", ".join(f"'{c}', {e}" for c, e in value_sql("x.s.variant", "x.vt", "x.s.value_text").items())
    return parsed.withColumn("samples", F.expr(f"""transform(
        transform(samples, s -> named_struct('s', s, 'vt', schema_of_variant(s.variant))),
        x -> named_struct('pos', x.s.pos, 'prop_id', x.s.prop_id, 'time_ms', x.s.time_ms, {values}))"""))


def type_readings(samples: DataFrame) -> DataFrame:
    """One row for each parsed sample, its ``variant`` and ``value_text`` replaced by the typed value columns."""
    rows = samples.withColumn("_vt", F.expr("schema_of_variant(variant)"))
    return rows.withColumns({c: F.expr(e) for c, e in value_sql("variant", "_vt", "value_text").items()}).drop("variant", "value_text", "_vt")


def value_struct_columns(prefix: str = "") -> list[Column]:
    """The typed value columns of a reading struct column named ``prefix``."""
    return [F.col(f"{prefix}{c}").alias(c) for c in
            ("value_kind", "value_long", "value_double", "value_bool", "value_string")]
