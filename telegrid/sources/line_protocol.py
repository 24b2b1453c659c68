"""Reader for points exported as line protocol text.

Lines are taken apart with patterns whose repeats never step back, so long texts need neither
deep recursion nor repeated tries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ..schemas import POINT_FIELD_COLUMNS, TAG_COLUMNS

_NAME = r"(?:[^\\, ]|\\.)++"
_KEY = r"(?:[^\\,= ]|\\.)++"
_VALUE = r'(?:"(?:[^"\\]|\\.)*+"|[^", ]++)'
LINE = rf"(?s)^({_NAME})((?:,{_KEY}={_KEY})*+) ({_KEY}={_VALUE}(?:,{_KEY}={_VALUE})*+) (-?[0-9]++)\z"
TAG = rf"(?s)({_KEY})=({_KEY})"
FIELD = rf"(?s)({_KEY})=({_VALUE})"
TRUE, FALSE = ["t", "T", "true", "True", "TRUE"], ["f", "F", "false", "False", "FALSE"]

# Why a line is set aside, in the order they are checked.
REASONS = ["not_a_point", "bad_time", "unknown_tag", "bad_value"]


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Text lines (``value``), each ended by a newline alone: texts may hold carriage returns."""
    return spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(path)


def _plain(text: Column) -> Column:
    """A name or key without its escapes."""
    return F.regexp_replace(text, r"\\([,= ])", "$1")


def _unquoted(text: Column) -> Column:
    """A quoted text without quotes and escapes; pairs of backslashes are set apart first."""
    parts = F.split(F.substring(text, F.lit(2), F.length(text) - 2), r"\\\\")
    return F.array_join(F.transform(parts, lambda p: F.replace(F.replace(p, F.lit('\\"'), F.lit('"')), F.lit("\\n"), F.lit("\n"))), "\\")


def _pairs(text: Column, pattern: str) -> Column:
    """``key=value`` pairs as an array of structs; values stay as written."""
    keys, texts = (F.regexp_extract_all(text, F.lit(pattern), F.lit(i)) for i in (1, 2))
    return F.zip_with(keys, texts, lambda k, t: F.struct(k.alias("key"), t.alias("text")))


def _typed(pair: Column) -> Column:
    """A field with its kind and value; kind is null if the value can't be read."""
    text = pair["text"]
    whole = F.when(text.rlike(r"^[-+]?[0-9]++i\z"), F.regexp_replace(text, "i$", "").try_cast("bigint"))
    number = F.when(text.rlike(r"^[-+]?([0-9]++([.][0-9]*+)?|[.][0-9]++)([eE][-+]?[0-9]++)?\z"), text.try_cast("double"))
    truth = F.when(text.isin(TRUE), True).when(text.isin(FALSE), False)
    quoted = F.when(text.startswith('"'), _unquoted(text))
    kind = (F.when(quoted.isNotNull(), "string").when(truth.isNotNull(), "boolean")
            .when(whole.isNotNull(), "long").when(number.isNotNull(), "double"))
    return F.struct(_plain(pair["key"]).alias("field"), kind.alias("kind"), whole.alias("l"), number.alias("d"),
                    truth.alias("b"), quoted.alias("s"))


def parse_lines(lines: DataFrame) -> DataFrame:
    """``lines`` (``value``) with ``reason``, null for a readable line, and ``point``: its name, tags,
    time and typed fields.  A line is set aside as a whole, whatever part of it can't be read."""
    # Generators keep the optimizer from copying the patterns into every place that uses a part.
    groups = F.struct(*[F.regexp_extract("value", LINE, i).alias(c) for i, c in enumerate(["name", "tags", "fields", "time"], 1)])
    parts = lines.select("value", F.explode(F.array(groups)).alias("_parts"))
    tags = F.transform(_pairs(F.col("_parts.tags"), TAG), lambda t: F.struct(_plain(t["key"]).alias("key"), _plain(t["text"]).alias("text")))
    point = F.struct(
        _plain(F.col("_parts.name")).alias("name"), tags.alias("tags"), F.col("_parts.time").try_cast("bigint").alias("time_ms"),
        F.transform(_pairs(F.col("_parts.fields"), FIELD), _typed).alias("fields"))
    parts = parts.select("value", F.explode(F.array(point)).alias("point"))
    reason = (F.when(F.coalesce(F.col("point.name"), F.lit("")) == "", REASONS[0])
              .when(F.col("point.time_ms").isNull(), REASONS[1])
              .when(F.exists("point.tags", lambda t: ~t["key"].isin(TAG_COLUMNS)), REASONS[2])
              .when(F.exists("point.fields", lambda f: f["kind"].isNull()), REASONS[3]))
    return parts.select("value", reason.alias("reason"), "point")


def unreadable_lines(parsed: DataFrame) -> DataFrame:
    """The lines set aside, with the reason."""
    return parsed.where("reason IS NOT NULL").select(F.col("value").alias("line"), "reason")


def line_fields(parsed: DataFrame) -> DataFrame:
    """One row per readable line and field, with the tags as plain columns."""
    def tag(name: str) -> Column:
        return F.get(F.filter("point.tags", lambda t: t["key"] == name), F.lit(0))["text"].alias(name)

    return parsed.where("reason IS NULL").select(
        "point.name", *[tag(c) for c in TAG_COLUMNS], "point.time_ms", F.inline("point.fields")).select(*POINT_FIELD_COLUMNS)
