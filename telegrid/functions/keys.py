"""Message key parsing: ``tenant/template/device``."""

from pyspark.sql import Column, functions as F


def key_parts(key_text: str | Column) -> Column:
    """Split a key into ``struct<tenant_id, template_id, device_id, key_valid>``.

    Trailing '/' characters are removed, then the text is split on '/'.  With
    exactly three parts the ids are those parts (each may be empty) and the key
    is valid; otherwise all three ids are '' and the key is invalid.  A null key
    gives null ids and ``key_valid`` false.
    """
    k = F.col(key_text) if isinstance(key_text, str) else key_text
    # The split is bound to a lambda variable so it runs once per key.
    return F.transform(
        F.array(F.split(F.regexp_replace(k, r"/+\z", ""), "/", -1)),
        lambda p: F.when(
            k.isNull(),
            F.struct(*[F.lit(None).cast("string").alias(c) for c in ("tenant_id", "template_id", "device_id")],
                     F.lit(False).alias("key_valid")))
        .when(F.size(p) == 3,
              F.struct(p[0].alias("tenant_id"), p[1].alias("template_id"), p[2].alias("device_id"),
                       F.lit(True).alias("key_valid")))
        .otherwise(F.struct(F.lit("").alias("tenant_id"), F.lit("").alias("template_id"),
                            F.lit("").alias("device_id"), F.lit(False).alias("key_valid"))))[0]


def measurement_name(template_id: str | Column) -> Column:
    """The measurement a template's points are written to: ``io_<template>_property``."""
    t = F.col(template_id) if isinstance(template_id, str) else template_id
    return F.concat(F.lit("io_"), t, F.lit("_property"))
