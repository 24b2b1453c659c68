"""Secret scan of texts: known formats, and high-entropy strings in sliding windows.

Known formats are found by pattern.  Other candidates are long runs of key-like
characters.  For each character class a window slides along a run; the Shannon entropy of
its characters follows from counts that change by one character out and one in.  A run is
a secret when a window reaches the entropy of its class, unless the allow-list explains it.

Everything is a Spark SQL expression on one row, so the scan needs no shuffle.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

# Kind, pattern with the secret as its group, and the least length of that group.  Shorter
# matches are dropped after matching, so they still use up their text.
KINDS = (
    ("assign", r"""(?i)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6),
    ("access", r"(AKIA[A-Z0-9]+)", 20),
    ("hex", r"([0-9a-f]{24,})", 24),
)
CANDIDATE = ("entropy", r"([A-Za-z0-9+/_=-]{20,})", 20)

_ALNUM = "0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Characters of a class, window length, least entropy of a window in bits.
CLASSES = (
    ("0123456789ABCDEF", 24, 3.0),
    (_ALNUM, 20, 3.7),
    (_ALNUM + "+/=", 20, 3.8),  # base64
    (_ALNUM + "_=-", 20, 3.8),  # URL-safe base64
)
# Strings that only look random: UUIDs, numbers, placeholders.
ALLOWED = (
    r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$",
    r"^[0-9_=+/-]+$",
    r"(?i)(example|sample|placeholder|changeme|xxxx)",
)
# Also strings whose parts between these signs are all of one kind: words and short numbers, or
# words that may end in a number, as in paths and names; each is shorter than any window.
SIGNS = r"[/_=+-]+"
ALLOWED_PARTS = (
    r"^([A-Za-z]+|[0-9]{1,4})$",
    r"^([A-Z]?[a-z]{1,14}[0-9]{0,4}|[A-Z]{1,15}[0-9]{0,4}|[0-9]{1,4})$",
)
_SPANS = "array<struct<start:int,kind:int,end:int,value:string>>"


def _spans(text: Column, kind: int, pattern: str, least: int) -> Column:
    """Matches of a pattern in code points, end exclusive.

    ``regexp_extract_all`` gives the matches and ``split`` the text between them, so the
    running sum of their lengths gives the places.
    """
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(1)).alias("value"))

    def step(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["gap"])
        end = start + F.coalesce(F.length(part["match"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end"), part["value"].alias("value"))
        keep = F.coalesce(F.length(part["value"]) >= least, F.lit(False))
        return F.struct(end.alias("at"), F.when(keep, F.concat(state["spans"], F.array(span))).otherwise(state["spans"]).alias("spans"))

    found = F.aggregate(parts, F.struct(F.lit(0).alias("at"), F.array().cast(_SPANS).alias("spans")), step, lambda s: s["spans"])
    return F.when(text.rlike(pattern), found).otherwise(F.array().cast(_SPANS))


def peak_entropy(run: Column, alphabet: str, window: int, enough: float = math.inf) -> Column:
    """The highest Shannon entropy, in bits, of ``window`` neighbouring characters of ``run``,
    or that of the first window that has ``enough``.

    ``run`` holds characters of ``alphabet`` only.  With c as the count of a character in the
    window, the entropy is log2(window) less the sum of c * log2(c) over window; each step
    changes two counts, and so two terms of that sum.  A shorter run has 0 bits.
    """
    codes = F.transform(F.filter(F.split(run, ""), lambda c: c != ""), lambda c: F.instr(F.lit(alphabet), c) - 1)

    def term(count: Column) -> Column:
        return F.when(count > 1, count * F.log2(count.cast("double"))).otherwise(0.0)

    def step(codes: Column, s: Column, code: Column) -> Column:
        out = F.get(codes, s["at"] - window)
        old = F.get(s["counts"], out)
        rest = F.transform(s["counts"], lambda c, i: c - F.when(i == out, 1).otherwise(0))
        now = F.get(rest, code)
        total = s["sum"] - F.coalesce(term(old) - term(old - 1), F.lit(0.0)) + term(now + 1) - term(now)
        bits = F.when(s["at"] + 1 >= window, F.log2(F.lit(float(window))) - total / window).otherwise(0.0)
        return F.struct((s["at"] + 1).alias("at"), F.transform(rest, lambda c, i: c + F.when(i == code, 1).otherwise(0)).alias("counts"),
                        total.alias("sum"), F.greatest(s["most"], bits).alias("most"))

    start = F.struct(F.lit(0).alias("at"), F.array_repeat(F.lit(0), len(alphabet)).alias("counts"), F.lit(0.0).alias("sum"), F.lit(0.0).alias("most"))

    def slide(codes: Column) -> Column:
        return F.aggregate(codes, start, lambda s, code: F.when(s["most"] >= enough, s).otherwise(step(codes, s, code)), lambda s: s["most"])

    return F.transform(F.array(codes), slide)[0]  # the characters are listed once


def _secret(value: Column) -> Column:
    """Whether a candidate holds a window of high entropy and no allow-list entry fits."""
    parts = F.filter(F.split(value, SIGNS), lambda part: part != "")

    def all_like(pattern: str) -> Column:
        return F.forall(parts, lambda part: part.rlike(pattern))

    allowed = reduce(lambda a, b: a | b, [*map(value.rlike, ALLOWED), *map(all_like, ALLOWED_PARTS)])

    def high(alphabet: str, window: int, least: float) -> Column:
        runs = F.regexp_extract_all(value, F.lit(f"([{alphabet}]{{{window},}})"), F.lit(1))
        return F.exists(runs, lambda run: peak_entropy(run, alphabet, window, least) >= least)

    return F.when(allowed, False).otherwise(reduce(lambda a, b: a | b, [high(*c) for c in CLASSES]))


def find_secrets(text: Column) -> Column:
    """Secrets of a text, by place: an array of (start, kind, end, value) in code points, end
    exclusive.  ``kind`` counts KINDS, then CANDIDATE; known formats are always kept, and a
    candidate only where it overlaps none.  A null or empty text has none.
    """
    text = F.coalesce(text, F.lit(""))
    known = F.concat(*[_spans(text, i, pattern, least) for i, (_, pattern, least) in enumerate(KINDS)])
    _, pattern, least = CANDIDATE

    def merged(known: Column) -> Column:
        more = F.filter(_spans(text, len(KINDS), pattern, least), lambda c: ~F.exists(
            known, lambda k: (k["start"] < c["end"]) & (c["start"] < k["end"])) & _secret(c["value"]))
        return F.array_sort(F.concat(known, more))

    return F.transform(F.array(known), merged)[0]


def mask_secrets(text: Column, secrets: Column, mark: str = "[secret]") -> Column:
    """The text with each secret span replaced by a mark; overlapping spans share one."""
    def step(state: Column, span: Column) -> Column:
        piece = F.concat(F.substring(text, state["at"] + 1, span["start"] - state["at"]), F.lit(mark))
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"),
                        F.when(span["start"] >= state["at"], F.concat(state["parts"], F.array(piece))).otherwise(state["parts"]).alias("parts"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    masked = F.aggregate(secrets, start, step, lambda s: F.concat(F.concat_ws("", s["parts"]), F.substring(text, s["at"] + 1, F.length(text))))
    return F.when(F.size(secrets) > 0, masked).otherwise(text)


def document_secrets(spark, sf_dir: str) -> DataFrame:
    """Secrets of every document of the folder: counts and places by kind, never the secrets themselves."""
    names = F.array(*[F.lit(k[0]) for k in (*KINDS, CANDIDATE)])

    def places(spans: Column) -> Column:
        return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])))

    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select(
        "doc_id", F.transform(find_secrets(F.col("text")), lambda s: s.dropFields("value")).alias("found"))

    def count(i: int) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == i)).cast("long")

    counts = [count(i).alias(f"n_{kind}") for i, (kind, _, _) in enumerate(KINDS)]
    return docs.select("doc_id", *counts, F.sha2(places(F.filter("found", lambda s: s["kind"] < len(KINDS))), 256).alias("base_sha256"),
                       places(F.col("found")).alias("spans"))
