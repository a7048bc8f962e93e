"""Secrets in texts: fixed patterns, and strings that look random.

Three patterns find credentials by their form. Encoded random keys of any form
are found by tests on every long string that is not a plain word:

- its alphabet is inferred (hexadecimal and base 36 in either case, base 32, base 64);
- chi-squared uniformity over that alphabet, a runs test around the alphabet's
  middle and lag-one serial correlation must all be consistent with random
  symbols;
- an ordinary string of the same length and alphabet must be unlikely to
  repeat symbols as rarely as this one. That probability falls with length, so
  short strings need stronger evidence. The Benjamini-Hochberg rule over all
  strings of the corpus bounds the share of ordinary strings among the finds.

Everything is a DataFrame expression; positions count code points.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGN = r"""(?:(?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{14,}"
HEX = r"[0-9a-f]{16,}"
# Long runs of encoding symbols, without words in one case (with or without a capital).
_SYMBOL = "[A-Za-z0-9+/_-]"
ENCODED = rf"(?<!{_SYMBOL})(?![A-Za-z]?[a-z]+(?!{_SYMBOL}))(?![A-Z]+(?!{_SYMBOL})){_SYMBOL}{{20,}}"
KINDS = ("assign", "access", "hex", "random")

# Alphabet, and how often two symbols of ordinary text restricted to it are equal
# (from published English letter frequencies; digits count as evenly spread).
ENCODINGS = {
    "^[0-9a-f]+$": ("0123456789abcdef", 0.20),
    "^[0-9A-F]+$": ("0123456789ABCDEF", 0.20),
    "^[A-Z2-7]+$": ("ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", 0.066),
    "^[0-9a-z]+$": ("0123456789abcdefghijklmnopqrstuvwxyz", 0.066),
    "^[0-9A-Z]+$": ("0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ", 0.066),
    "": ("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", 0.066),
}
FALSE_DISCOVERY_RATE = 0.01
_CONSISTENT = 3.29  # standard deviations; 0.1 % of random strings exceed it
_LOG_BINS_PER_UNIT = 20


def _spans(text: Column, pattern: str, kind: str) -> Column:
    """array<struct(start, end, kind, found)> of the matches of a pattern, left to right."""
    gaps, found = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    element = "struct<start:int,end:int,kind:int,found:string>"
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{element}>").alias("spans"))

    def step(state: Column, x: Column) -> Column:
        begin = state["at"] + F.length(x["gap"])
        end = begin + F.length(x["found"])
        span = F.struct(begin.alias("start"), end.alias("end"), F.lit(KINDS.index(kind)).alias("kind"), x["found"].alias("found"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    pairs = F.zip_with(F.slice(gaps, F.lit(1), F.size(found)), found, lambda g, m: F.struct(g.alias("gap"), m.alias("found")))
    return F.when(text.rlike(pattern), F.aggregate(pairs, start, step)["spans"]).otherwise(F.array().cast(f"array<{element}>"))


def _tail(z: Column) -> Column:
    """log10 of the normal probability below z, for z <= 0 (a close upper bound far from 0)."""
    x = F.greatest(-z, F.lit(0.0))
    return F.when(x < 1, F.lit(math.log10(0.5)) - x * 0.5).otherwise(-x * x / 2 / math.log(10) - F.log10(x * math.sqrt(2 * math.pi)))


def _judged(found: Column) -> Column:
    """struct(random, log_p): whether the tests accept randomness, and how unlikely an ordinary string looks like this."""
    result = None
    for form, (alphabet, repeat) in reversed(ENCODINGS.items()):
        k, n = len(alphabet), F.length(found).cast("double")
        chars = F.split(F.translate(found, "-_", "+/"), "")
        times = F.aggregate(F.array_distinct(chars), F.lit(0.0), lambda s, c: s + F.pow(F.size(F.filter(chars, lambda x: x == c)).cast("double"), F.lit(2.0)))
        chi = times * k / n - n
        # Wilson-Hilferty: the cube root of chi-squared over its degrees is nearly normal.
        spread = 2 / (9 * (k - 1))
        uniform = (F.pow(F.greatest(chi, F.lit(0.0)) / (k - 1), F.lit(1 / 3)) - (1 - spread)) / math.sqrt(spread)
        value = F.transform(chars, lambda c: (F.instr(F.lit(alphabet), c) - (k + 1) / 2) / k)
        steps = F.zip_with(F.slice(value, F.lit(1), F.size(value) - 1), F.slice(value, F.lit(2), F.size(value) - 1), lambda a, b: F.struct(a.alias("a"), b.alias("b")))
        turns = F.size(F.filter(steps, lambda s: (s["a"] < 0) != (s["b"] < 0)))
        runs = (turns - (n - 1) / 2) / F.sqrt((n - 1) / 4)
        serial = F.aggregate(steps, F.lit(0.0), lambda s, x: s + x["a"] * x["b"]) * 12 / F.sqrt(n - 1)
        pairs, equal = n * (n - 1) / 2, (times - n) / 2
        ordinary = (equal - pairs * repeat) / F.sqrt(pairs * repeat * (1 - repeat))
        accepted = (uniform < _CONSISTENT) & (F.abs(runs) < _CONSISTENT) & (F.abs(serial) < _CONSISTENT)
        judged = F.struct(accepted.alias("random"), _tail(ordinary).alias("log_p"))
        result = judged if result is None else F.when(found.rlike(form), judged).otherwise(result)
    return result


def discovery_limit(docs: DataFrame, rate: float = FALSE_DISCOVERY_RATE) -> float:
    """log10 of the largest probability that the Benjamini-Hochberg rule accepts over all long strings of `docs`.

    Only a histogram of the probabilities (in steps of a twentieth of a power of ten) reaches the driver.
    """
    found = docs.select(F.explode(F.regexp_extract_all(F.coalesce("text", F.lit("")), F.lit(ENCODED), F.lit(0))).alias("found"))
    step = F.greatest(F.ceil(_judged(F.col("found"))["log_p"] * _LOG_BINS_PER_UNIT), F.lit(-300 * _LOG_BINS_PER_UNIT))
    bins = found.select(step.alias("step")).groupBy("step").agg(F.count("*").alias("n")).orderBy("step").collect()
    total, seen, limit = sum(r["n"] for r in bins), 0, -math.inf
    for r in bins:
        seen += r["n"]
        if r["step"] / _LOG_BINS_PER_UNIT <= math.log10(rate * seen / total):
            limit = r["step"] / _LOG_BINS_PER_UNIT
    return limit


def find_secrets(docs: DataFrame, rate: float = FALSE_DISCOVERY_RATE) -> DataFrame:
    """`docs` with `secrets`: array<struct(start, end, kind)> by start, then kind as in KINDS.

    Matches of one pattern never overlap; those of different patterns may. A
    random-looking string inside another find is not repeated. Null texts are
    empty. Every column and row of `docs` stays; a column named `secrets` is replaced.
    """
    limit = discovery_limit(docs, rate)
    text = F.coalesce(F.col("text"), F.lit(""))
    assigned = F.filter(_spans(text, ASSIGN, "assign"), lambda s: F.length(F.regexp_extract(s["found"], ASSIGN, 1)) >= 12)
    fixed = F.concat(assigned, _spans(text, ACCESS, "access"), _spans(text, HEX, "hex"))
    encoded = F.filter(_spans(text, ENCODED, "random"), lambda s: _accepted(s["found"], limit))
    with_spans = docs.withColumn("secrets", F.struct(fixed.alias("fixed"), encoded.alias("encoded")))
    fixed, encoded = F.col("secrets.fixed"), F.col("secrets.encoded")
    new = F.filter(encoded, lambda s: ~F.exists(fixed, lambda b: (b["start"] <= s["start"]) & (s["end"] <= b["end"])))
    plain = F.transform(F.concat(fixed, new), lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end")))
    return with_spans.withColumn("secrets", F.array_sort(plain)).withColumn(
        "secrets", F.transform("secrets", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), F.element_at(F.array(*map(F.lit, KINDS)), s["kind"] + 1).alias("kind")))
    )


def _accepted(found: Column, limit: float) -> Column:
    judged = _judged(found)
    return judged["random"] & (judged["log_p"] <= F.lit(limit))


def redacted(text: Column, secrets: Column, mark: str = "[secret]") -> Column:
    """The text with every stretch of secrets replaced by a mark."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(state: Column, s: Column) -> Column:
        fresh = s["start"] >= state["at"]
        gap = F.substring(text, state["at"] + 1, F.greatest(s["start"] - state["at"], F.lit(0)))
        return F.struct(
            F.greatest(state["at"], s["end"]).alias("at"),
            F.when(fresh, F.concat(state["out"], gap, F.lit(mark))).otherwise(state["out"]).alias("out"),
        )

    done = F.aggregate(secrets, start, step)
    return F.when(F.size(secrets) == 0, text).otherwise(F.concat(done["out"], F.substring(text, done["at"] + 1, F.length(text))))


def without_secrets(docs: DataFrame, rate: float = FALSE_DISCOVERY_RATE) -> DataFrame:
    """`docs` with every secret in `text` replaced by a mark; `n_chars`, where present, follows the text."""
    found = find_secrets(docs.select("text", F.struct("*").alias("document")), rate)
    clean = found.select("document", F.when(F.col("text").isNotNull(), redacted(F.col("text"), F.col("secrets"))).alias("clean"))
    new = {"text": F.col("clean"), "n_chars": F.length("clean").cast(docs.schema["n_chars"].dataType) if "n_chars" in docs.columns else None}
    return clean.select(*(new[c].alias(c) if c in new else F.col("document")[c].alias(c) for c in docs.columns))
