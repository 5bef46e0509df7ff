"""Secrets in texts: known formats, and strings that look random.

Assignments to password-like names, access keys and long hex strings are found
by pattern.  Other long tokens are tested for randomness within the encoding
that their letters suggest: uniform use of its alphabet (chi-squared), runs
above and below its middle, and correlation of neighbours.  The three give one
p-value; it is spread evenly for random strings and near 0 for others.  Within
each length class, a step-up rule (Benjamini and Hochberg, 1995) sorts out low
p-values, in a class of one token as in one of millions.  Of the rest, only
p-values are reported that the corpus-wide histogram shows to be rarely
anything but random.

All work is done by Spark SQL expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quiver.llm.spans import count_of, listed, no_spans, overlaps, with_matches
from quiver.session import fresh_folder
from quiver.sources.tables import read_table

NAME = r"(?i:password|passwd|secret|token|api_?key)"
VALUE = r"[\"']?\x20*+[:=]\x20*+[\"']?([A-Za-z0-9+/_.=-]++)"
ASSIGN, ACCESS, HEX = NAME + VALUE, r"AKIA[A-Z0-9]{14,}+", r"[0-9a-f]{16,}+"
# a long token; those without a digit or a letter are left to the other rules
TOKEN = r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])(?=[0-9+/_-]*+[A-Za-z])[A-Za-z0-9+/_-]{20,}+"
# letters from rare to frequent in names and words, so that these gather at one end of an alphabet
DIGITS, LOWER = "0123456789", "zqxjkvbpygfwmucldrhsnioate"
UPPER = LOWER.upper()
# encodings from narrow to wide: the letters of one, and its alphabet in order
ENCODINGS = [("^[0-9a-f]+$", DIGITS + "abcdef"), ("^[0-9A-F]+$", DIGITS + "ABCDEF"),
             ("^[A-Z2-7]+$", "234567" + UPPER), ("^[0-9a-z]+$", DIGITS + LOWER), ("^[0-9A-Z]+$", DIGITS + UPPER),
             ("", DIGITS + UPPER + "+/" + LOWER + "-_")]
BINS = 20
# p-values by half powers of two; the last level takes all that are lower
LEVELS = 60
# largest share of random strings among those that the step-up rule sorts out
LOST_SHARE = 0.05
# largest share of non-random strings among those reported
FALSE_SHARE = 0.1


def randomness(token: Column) -> Column:
    """The p-value of the hypothesis that ``token`` is random in its encoding."""
    alphabet = F.coalesce(*[F.when(token.rlike(letters), F.lit(a)) for letters, a in ENCODINGS])
    k = F.char_length(alphabet).cast("double")
    n = F.char_length(token).cast("double")
    codes = F.transform(F.split(token, "(?<=.)(?=.)"), lambda c: F.instr(alphabet, c).cast("double") - 0.5)

    def total(values: Column) -> Column:
        return F.aggregate(values, F.lit(0.0), lambda a, x: a + x)

    def tests(codes: Column) -> Column:
        squares = total(F.transform(F.array_distinct(codes), lambda c: F.pow(
            F.size(F.filter(codes, lambda x: x == c)).cast("double"), F.lit(2.0))))
        uniform = (squares * k / n - n - (k - 1)) / F.sqrt(2 * (k - 1) * (n - 1) / n)
        pairs = F.arrays_zip(F.slice(codes, F.lit(1), F.size(codes) - 1).alias("a"),
                             F.slice(codes, F.lit(2), F.size(codes) - 1).alias("b"))
        turns = total(F.transform(pairs, lambda p: F.when((p.a > k / 2) != (p.b > k / 2), 1.0).otherwise(0.0)))
        runs = (turns - (n - 1) / 2) / F.sqrt((n - 1) / 4)
        spread = (k * k - 1) / 12
        serial = total(F.transform(pairs, lambda p: (p.a - k / 2) * (p.b - k / 2))) / spread / F.sqrt(n - 1)
        q = (uniform * uniform + runs * runs + serial * serial) / 3
        # chi-squared with 3 degrees as a normal value (Wilson and Hilferty), then a logistic tail
        z = (F.pow(q, F.lit(1 / 3)) - (1 - 2 / 27)) / math.sqrt(2 / 27)
        return 1 / (1 + F.exp(1.702 * z))

    return F.element_at(F.transform(F.array(codes), tests), 1)


def class_limits(tokens: DataFrame) -> DataFrame:
    """``(size_class, bin, stop)``: the lowest bin of p-values that few but random strings have, and ``stop``.

    ``stop`` is the first level that the step-up rule sorts out in the length
    class.  Random strings fill all bins of their class alike.  Their number in
    each is taken from the upper half; what a bin holds beyond it is false.
    Other strings gather at the low end, so all higher bins are good, too.
    """
    counts = tokens.groupBy("size_class", "bin", "level").agg(F.count("*").alias("n"))
    by_class = Window.partitionBy("size_class")  # at most a row for each level
    low = counts.groupBy("size_class", "level").agg(F.sum("n").alias("n")).withColumns({
        "all": F.sum("n").over(by_class), "lower": F.sum("n").over(by_class.orderBy(F.desc("level")))})
    out = F.pow(F.lit(2.0), -F.col("level") / 2) * F.col("all") <= LOST_SHARE * F.col("lower")
    stops = low.groupBy("size_class").agg(F.coalesce(F.min(F.when(out, F.col("level"))), F.lit(LEVELS + 1)).alias("stop"))
    counts = counts.join(stops, "size_class").where("level < stop").groupBy("size_class", "stop", "bin").agg(
        F.sum("n").alias("n"))
    even = counts.groupBy("size_class").agg(F.greatest(F.lit(1.0), F.sum(
        F.when(F.col("bin") >= BINS // 2, F.col("n")).otherwise(0)) / (BINS // 2)).alias("even"))
    return counts.join(even, "size_class").where(
        F.col("n") - F.col("even") - 2 * F.sqrt("even") <= FALSE_SHARE * F.col("n")).groupBy(
        "size_class", "stop").agg(F.min("bin").alias("bin"))


def find_secrets(docs: DataFrame) -> DataFrame:
    """``(doc_id, base, random)`` for every row of ``docs(doc_id, text)``: arrays of spans.

    ``base`` holds the spans found by pattern, ``random`` further tokens that
    look random.  A null text is empty and has none.  Repeated rows and null
    ids are kept as they are.
    """
    spark = docs.sparkSession
    text = F.col("text")
    digit = text.rlike("[0-9]")
    found = with_matches(docs.select("doc_id", "text"), {
        "assign": (ASSIGN, text.contains("=") | text.contains(":")), "access": (ACCESS, text.contains("AKIA")),
        "hex": (HEX, text.isNotNull()), "token": (TOKEN, digit)})
    long_value = F.filter("assign", lambda s: F.char_length(F.regexp_extract(s.text, ASSIGN, 1)) >= 12)
    path = fresh_folder(spark, "secrets")
    # a token takes in every letter around it, so an access key or hex string that it meets lies within
    found.select("doc_id", F.concat(long_value, "access", "hex").alias("base"), "token", long_value.alias("assign")).select(
        "doc_id", "base", F.transform(F.filter("token", lambda s: ~s.text.rlike(f"{ACCESS}|{HEX}") & ~overlaps(
            s, F.col("assign"))), lambda s: F.struct(
            s.alias("span"), F.floor(F.log2(F.char_length(s.text))).cast("int").alias("size_class"),
            randomness(s.text).alias("p"))).alias("token")
    ).write.parquet(path)
    # a p-value of 0 has no logarithm and gets the last level
    found = spark.read.parquet(path).withColumn("token", F.transform("token", lambda t: F.struct(
        t.span.alias("span"), t.size_class.alias("size_class"),
        F.least(F.floor(t.p * BINS), F.lit(BINS - 1)).cast("int").alias("bin"),
        F.least(F.floor(-2 * F.log2(t.p)), F.lit(LEVELS)).cast("int").alias("level"))))
    limits = class_limits(found.select(F.inline("token"))).agg(
        F.collect_set(F.struct("size_class", "bin", "stop")).alias("limits"))  # one row: a limit for each doubling of length
    return found.crossJoin(F.broadcast(limits)).select("doc_id", "base", F.transform(
        F.filter("token", lambda t: F.exists("limits", lambda c: (c.size_class == t.size_class) & (t.bin >= c.bin)
                                                       & (t.level < c.stop))),
        lambda t: t.span).alias("random"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, digest and list of the secrets in each document of ``documents``."""
    found = find_secrets(read_table(spark, folder, "documents"))
    return found.select(
        "doc_id", *[count_of(F.col("base"), kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")],
        F.sha2(listed(F.col("base")), 256).alias("base_sha256"),
        listed(F.concat("base", F.coalesce("random", no_spans()))).alias("spans"))
