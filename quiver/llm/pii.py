"""Personal data in texts: known formats, and identifiers found by their context.

E-mail and IP addresses, card and phone numbers are found by pattern.  They are
the seeds of a bootstrap: the one to three words before them ("account no: ",
"call me on ") become lexical patterns.  Patterns and the identifiers they introduce form a
graph; a few rounds of scoring pass confidence from known identifiers to
patterns and on to unknown ones.  Identifiers behind trusted patterns are
personal data too, whatever their format.

All work is done by Spark SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quiver.llm.spans import SPAN, count_of, listed, no_spans, overlaps, with_matches
from quiver.session import fresh_folder
from quiver.sources.tables import read_table

# \G and the look-behind let a match start only where a run of its letters does
EMAIL = (r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = r"(?=[0-9])(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
KINDS = ("email", "ip", "card", "phone")
# up to three words, and an identifier with a digit; a space may lack only after a colon or the like.  Words and what
# comes before the digit have at most 50 characters, so that long texts without spaces take linear time
WORD = r"\p{L}[^\s0-9]{0,49}+\x20"
LABEL = rf"(?<!\p{{L}})((?:{WORD}){{0,2}}(?:{WORD}|\p{{L}}{{1,50}}+[:#=]))"
LABELLED = LABEL + r"(?=[^\s0-9]{0,50}+[0-9])(?:\+?[0-9(][\x20().0-9-]{7,}[0-9]|[^\s,;]{4,}[^\s,;.!?])"
ROUNDS = 3
LEAST_CONFIDENCE = 0.8
# a pattern is judged as if it had introduced this many unknown identifiers more
DOUBT = 1.0


def with_base_spans(docs: DataFrame) -> DataFrame:
    """``docs`` with ``base``: the spans of the known formats in its column ``text``."""
    text = F.col("text")
    digit = text.rlike("[0-9]")
    found = with_matches(docs, {"email": (EMAIL, text.contains("@")), "ip": (IP, digit),
                                "card": (CARD, digit), "phone": (PHONE, text.contains("+"))})

    def digits(s: Column) -> Column:
        return F.regexp_replace(s.text, "[^0-9]", "")

    def valid_card(s: Column) -> Column:
        return F.char_length(digits(s)).between(12, 19) & F.call_function("luhn_check", digits(s))

    small = r"^0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"
    return found.withColumn("base", F.concat(
        "email", F.filter("ip", lambda s: F.forall(F.split(s.text, r"\."), lambda part: part.rlike(small))),
        F.filter("card", valid_card),
        F.filter("phone", lambda s: F.char_length(digits(s)).between(9, 15)))).drop(*KINDS)


def trusted_labels(mentions: DataFrame) -> DataFrame:
    """Labels of ``mentions(label, identifier, known)`` that introduce personal data.

    A label's confidence is the mean score of its identifiers, less some doubt
    for rare ones; an identifier's is 1 if it is known and else that of its
    best label.  Words of running text pass on their confidence only once they are
    trusted, or common ones would raise their own.
    """
    passed_on = F.when((F.col("confidence") >= LEAST_CONFIDENCE) | F.col("label").rlike("[:#=]$"),
                       F.col("confidence")).otherwise(0.0)
    edges = mentions.groupBy("label", "identifier").agg(F.max(F.col("known").cast("double")).alias("known"))
    scored = edges.withColumn("score", F.col("known"))
    for step in range(ROUNDS):
        labels = scored.groupBy("label").agg((F.sum("score") / (F.count("*") + DOUBT)).alias("confidence"))
        if step < ROUNDS - 1:
            best = edges.join(labels, "label").groupBy("identifier").agg(F.max(passed_on).alias("best"))
            scored = edges.join(best, "identifier").withColumn("score", F.greatest("known", "best"))
    return labels.where(F.col("confidence") >= LEAST_CONFIDENCE).select("label")


def labelled_identifiers(docs: DataFrame) -> DataFrame:
    """``(id, mark, extra)``: spans behind trusted labels, by ``doc_id`` and a hash of the text."""
    text = F.col("text")
    labelled = with_base_spans(docs.select("doc_id", "text").where(text.rlike("[0-9]")))
    labelled = with_matches(labelled, {"context": (LABELLED, F.lit(True))})
    path = fresh_folder(docs.sparkSession, "labelled-identifiers")
    labelled.select(F.col("doc_id").alias("id"), F.xxhash64("text").alias("mark"), "base",
                    F.explode("context").alias("span")).select(
        "id", "mark", F.regexp_extract("span.text", "^" + LABELLED, 1).alias("before"), "span", "base").select(
        "id", "mark", F.split(F.lower(F.rtrim("before")), r"\x20").alias("words"),
        F.expr("substring(span.text, char_length(before) + 1)").alias("identifier"),
        F.col("span.end").alias("end"), "span", "base").select(
        "id", "mark", "words", "identifier", "end", overlaps(F.struct(
            (F.col("end") - F.char_length("identifier")).alias("start"), "end"), F.col("base")).alias("known")).write.parquet(path)
    # the last word before an identifier, the last two and the last three
    mentions = docs.sparkSession.read.parquet(path).withColumn("label", F.explode(F.transform(
        F.sequence(F.lit(1), F.size("words")), lambda n: F.array_join(F.slice("words", -n, n), " ")))).drop("words")
    span = F.struct((F.col("end") - F.char_length("identifier")).alias("start"), F.lit(len(KINDS)).alias("rank"), "end",
                    F.lit("identifier").alias("kind"), F.col("identifier").alias("text"))
    return mentions.where("not known").join(trusted_labels(mentions), "label").groupBy("id", "mark").agg(
        F.collect_set(span).cast(SPAN).alias("extra"))


def with_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with arrays of spans: ``base`` of known formats, ``extra`` found by context.

    A null text is empty and has none.  Repeated rows are treated alike; input
    columns named like a result are replaced.
    """
    extra = labelled_identifiers(docs)
    return with_base_spans(docs).join(
        extra, F.col("doc_id").eqNullSafe(F.col("id")) & (F.xxhash64("text") == F.col("mark")), "left").drop(
        "id", "mark").withColumn("extra", F.coalesce("extra", no_spans()))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, digest and list of the personal data in each document of ``documents``."""
    found = with_personal_data(read_table(spark, folder, "documents").select("doc_id", "text"))
    return found.select(
        "doc_id", *[count_of(F.col("base"), kind).alias(f"n_{kind}") for kind in KINDS],
        F.sha2(listed(F.col("base")), 256).alias("base_sha256"), listed(F.concat("base", "extra")).alias("spans"))


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with every span of personal data in ``text`` replaced by its kind, as in ``[email]``.

    ``n_chars`` follows the new text where there is such a column.
    """
    named = docs.select(F.struct(*docs.columns).alias("row"), "doc_id", "text")
    found = with_personal_data(named).withColumn("spans", F.array_sort(F.concat("base", "extra")))

    def add(done: Column, s: Column) -> Column:
        """Text up to the span and its kind; a span that overlaps the last one extends it."""
        gap = F.substring("text", done.at + 1, s.start - done.at)
        return F.struct(
            F.when(s.start < done.at, done.text).otherwise(F.concat(done.text, gap, F.lit("["), s.kind, F.lit("]"))).alias("text"),
            F.greatest(done.at, s.end).alias("at"))

    start = F.struct(F.lit("").alias("text"), F.lit(0).alias("at"))
    masked = F.when(F.size("spans") == 0, F.col("text")).otherwise(F.aggregate(
        "spans", start, add, lambda done: F.concat(done.text, F.substring("text", done.at + 1, F.char_length("text")))))
    found = found.select("row", masked.alias("text"))
    new = {"text": F.col("text"), "n_chars": F.char_length("text").cast(
        docs.schema["n_chars"].dataType if "n_chars" in docs.columns else "bigint")}
    return found.select(*[new[c].alias(c) if c in new else F.col("row")[c].alias(c) for c in docs.columns])
