"""Jobs over post bodies (``posts``): line scans and line-ending token counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quiver.functions.tokens import last_field, text_lines

from quiver.operators import sketches, text
from quiver.sources.tables import posts

POST_LINES_SQL = """select post_id, (generate_subscripts(parts, 1))::bigint as line_no, unnest(parts) as value
from (select post_id, string_split(body, chr(10)) as parts from posts)"""

# last non-empty space field of every line; '' for an empty line
LAST_TOKEN_COUNTS_SQL = """with l as (select unnest(string_split(body, chr(10))) as value from posts),
t as (select case when value = '' then ''
                  when regexp_replace(value, ' +$', '') = '' then null
                  else list_last(string_split(regexp_replace(value, ' +$', ''), ' ')) end as token from l)
select token, count(*) as n from t where token is not null group by token"""


def _posts(spark: SparkSession, folder: str) -> DataFrame:
    return posts(spark, folder).select("post_id", "body")


def post_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every post body cut into its lines, as a text scan would read them."""
    return text.post_lines(_posts(spark, folder))


def post_line_values(spark: SparkSession, folder: str) -> DataFrame:
    """Only the line text of every post, ``(value)``."""
    return post_lines(spark, folder).select("value")


def last_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How many post lines end in each token (space separator)."""
    return text.last_token_counts(post_line_values(spark, folder), " ")


LAST_TOKEN_COUNTS_BY_LANG_SQL = """with l as (select lang, unnest(string_split(body, chr(10))) as value from posts),
t as (select lang, case when value = '' then ''
                  when regexp_replace(value, ' +$', '') = '' then null
                  else list_last(string_split(regexp_replace(value, ' +$', ''), ' ')) end as token from l)
select lang, token, count(*) as n from t where token is not null group by lang, token"""


def last_token_counts_by_lang(spark: SparkSession, folder: str) -> DataFrame:
    """Line-ending token counts per declared post language (null when undeclared)."""
    lines = posts(spark, folder).select(
        "lang", F.explode(text_lines(F.col("body"))).alias("value"))
    tokens = lines.select("lang", last_field(F.col("value"), " ").alias("token")).where(
        F.col("token").isNotNull())
    return tokens.groupBy("lang", "token").agg(F.count(F.lit(1)).alias("n"))


def frequent_line_endings(spark: SparkSession, folder: str) -> DataFrame:
    """The tokens that end at least one in a thousand lines of post text, in bounded memory."""
    lines = posts(spark, folder).select(F.explode(text_lines(F.col("body"))).alias("value"))
    return sketches.frequent_tokens(lines.select(last_field(F.col("value"), " ").alias("token")))
