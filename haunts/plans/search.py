"""Search in the titles and descriptions of saved content, Chinese text included."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from haunts.operators.dedup import latest_per_key
from haunts.session import fresh_dir
from haunts.sources.tables import scan_table

RESULTS = 20
#: How soon more occurrences of a term stop to matter, and how much long texts lose (the usual values of BM25).
SATURATION, LENGTH_WEIGHT = 1.2, 0.75

# A Chinese character is a term of its own; other letters and digits form terms together.
_TERM = r"\p{IsHan}|[\p{L}\p{Nd}&&[^\p{IsHan}]]+"


def terms(text: Column | str) -> Column:
    """The terms of a text in order, in lower case; a NULL text has none."""
    return F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(_TERM), F.lit(0))


@dataclass(frozen=True)
class TermIndex:
    """A stored index: ``postings`` (term, content_id, times, length) sorted by term, and statistics of the texts."""

    postings: DataFrame
    n_texts: int
    mean_length: float


def write_index(contents: DataFrame, path: str) -> None:
    """Index the latest title and description of every content under ``path``.

    Postings are sorted by term over all files, so a search reads only the row
    groups that may hold its terms, and a term in most texts spreads over many.
    """
    latest = latest_per_key(contents.select("id", "title", "description", "updated_at"), ["id"])
    texts = latest.select(F.col("id").alias("content_id"), F.concat(terms("title"), terms("description")).alias("terms"))
    postings = texts.select("content_id", F.size("terms").cast("long").alias("length"), F.explode("terms").alias("term"))
    postings = postings.groupBy("term", "content_id", "length").agg(F.count(F.lit(1)).alias("times"))
    n = int(contents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (postings.repartitionByRange(n, "term", "content_id").sortWithinPartitions("term", "content_id")
     .write.parquet(f"{path}/postings"))
    found = contents.sparkSession.read.parquet(f"{path}/postings")
    found.agg(F.count_distinct("content_id").alias("n_texts"), F.coalesce(F.sum("times"), F.lit(0)).alias("n_terms")).write.parquet(
        f"{path}/statistics")


def read_index(spark: SparkSession, path: str) -> TermIndex:
    totals = spark.read.parquet(f"{path}/statistics").first()
    return TermIndex(spark.read.parquet(f"{path}/postings"), totals.n_texts, totals.n_terms / max(totals.n_texts, 1))


def search(index: TermIndex, queries: DataFrame, key: str, results: int = RESULTS) -> DataFrame:
    """The best ``results`` texts for each query: ``key``, content_id, rank and score.

    ``queries`` has the ``key`` and its ``terms``, of which repeats count once.
    Rare terms weigh more. Scores are rounded to 6 decimals; equal ones are
    ranked by content_id.
    """
    wanted = queries.select(key, F.explode(F.array_distinct("terms")).alias("term"))
    hits = index.postings.join(wanted.select("term").distinct(), "term", "left_semi")
    n = F.col("n_with")
    weights = hits.groupBy("term").agg(F.count(F.lit(1)).alias("n_with")).select(
        "term", F.log(1 + (index.n_texts - n + 0.5) / (n + 0.5)).alias("weight"))
    relative = F.col("length") / F.lit(index.mean_length or 1.0)
    worth = (SATURATION + 1) * F.col("times") / (
        F.col("times") + SATURATION * (1 - LENGTH_WEIGHT + LENGTH_WEIGHT * relative))
    scored = (hits.join(wanted.join(weights, "term"), "term").groupBy(key, "content_id")
              .agg(F.round(F.sum(F.col("weight") * worth), 6).alias("score")))
    rank = F.row_number().over(Window.partitionBy(key).orderBy(F.desc("score"), "content_id"))
    return scored.withColumn("rank", rank).where(F.col("rank") <= results).select(key, "content_id", "rank", "score")


def content_for_properties(index: TermIndex, property_mapping: DataFrame) -> DataFrame:
    """Content whose text fits the English and Chinese names of each active property best."""
    names = F.concat(terms("english_display_name"), terms("zhtw_display_name")).alias("terms")
    return search(index, property_mapping.where("is_active").select(F.col("id").alias("property_id"), names), "property_id")


def content_for_properties_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Index the contents, store the index and search it for every curated property."""
    path = fresh_dir(spark, "content_index")
    write_index(scan_table(spark, source_dir, "contents"), path)
    return content_for_properties(read_index(spark, path), scan_table(spark, source_dir, "property_mapping"))


# Reference SQL (DuckDB) over the source tables. Spaces around Chinese characters make each a term of its own.
def _terms_sql(text: str) -> str:
    return (f"regexp_extract_all(regexp_replace(lower(coalesce({text}, '')), '(\\p{{Han}})', ' \\1 ', 'g'), "
            "'[\\p{L}\\p{Nd}\\p{Han}]+')")


CONTENT_FOR_PROPERTIES_SQL = f"""
WITH texts AS (SELECT id, {_terms_sql('title')} || {_terms_sql('description')} AS terms
  FROM contents QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1),
docs AS (SELECT id, len(terms) AS l, unnest(terms) AS term FROM texts),
hits AS (SELECT id, l, term, count(*) AS f FROM docs GROUP BY ALL),
totals AS (SELECT count(DISTINCT id) AS n_all, sum(f) / count(DISTINCT id) AS a FROM hits),
terms AS (SELECT term, count(*) AS n FROM hits GROUP BY 1),
wanted AS (SELECT DISTINCT id AS property_id,
  unnest({_terms_sql('english_display_name')} || {_terms_sql('zhtw_display_name')}) AS term FROM property_mapping WHERE is_active),
scored AS (SELECT property_id, id AS content_id,
    round(sum(ln(1 + (n_all - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * l / a))), 6) AS score
  FROM wanted JOIN terms USING (term) JOIN hits USING (term), totals GROUP BY ALL)
SELECT property_id, content_id, row_number() OVER (PARTITION BY property_id ORDER BY score DESC, content_id)::INT AS rank, score
FROM scored QUALIFY rank <= 20"""
