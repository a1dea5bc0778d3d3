"""Pages: one address per page, usage measures from raw exports, and a tested page report."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from webdelta.functions.change import ratio
from webdelta.functions.parsing import id_list_length, parse_id_list, url_or_unknown
from webdelta.functions.stats import normal_two_sided_p
from webdelta.operators.visits import latest_visits
from webdelta.session import scratch_path

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
RATES = ["bounce_rate", "exit_rate", "search_usage_pct", "scroll_25", "scroll_50", "scroll_75", "scroll_100"]


def page_address(url: Column, tracking_prefix: str = "utm_") -> Column:
    """The address shared by all spellings of a web page's URL; other texts are kept as they are.

    Fragment and tracking parameters go, the scheme becomes https, the host is
    lower-cased, and characters beyond ASCII are percent-encoded.
    """
    part = lambda group: F.regexp_extract(url, r"(?s)^[Hh][Tt][Tt][Pp][Ss]?://([^/?#]*)([^?#]*)(?:\?([^#]*))?", group)
    path, prefix = F.when(part(2) == "", "/").otherwise(part(2)), tracking_prefix.lower()
    kept = F.array_join(F.filter(F.split(part(3), "&"), lambda p: F.translate(F.substring(p, 1, len(prefix)), UPPER, LOWER) != prefix), "&")
    plain = F.concat(F.lit("https://"), F.translate(part(1), UPPER, LOWER), path, F.when(kept == "", "").otherwise(F.concat(F.lit("?"), kept)))
    pieces = F.regexp_extract_all(plain, F.lit(r"%[0-9A-Fa-f]{2}|[^\x00-\x7F]+|%|[\x00-\x24\x26-\x7F]+"), F.lit(0))
    encoded = F.transform(pieces, lambda p: F.when(p.rlike(r"^%[0-9A-Fa-f]{2}\z"), F.upper(p))
                          .when(p.rlike(r"^[^\x00-\x7F]"), F.regexp_replace(F.hex(F.encode(p, "UTF-8")), "(..)", "%$1")).otherwise(p))
    return F.when(url.rlike("^[Hh][Tt][Tt][Pp][Ss]?://"), F.array_join(encoded, "")).otherwise(url)


def url_page_map(visits: DataFrame, hits: DataFrame, tracking_prefix: str = "utm_") -> DataFrame:
    """Every URL text in the exports with its page address, its hits and the spellings of that page."""
    none = F.lit(0).cast("long").alias("n")
    ends = visits.select(F.explode(F.array("start_url", "end_url")).alias("url"), none)
    seen = hits.select("url", F.lit(1).cast("long").alias("n")).union(ends).where("url is not null")
    urls = (seen.groupBy("url").agg(F.sum("n").alias("hits"))
            .select("url", page_address(F.col("url"), tracking_prefix).alias("page"), "hits"))
    spellings = urls.groupBy("page").agg(F.count(F.lit(1)).alias("spellings"))
    return urls.join(spellings, "page").select("url", "page", "hits", "spellings")


def page_usage(visits: DataFrame, hits: DataFrame) -> DataFrame:
    """Views, sessions, conversions, dwell time, bounce and exit rate of every page and version.

    Each visit counts in its latest state; its pages are its listed hits that
    were exported, in order.
    """
    latest = latest_visits(visits.select("version", "visit_id", "watch_ids", "goal_ids", "loaded_at"))
    steps = latest.select(
        "version", "visit_id", (F.coalesce(id_list_length("watch_ids"), F.lit(0)) == 1).alias("bounced"),
        (F.coalesce(id_list_length("goal_ids"), F.lit(0)) > 0).alias("converts"),
        F.posexplode(parse_id_list("watch_ids")).alias("place", "watch_id"))
    pages = hits.select("version", "watch_id", url_or_unknown("url").alias("page"), "hit_ts").distinct()
    in_visit = Window.partitionBy("version", "visit_id").orderBy("place")
    views = steps.join(pages, ["version", "watch_id"]).select(
        "*", F.row_number().over(in_visit).alias("number"), F.lead("hit_ts").over(in_visit).alias("next_ts"),
        F.lead("page").over(in_visit).isNull().alias("last"),
        F.count(F.lit(1)).over(Window.partitionBy("version", "visit_id")).alias("pages"))
    stay = F.timestamp_diff("MICROSECOND", F.col("hit_ts"), F.col("next_ts"))
    per_visit = (views.withColumn("stay", F.when(stay >= 0, stay)).groupBy("version", "page", "visit_id").agg(
        F.count(F.lit(1)).alias("views"), F.any_value("converts").alias("converts"), F.any_value("pages").alias("pages"),
        F.sum("stay").alias("stay"), F.count("stay").alias("timed"), F.count_if("last").alias("exits"),
        F.count_if(F.col("number") == 1).alias("entries"), F.count_if((F.col("number") == 1) & F.col("bounced")).alias("bounces")))
    return per_visit.groupBy("version", "page").agg(
        F.sum("views").alias("views"), F.count(F.lit(1)).alias("sessions"), F.count_if("converts").alias("conversions"),
        F.try_divide(F.sum("stay"), F.sum("timed") * 1e6).alias("time_on_page_avg"),
        ratio(F.sum("bounces"), F.sum("entries")).alias("bounce_rate"), ratio(F.sum("exits"), F.sum("views")).alias("exit_rate"),
        F.avg("pages").alias("pages_per_session"))


def adjusted_p_values(tests: DataFrame, p_value: str = "p_value", q_value: str = "q_value") -> DataFrame:
    """Add Benjamini-Hochberg adjusted p-values over all rows; a null p-value has none.

    The tests are sorted over all tasks and written once.  Ranks and least
    values are worked out within each sorted part; between parts only one row
    per part is needed.
    """
    spark = tests.sparkSession
    path = scratch_path(spark, "sorted-tests")
    placed = tests.repartitionByRange(F.col(p_value).asc_nulls_last()).withColumn("_part", F.spark_partition_id())
    placed.write.parquet(path)
    rows = spark.read.schema(placed.schema).parquet(path)
    known = rows.where(F.col(p_value).isNotNull())
    parts, over_all = known.groupBy("_part").agg(F.count(F.lit(1)).alias("_n")), Window.partitionBy(F.lit(0))
    offsets = parts.select("_part", F.sum("_n").over(over_all).alias("_all"),
                           (F.sum("_n").over(over_all.orderBy("_part")) - F.col("_n")).alias("_before"))
    rank = F.row_number().over(Window.partitionBy("_part").orderBy(p_value)) + F.col("_before")
    scaled = known.join(offsets, "_part").withColumn("_scaled", F.col(p_value) * F.col("_all") / rank)
    onward = Window.partitionBy(F.lit(0)).orderBy(F.desc("_part")).rowsBetween(Window.unboundedPreceding, -1)
    later = scaled.groupBy("_part").agg(F.min("_scaled").alias("_least")).select("_part", F.min("_least").over(onward).alias("_later"))
    here = F.min("_scaled").over(Window.partitionBy("_part").orderBy(F.desc(p_value)))
    adjusted = scaled.join(later, "_part").withColumn(q_value, F.least(here, "_later"))
    return adjusted.select(*tests.columns, q_value).union(
        rows.where(F.col(p_value).isNull()).select(*tests.columns, F.lit(None).cast("double")))


def tested_page_rates(pages: DataFrame, base: str = "v1", cand: str = "v2", level: float = 0.05) -> DataFrame:
    """Every page rate in both versions with a z-test, corrected for the number of tests made."""
    number = lambda c: F.when(~F.isnan(c), F.col(c))
    values = F.struct("page", F.col("sessions").alias("n"), F.struct(
        *[number(r).alias(r) for r in RATES], F.try_divide("conversions", "sessions").alias("conversion_rate")).alias("rates"))
    of = lambda version: F.max(F.when(F.col("version") == version, values))
    both = pages.groupBy("page_id").agg(of(base).alias("a"), of(cand).alias("b")).where("a is not null and b is not null")
    rows = both.select("page_id", "a.page", F.col("a.n").alias("n1"), F.col("b.n").alias("n2"), F.inline(F.array(*[
        F.struct(F.lit(r).alias("metric"), F.col(f"a.rates.{r}").alias("version_a"), F.col(f"b.rates.{r}").alias("version_b"))
        for r in [*RATES, "conversion_rate"]])))
    a, b, n1, n2 = (F.col(c) for c in ("version_a", "version_b", "n1", "n2"))
    pooled = F.try_divide(n1 * a + n2 * b, n1 + n2)
    spread = F.when((n1 > 0) & (n2 > 0) & (pooled > 0) & (pooled < 1), F.sqrt(pooled * (1 - pooled) * (F.try_divide(F.lit(1), n1) + F.try_divide(F.lit(1), n2))))
    tested = rows.select("page_id", "page", "metric", "version_a", "version_b", F.try_divide(b - a, a).alias("relative_change"),
                         F.try_divide(b - a, spread).alias("z_score"))
    adjusted = adjusted_p_values(tested.withColumn("p_value", normal_two_sided_p(F.col("z_score"))))
    return adjusted.withColumn("significant", F.coalesce(F.col("q_value") <= level, F.lit(False)))
