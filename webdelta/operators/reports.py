"""Reports: factual metric and goal reports, analysis payloads, saved-response checks, grades."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from webdelta.functions.change import abs_change_pct, change_sign, goal_change_pct, metric_change_pct, severity
from webdelta.functions.parsing import ID_TEXT, LOOSE_DECIMAL_TEXT, is_one_json_value
from webdelta.functions.text import format_value, metric_label

DUPLICATE_NAMES_CONF = "spark.sql.variant.allowDuplicateKeys"
JSON_OPTIONS = {"ignoreNullFields": "false"}
NUMERIC_VARIANT_TYPES = ["TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE"]


def metrics_report(significant: DataFrame, units: DataFrame) -> DataFrame:
    """Significant site metrics with their unit, baseline and candidate values and change."""
    return (significant.join(units.select("metric", "unit"), "metric", "left")
            .select("metric", "unit", F.col("v1_value").alias("version_a"),
                    F.col("v2_value").alias("version_b"),
                    F.col("change_percent").alias("relative_change")))


def goals_report(goal_cmp: DataFrame, labels: DataFrame, units: DataFrame) -> DataFrame:
    """Each goal with any significant change, its labels and **both** compared metrics.

    ``labels`` holds at most one row per goal id (see ``goals.catalog_labels``);
    goals missing from it keep NULL labels.
    """
    with_units = goal_cmp.join(units.select("metric", "unit"), "metric", "left")
    item = F.struct("metric", "unit", F.col("v1_value").alias("version_a"),
                    F.col("v2_value").alias("version_b"),
                    F.col("change_percent").alias("relative_change"))
    per_goal = (with_units.groupBy("goal_id")
                .agg(F.bool_or("is_significant").alias("_any"),
                     F.array_sort(F.collect_list(item)).alias("metrics"))
                .where("_any"))
    return (per_goal.join(labels, "goal_id", "left")
            .select("goal_id", "goal_name", "goal_description", "metrics"))


def analysis_document(items: DataFrame) -> DataFrame:
    """One row holding ``{"analysis": [...]}`` with every row of ``items`` as an item.

    A report holds one item per compared metric or goal, a bounded list, so
    gathering it into one document is safe.  Items are ordered by their
    first column; non-ASCII text stays unescaped.
    """
    first = items.columns[0]
    packed = F.struct(*[F.col(c) for c in items.columns])
    doc = items.agg(F.sort_array(F.collect_list(F.struct(F.col(first).alias("_k"),
                                                          packed.alias("_v")))).alias("_l"))
    return doc.select(F.to_json(F.struct(F.transform("_l", lambda e: e["_v"]).alias("analysis")),
                                JSON_OPTIONS).alias("document"))


def _metric_value(v1: str, v2: str, chg: str) -> Column:
    return F.struct(F.col(v1).alias("v1_value"), F.col(v2).alias("v2_value"),
                    F.col(chg).alias("change_percent"))


def full_metrics_payload(site_cmp: DataFrame, site: DataFrame) -> DataFrame:
    """One JSON document with the site comparison, its significant part, counts and a table profile.

    The comparison and the profile of the wide table are combined in a single
    aggregation over their union, so no join is needed between one-row frames.
    """
    cmp_rows = site_cmp.select(F.lit("cmp").alias("_src"), "metric", "v1_value", "v2_value",
                               "change_percent", "is_significant",
                               F.lit(None).cast("string").alias("version"))
    site_rows = site.select(F.lit("site").alias("_src"), F.lit(None).cast("string").alias("metric"),
                            F.lit(None).cast("double").alias("v1_value"),
                            F.lit(None).cast("double").alias("v2_value"),
                            F.lit(None).cast("double").alias("change_percent"),
                            F.lit(None).cast("boolean").alias("is_significant"),
                            F.col("version"))
    both = cmp_rows.unionByName(site_rows)
    is_cmp = F.col("_src") == "cmp"
    entry = F.struct(F.col("metric"), _metric_value("v1_value", "v2_value", "change_percent"))
    agg = both.agg(
        F.map_from_entries(F.collect_list(F.when(is_cmp, entry))).alias("metrics_comparison"),
        F.map_from_entries(F.collect_list(F.when(is_cmp & F.col("is_significant"), entry)))
        .alias("significant_changes_20pct"),
        F.count_if(is_cmp).alias("total_metrics"),
        F.count_if(is_cmp & F.col("is_significant")).alias("significant_changes_count"),
        F.count_if(~is_cmp).alias("total_rows"),
        F.sort_array(F.collect_set(F.when(~is_cmp, F.col("version")))).alias("versions_found"),
    )
    structure = F.struct(
        F.col("total_rows"), F.lit(len(site.columns)).alias("total_columns"),
        F.array(*[F.lit(c) for c in site.columns]).alias("columns"),
        F.array(*[F.lit(f.dataType.simpleString()) for f in site.schema.fields]).alias("data_types"),
        F.col("versions_found"))
    payload = F.struct("metrics_comparison", "significant_changes_20pct", "total_metrics",
                       "significant_changes_count", structure.alias("data_structure"))
    return agg.select(F.to_json(payload, JSON_OPTIONS).alias("payload"))


def goals_payload(goal_cmp: DataFrame, coverage: DataFrame, base: str = "v1",
                  cand: str = "v2") -> DataFrame:
    """One JSON document with per-goal comparisons, significant goals and version coverage."""
    value = _metric_value("v1_value", "v2_value", "change_percent")
    per_goal = goal_cmp.groupBy("goal_id").agg(
        F.max(F.when(F.col("metric") == "avg_steps", value)).alias("avg_steps"),
        F.max(F.when(F.col("metric") == "avg_duration_sec", value)).alias("avg_duration_sec"),
        F.map_from_entries(F.collect_list(F.when(F.col("is_significant"),
                                                 F.struct("metric", value)))).alias("_sig"))
    goal_rows = per_goal.select(
        F.lit("goal").alias("_src"), F.col("goal_id").cast("string").alias("_key"),
        F.struct("avg_steps", "avg_duration_sec").alias("_cmp"), "_sig",
        F.lit(None).cast("string").alias("version"),
        F.lit(None).cast("array<bigint>").alias("goal_ids"))
    cov_rows = coverage.where(F.col("version").isin(base, cand)).select(
        F.lit("cov").alias("_src"), F.lit(None).cast("string").alias("_key"),
        F.lit(None).cast(goal_rows.schema["_cmp"].dataType).alias("_cmp"),
        F.lit(None).cast(goal_rows.schema["_sig"].dataType).alias("_sig"),
        "version", "goal_ids")
    both = goal_rows.unionByName(cov_rows)
    is_goal = F.col("_src") == "goal"
    has_sig = is_goal & (F.size("_sig") > 0)

    def ids(ver: str) -> Column:
        return F.max(F.when(F.col("version") == ver, F.col("goal_ids")))

    agg = both.agg(
        F.map_from_entries(F.collect_list(F.when(is_goal, F.struct("_key", "_cmp"))))
        .alias("goals_comparison"),
        F.count_if(is_goal).alias("total_goals"),
        F.map_from_entries(F.collect_list(F.when(has_sig, F.struct("_key", "_sig"))))
        .alias("significant_goals"),
        F.count_if(has_sig).alias("significant_goals_count"),
        ids(base).alias("_a"), ids(cand).alias("_b"))
    empty = F.array().cast("array<bigint>")
    a_ids, b_ids = F.coalesce("_a", empty), F.coalesce("_b", empty)
    info = F.struct(F.size(a_ids).alias(f"{base}_goals_count"),
                    F.size(b_ids).alias(f"{cand}_goals_count"),
                    a_ids.alias(f"{base}_goal_ids"), b_ids.alias(f"{cand}_goal_ids"))
    payload = F.struct(info.alias("versions_info"), "goals_comparison", "total_goals",
                       "significant_goals", "significant_goals_count")
    return agg.select(F.to_json(payload, JSON_OPTIONS).alias("payload"))


def parsed_body(spark: SparkSession) -> Column:
    """The body as a VARIANT value, NULL unless its whole text is one JSON value by the standard's rules.

    Members that repeat a name are allowed, for which the session setting is
    turned on; the last one counts.
    """
    spark.conf.set(DUPLICATE_NAMES_CONF, "true")
    return F.when(is_one_json_value("body"), F.try_parse_json("body"))


def validate_responses(reports: DataFrame) -> DataFrame:
    """Validity, presence of an ``analysis`` array and its length for each saved response."""
    parsed = parsed_body(reports.sparkSession)
    n = F.array_size(F.try_variant_get(parsed, "$.analysis", "array<variant>"))
    valid = parsed.isNotNull()
    return reports.select(
        "report_id", "kind", valid.alias("is_valid"),
        F.when(valid, n.isNotNull()).alias("has_analysis"),
        F.when(valid, F.coalesce(n, F.lit(0))).cast("int").alias("n_items"),
        "body")


def _variant_type(v: Column, path: str) -> Column:
    return F.schema_of_variant(F.variant_get(v, path, "variant"))


def _variant_string(v: Column, name: str) -> Column:
    path = f"$.{name}"
    return F.when(_variant_type(v, path) == "STRING", F.variant_get(v, path, "string"))


def _variant_number(v: Column, name: str) -> Column:
    path = f"$.{name}"
    t = _variant_type(v, path)
    numeric = t.isin(*NUMERIC_VARIANT_TYPES) | t.startswith("DECIMAL")
    text = F.variant_get(v, path, "string")
    return (F.when(numeric, F.try_variant_get(v, path, "double"))
            .when((t == "STRING") & text.rlike(LOOSE_DECIMAL_TEXT), text.try_cast("double")))


def report_items(checked: DataFrame, kind: str = "metrics") -> DataFrame:
    """Items of valid reports of one kind as typed rows, numbered by position in the array.

    Elements that are not JSON objects keep their number but give no row.
    Numbers may be JSON numbers or decimal strings; anything else is NULL.
    """
    scoped = checked.where(F.col("is_valid") & F.col("has_analysis") & (F.col("kind") == kind))
    arr = F.try_variant_get(parsed_body(checked.sparkSession), "$.analysis", "array<variant>")
    items = scoped.select("report_id", F.posexplode(arr).alias("pos", "e"))
    e = F.col("e")
    objects = items.where(F.schema_of_variant(e).startswith("OBJECT"))
    return objects.select(
        "report_id", (F.col("pos") + 1).cast("int").alias("item_no"),
        _variant_string(e, "metric").alias("metric"), _variant_string(e, "unit").alias("unit"),
        _variant_number(e, "version_a").alias("version_a"),
        _variant_number(e, "version_b").alias("version_b"),
        _variant_number(e, "relative_change").alias("relative_change"),
        _variant_string(e, "insight").alias("insight"),
        _variant_string(e, "solution").alias("solution"))


def document_items(documents: DataFrame) -> DataFrame:
    """Metric items of report documents (report_id, body), also of those that list metrics per goal.

    ``metric_no`` is the place within a goal, 0 for items outside one.
    """
    arr = F.try_variant_get(parsed_body(documents.sparkSession), "$.analysis", "array<variant>")
    is_object = lambda value: F.schema_of_variant(value).startswith("OBJECT")
    entries = documents.select("report_id", F.posexplode(arr).alias("pos", "entry")).where(is_object(F.col("entry")))
    entry = F.col("entry")
    nested = entries.withColumn("_metrics", F.try_variant_get(entry, "$.metrics", "array<variant>"))
    text = _variant_string(entry, "goal_id")
    goal_id = (F.when(_variant_type(entry, "$.goal_id") == "BIGINT", F.try_variant_get(entry, "$.goal_id", "bigint"))
               .when(text.rlike(ID_TEXT), text.try_cast("bigint")))
    keys = ["report_id", (F.col("pos") + 1).cast("int").alias("item_no")]
    in_goals = nested.select(*keys, goal_id.alias("goal_id"), F.posexplode("_metrics").alias("_place", "e"))
    alone = nested.where("_metrics is null").select(
        *keys, F.lit(None).cast("bigint").alias("goal_id"), F.lit(-1).alias("_place"), entry.alias("e"))
    e = F.col("e")
    return in_goals.union(alone).where(is_object(e)).select(
        "report_id", "item_no", (F.col("_place") + 1).alias("metric_no"), "goal_id",
        _variant_string(e, "metric").alias("metric"), _variant_number(e, "version_a").alias("version_a"),
        _variant_number(e, "version_b").alias("version_b"), _variant_number(e, "relative_change").alias("relative_change"))


def goal_report_drift(reports: DataFrame, stats: DataFrame, base: str = "v1", cand: str = "v2") -> DataFrame:
    """Saved values of each goal metric beside those of ``stats`` (one row per version and goal) and their drift."""
    valid = validate_responses(reports).where("has_analysis")
    saved = (document_items(valid).where("metric_no > 0 and item_no > 0")
             .join(reports.select("report_id", "created_at"), "report_id"))
    measured = stats.where("goal_id is not null").select("version", "goal_id", F.inline(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).alias("now")) for m in ("avg_steps", "avg_duration_sec")])))
    of = lambda version: F.max(F.when(F.col("version") == version, F.col("now")))
    current = measured.groupBy("goal_id", "metric").agg(of(base).alias("now_a"), of(cand).alias("now_b"))
    return saved.join(current, ["goal_id", "metric"], "left").select(
        "report_id", "item_no", "metric_no", "created_at", "goal_id", "metric", "version_a", "version_b", "relative_change",
        "now_a", "now_b", goal_change_pct(F.col("now_a"), F.col("now_b")).alias("now_change"),
        metric_change_pct(F.col("version_a"), F.col("now_a")).alias("drift_a"),
        metric_change_pct(F.col("version_b"), F.col("now_b")).alias("drift_b"))


def grade_items(items: DataFrame, *carried: str) -> DataFrame:
    """Dashboard grade of each report item, recomputed from its values; ``carried`` columns come along."""
    a, b = F.col("version_a"), F.col("version_b")
    size = abs_change_pct(a, b)
    return items.select(
        "report_id", "item_no", "metric", metric_label(F.col("metric")).alias("label"),
        "version_a", "version_b", size.alias("abs_change"), change_sign(a, b).alias("sign"),
        severity(size).alias("severity"), *carried)


def summary_table(graded: DataFrame, units: DataFrame | None = None) -> DataFrame:
    """The dashboard's summary rows: label, both values with unit, signed change, grade.

    Values are shown with two decimals followed by the unit, the change with
    one decimal and the sign of the candidate's move ('+' up, '-' otherwise).
    ``units`` (metric, unit) supplies units when the graded rows have none.
    """
    rows = graded
    if "unit" not in rows.columns:
        rows = (rows.join(units.select("metric", "unit"), "metric", "left") if units is not None
                else rows.select("*", F.lit(None).cast("string").alias("unit")))
    change_text = F.when(F.col("abs_change").isNotNull(),
                         F.concat(F.coalesce(F.col("sign"), F.lit("")),
                                  F.format_string("%.1f%%", F.col("abs_change"))))
    keys = [c for c in ("report_id", "item_no") if c in rows.columns]
    return rows.select(*keys, "metric", "label",
                       format_value(F.col("version_a"), F.col("unit")).alias("version_a_text"),
                       format_value(F.col("version_b"), F.col("unit")).alias("version_b_text"),
                       change_text.alias("change_text"), "severity")


def severity_summary(graded: DataFrame, keys: list[str] = ("report_id",)) -> DataFrame:
    """Items, serious-only and critical counts per report (serious excludes critical)."""
    return graded.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("total_metrics"),
        F.count_if(F.col("severity") == "serious").alias("significant_changes"),
        F.count_if(F.col("severity") == "critical").alias("critical_issues"))
