"""Fund-price warehouse: sectioned text reports to a stage, two dimensions and a fact.

A report is an ordered text: a header line, then category headings ("... Schemes
..."), fund-house headings ("... Mutual Fund") and ';'-separated price records that
belong to the headings above them. Each report is one row (one task); scale comes
from many reports, which spread over tasks by ``report_id``.

Loading follows insert-if-absent rules, so reloading the same reports changes
nothing: the first arrival of a (scheme_code, record_date) wins the stage, new
categories and scheme codes get consecutive ids above the current maximum, and the
fact gains one row per new (scheme_id, record_date).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tableworks.functions.expressions import parse_decimal, parse_integer, text_or_na
from tableworks.functions.text import classify_line, split_fields, split_lines, strip_markup
from tableworks.operators.cleaning import forward_fill
from tableworks.operators.merge import assign_ids, insert_if_absent
from tableworks.sources.files import read_table
from tableworks.sources.store import empty_like

RECORD_FIELDS = (
    "scheme_code_text", "scheme_name", "isin_growth", "isin_reinvest",
    "nav_text", "repurchase_text", "sale_text", "date_text",
)
STAGE_COLUMNS = (
    "mutual_fund_category", "mutual_fund_name", "scheme_code", "scheme_name",
    "isin_div_payout_growth", "isin_div_reinvestment", "net_asset_value",
    "repurchase_price", "sale_price", "record_date",
)
# Arrival order of a stage row: when its report was fetched, then report and line.
ARRIVAL = ("fetched_at", "report_id", "line_no")
FACT_COLUMNS = (
    "scheme_id", "category_id", "isin_div_payout_growth", "isin_div_reinvestment",
    "net_asset_value", "repurchase_price", "sale_price", "record_date",
)
MISSING_DATE = dt.date(1970, 1, 1)
DATE_FORMAT = "d-MMM-yyyy"

STAGE_SCHEMA = T.StructType(
    [
        T.StructField("mutual_fund_category", T.StringType()),
        T.StructField("mutual_fund_name", T.StringType()),
        T.StructField("scheme_code", T.LongType()),
        T.StructField("scheme_name", T.StringType()),
        T.StructField("isin_div_payout_growth", T.StringType()),
        T.StructField("isin_div_reinvestment", T.StringType()),
        T.StructField("net_asset_value", T.DecimalType(10, 4)),
        T.StructField("repurchase_price", T.DecimalType(10, 4)),
        T.StructField("sale_price", T.DecimalType(10, 4)),
        T.StructField("record_date", T.DateType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("report_id", T.LongType()),
        T.StructField("line_no", T.IntegerType()),
    ]
)
CATEGORY_SCHEMA = T.StructType(
    [T.StructField("category_id", T.LongType()), T.StructField("mutual_fund_category", T.StringType())]
)
SCHEME_SCHEMA = T.StructType(
    [
        T.StructField("scheme_id", T.LongType()),
        T.StructField("category_id", T.LongType()),
        T.StructField("mutual_fund_name", T.StringType()),
        T.StructField("scheme_code", T.LongType()),
        T.StructField("scheme_name", T.StringType()),
    ]
)
FACT_SCHEMA = T.StructType(
    [
        T.StructField("scheme_id", T.LongType()),
        T.StructField("category_id", T.LongType()),
        T.StructField("isin_div_payout_growth", T.StringType()),
        T.StructField("isin_div_reinvestment", T.StringType()),
        T.StructField("net_asset_value", T.DecimalType(10, 4)),
        T.StructField("repurchase_price", T.DecimalType(10, 4)),
        T.StructField("sale_price", T.DecimalType(10, 4)),
        T.StructField("record_date", T.DateType()),
    ]
)


def report_lines(reports: DataFrame) -> DataFrame:
    """Each report's non-empty lines after markup removal, numbered from 1 over all
    lines (empty ones included). Lines are not trimmed.

    Reports are hash-partitioned by ``report_id`` before the explode, so the lines of
    a report stay in the partition that later windows over that report need.
    """
    text = strip_markup(F.col("body"))
    exploded = (
        reports.select("report_id", "body")
        .repartition("report_id")
        .select("report_id", F.posexplode(split_lines(text)).alias("pos", "line"))
    )
    return exploded.filter(F.col("line") != "").select(
        "report_id", (F.col("pos") + 1).cast("int").alias("line_no"), "line"
    )


def parse_reports(lines: DataFrame) -> DataFrame:
    """Record rows with the latest category and fund headings above them ('NA' if
    none) and eight positional text fields; each report's first record line is its
    header and is not returned. The two headings are carried down independently."""
    tagged = lines.withColumn("_kind", classify_line(F.col("line"))).select(
        "report_id",
        "line_no",
        "line",
        "_kind",
        F.when(F.col("_kind") == "category", F.col("line")).alias("category"),
        F.when(F.col("_kind") == "fund", F.col("line")).alias("fund"),
        F.min(F.when(F.col("_kind") == "record", F.col("line_no")))
        .over(Window.partitionBy("report_id"))
        .alias("_header_line"),
    )
    filled = forward_fill(tagged, ["category", "fund"], ["report_id"], ["line_no"])
    records = filled.filter((F.col("_kind") == "record") & (F.col("line_no") != F.col("_header_line")))
    return records.select(
        "report_id",
        "line_no",
        F.coalesce("category", F.lit("NA")).alias("category"),
        F.coalesce("fund", F.lit("NA")).alias("fund"),
        *split_fields(F.col("line"), RECORD_FIELDS),
    )


def price(text_col: str):
    return F.coalesce(parse_decimal(F.col(text_col), 10, 4), F.lit(-1).cast("decimal(10,4)"))


def clean_records(parsed: DataFrame) -> DataFrame:
    """Typed records: 'NA' for missing text, -1 for bad prices, 1970-01-01 for bad
    dates, and a null scheme code when the code is not a whole number."""
    return parsed.select(
        "report_id",
        "line_no",
        text_or_na(F.col("category")).alias("mutual_fund_category"),
        text_or_na(F.col("fund")).alias("mutual_fund_name"),
        parse_integer(F.col("scheme_code_text"), "bigint").alias("scheme_code"),
        text_or_na(F.col("scheme_name")).alias("scheme_name"),
        text_or_na(F.col("isin_growth")).alias("isin_div_payout_growth"),
        text_or_na(F.col("isin_reinvest")).alias("isin_div_reinvestment"),
        price("nav_text").alias("net_asset_value"),
        price("repurchase_text").alias("repurchase_price"),
        price("sale_text").alias("sale_price"),
        F.coalesce(F.try_to_date(F.col("date_text"), DATE_FORMAT), F.lit(MISSING_DATE)).alias(
            "record_date"
        ),
    )


def records_from_reports(reports: DataFrame) -> DataFrame:
    """Reports to typed records carrying each report's ``fetched_at``."""
    cleaned = clean_records(parse_reports(report_lines(reports)))
    return cleaned.join(reports.select("report_id", "fetched_at"), "report_id")


def stage_rows(stage: DataFrame, records: DataFrame) -> DataFrame:
    """Stage rows to append: per (scheme_code, record_date) not yet staged, the first
    record in arrival order. Records without a scheme code never enter the stage."""
    candidates = records.filter(F.col("scheme_code").isNotNull()).select(*STAGE_SCHEMA.fieldNames())
    return insert_if_absent(stage, candidates, ["scheme_code", "record_date"], list(ARRIVAL))


def rejected_records(records: DataFrame) -> DataFrame:
    """Records whose scheme code is missing or not a number (the quarantine)."""
    return records.filter(F.col("scheme_code").isNull())


def new_categories(categories: DataFrame, stage: DataFrame) -> DataFrame:
    """Category rows to add: unseen categories, ids above the current maximum in
    ascending code-point order."""
    return assign_ids(categories, stage.select("mutual_fund_category"), "mutual_fund_category", "category_id")


def new_schemes(schemes: DataFrame, stage: DataFrame, categories: DataFrame) -> DataFrame:
    """Scheme rows to add: one per unseen scheme code, ids above the current maximum in
    code order, attributes from the code's stage row with the earliest record date
    (ties by arrival). Existing schemes are never updated."""
    unseen = stage.join(schemes.select("scheme_code"), "scheme_code", "left_anti")
    first = unseen.groupBy("scheme_code").agg(
        F.min_by(
            F.struct("mutual_fund_category", "mutual_fund_name", "scheme_name"),
            F.struct("record_date", *ARRIVAL),
        ).alias("_a")
    )
    ids = assign_ids(schemes, first.select("scheme_code"), "scheme_code", "scheme_id")
    return (
        first.join(ids, "scheme_code")
        .join(categories, F.col("_a.mutual_fund_category") == F.col("mutual_fund_category"))
        .select(
            "scheme_id",
            "category_id",
            F.col("_a.mutual_fund_name").alias("mutual_fund_name"),
            "scheme_code",
            F.col("_a.scheme_name").alias("scheme_name"),
        )
    )


def fact_rows(fact: DataFrame, stage: DataFrame, categories: DataFrame, schemes: DataFrame) -> DataFrame:
    """Fact rows to add: one per stage row whose (scheme_id, record_date) is new.

    The scheme is found by code, never by name; the category comes from the stage
    row's own category. Dimensions are small next to the stage, but are joined by
    key without a broadcast hint so the plan holds whatever their size.
    """
    rows = (
        stage.join(schemes.select("scheme_id", "scheme_code"), "scheme_code")
        .join(categories, "mutual_fund_category")
        .select(*FACT_COLUMNS)
    )
    return rows.join(fact.select("scheme_id", "record_date"), ["scheme_id", "record_date"], "left_anti").select(
        *FACT_COLUMNS
    )


def label_reports(reports: DataFrame) -> DataFrame:
    """For each report, the label of the day it should cover (the day before it was
    fetched, as dd-MMM-yyyy) and whether its report date is that day."""
    wanted = F.date_sub(F.to_date("fetched_at"), 1)
    return reports.select(
        "report_id",
        F.date_format(wanted, "dd-MMM-yyyy").alias("requested_label"),
        F.coalesce(F.col("report_date") == wanted, F.lit(False)).alias("label_matches"),
    )


def scheme_name_conflicts(stage: DataFrame, max_len: int = 50) -> DataFrame:
    """Scheme names shared by several codes or longer than ``max_len`` characters."""
    per_name = stage.filter(F.col("scheme_name").isNotNull()).groupBy("scheme_name").agg(
        F.count_distinct("scheme_code").alias("n_codes")
    )
    return per_name.select(
        "scheme_name", "n_codes", F.length("scheme_name").cast("int").alias("name_length")
    ).filter((F.col("n_codes") > 1) | (F.col("name_length") > max_len))


def scheme_performance(stage: DataFrame) -> DataFrame:
    """Return, volatility and worst fall of each scheme with two prices or more, ranked by
    return within its category.

    Stand-ins for missing prices and dates don't count, but the category is that of the scheme's
    first stage row whatever it holds, as in the scheme dimension. A scheme has one row a date,
    so all its windows share one shuffle of bounded groups.
    """
    by_date = Window.partitionBy("scheme_code").orderBy("record_date")
    priced = (
        stage.withColumn("_category", F.first("mutual_fund_category").over(by_date))
        .filter((F.col("net_asset_value") > 0) & (F.col("record_date") != F.lit(MISSING_DATE)))
        .withColumn("_price", F.col("net_asset_value").cast("double"))
        .withColumn("_change", F.col("_price") / F.lag("_price").over(by_date) - 1)
        .withColumn("_fall", 1 - F.col("_price") / F.max("_price").over(by_date))
    )
    schemes = priced.groupBy("scheme_code").agg(
        F.first("_category").alias("mutual_fund_category"),
        F.min("record_date").alias("first_date"),
        F.max("record_date").alias("last_date"),
        F.count(F.lit(1)).alias("n_prices"),
        (F.max_by("_price", "record_date") / F.min_by("_price", "record_date") - 1).alias("total_return"),
        F.stddev_samp("_change").alias("volatility"),
        F.max("_fall").alias("max_drawdown"),
    )
    best_first = Window.partitionBy("mutual_fund_category").orderBy(F.desc("total_return"))
    return schemes.filter(F.col("n_prices") > 1).withColumn("category_rank", F.rank().over(best_first))


# ---------------------------------------------------------------------------
# One-batch loads over the reports table (every report at once, empty start)


def _reports(spark: SparkSession, root: str) -> DataFrame:
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return read_table(spark, root, "nav_reports")


def _empty(spark: SparkSession, schema: T.StructType) -> DataFrame:
    return empty_like(spark, schema)


def report_lines_report(spark: SparkSession, root: str) -> DataFrame:
    return report_lines(_reports(spark, root))


def parsed_records_report(spark: SparkSession, root: str) -> DataFrame:
    return parse_reports(report_lines(_reports(spark, root)))


def clean_records_report(spark: SparkSession, root: str) -> DataFrame:
    return clean_records(parse_reports(report_lines(_reports(spark, root))))


def stage_report(spark: SparkSession, root: str) -> DataFrame:
    """The stage loaded from every report into an empty table."""
    return _stage_all(spark, root).select(*STAGE_COLUMNS)


def _stage_all(spark: SparkSession, root: str) -> DataFrame:
    records = records_from_reports(_reports(spark, root))
    return stage_rows(_empty(spark, STAGE_SCHEMA), records)


def categories_report(spark: SparkSession, root: str) -> DataFrame:
    stage = _stage_all(spark, root)
    return new_categories(_empty(spark, CATEGORY_SCHEMA), stage)


def schemes_report(spark: SparkSession, root: str) -> DataFrame:
    stage = _stage_all(spark, root).checkpoint()
    categories = new_categories(_empty(spark, CATEGORY_SCHEMA), stage)
    return new_schemes(_empty(spark, SCHEME_SCHEMA), stage, categories)


def fact_report(spark: SparkSession, root: str) -> DataFrame:
    stage = _stage_all(spark, root).checkpoint()
    categories = new_categories(_empty(spark, CATEGORY_SCHEMA), stage).checkpoint()
    schemes = new_schemes(_empty(spark, SCHEME_SCHEMA), stage, categories)
    return fact_rows(_empty(spark, FACT_SCHEMA), stage, categories, schemes)


def scheme_performance_report(spark: SparkSession, root: str) -> DataFrame:
    """How every scheme did over all loaded prices."""
    return scheme_performance(_stage_all(spark, root))


def date_labels_report(spark: SparkSession, root: str) -> DataFrame:
    return label_reports(_reports(spark, root))


def scheme_name_conflicts_report(spark: SparkSession, root: str) -> DataFrame:
    return scheme_name_conflicts(_stage_all(spark, root))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect, one view per table) for the one-batch loads.

_NUMBER = "'[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?'"

_LINES_SQL = """
lines_all AS (
  SELECT report_id, unnest(arr) AS line, generate_subscripts(arr, 1) AS line_no
  FROM (SELECT report_id, regexp_split_to_array(
          replace(replace(replace(replace(replace(replace(
            regexp_replace(body, '<[^>]*>', '', 'g'),
            '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', ''''), '&nbsp;', ' '),
            '&amp;', '&'),
          '\\r\\n|\\r|\\n') AS arr
        FROM nav_reports)),
lines AS (
  SELECT report_id, CAST(line_no AS INTEGER) AS line_no, line FROM lines_all WHERE line <> '')"""

_PARSED_SQL = """
kinds AS (
  SELECT *, CASE WHEN contains(line, ';') THEN 'record'
                 WHEN contains(line, 'Schemes') THEN 'category'
                 WHEN contains(line, 'Mutual Fund') THEN 'fund' END AS kind
  FROM lines),
filled AS (
  SELECT *,
         last_value(CASE WHEN kind = 'category' THEN line END IGNORE NULLS) OVER w AS category,
         last_value(CASE WHEN kind = 'fund' THEN line END IGNORE NULLS) OVER w AS fund,
         min(CASE WHEN kind = 'record' THEN line_no END) OVER (PARTITION BY report_id)
           AS header_line
  FROM kinds
  WINDOW w AS (PARTITION BY report_id ORDER BY line_no
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
split AS (
  SELECT report_id, line_no, coalesce(category, 'NA') AS category, coalesce(fund, 'NA') AS fund,
         string_split(line, ';') AS f
  FROM filled WHERE kind = 'record' AND line_no <> header_line),
parsed AS (
  SELECT report_id, line_no, category, fund, f[1] AS scheme_code_text, f[2] AS scheme_name,
         f[3] AS isin_growth, f[4] AS isin_reinvest, f[5] AS nav_text,
         f[6] AS repurchase_text, f[7] AS sale_text, f[8] AS date_text
  FROM split)"""


def _price_sql(col: str) -> str:
    return (
        f"coalesce(CASE WHEN regexp_full_match(trim({col}, ' '), {_NUMBER}) THEN "
        f"TRY_CAST(round(TRY_CAST(trim({col}, ' ') AS DECIMAL(38,18)), 4) AS DECIMAL(10,4)) END, "
        "-1::DECIMAL(10,4))"
    )


_CLEAN_SQL = f"""
cleaned AS (
  SELECT report_id, line_no,
         coalesce(nullif(category, ''), 'NA') AS mutual_fund_category,
         coalesce(nullif(fund, ''), 'NA') AS mutual_fund_name,
         CASE WHEN regexp_full_match(trim(scheme_code_text, ' '), '[+-]?[0-9]+')
              THEN TRY_CAST(trim(scheme_code_text, ' ') AS BIGINT) END AS scheme_code,
         coalesce(nullif(scheme_name, ''), 'NA') AS scheme_name,
         coalesce(nullif(isin_growth, ''), 'NA') AS isin_div_payout_growth,
         coalesce(nullif(isin_reinvest, ''), 'NA') AS isin_div_reinvestment,
         {_price_sql('nav_text')} AS net_asset_value,
         {_price_sql('repurchase_text')} AS repurchase_price,
         {_price_sql('sale_text')} AS sale_price,
         coalesce(CAST(try_strptime(date_text, '%d-%b-%Y') AS DATE), DATE '1970-01-01')
           AS record_date
  FROM parsed)"""

_STAGE_SQL = """
stage AS (
  SELECT c.*, r.fetched_at FROM cleaned c JOIN nav_reports r ON c.report_id = r.report_id
  WHERE c.scheme_code IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY c.scheme_code, c.record_date
                             ORDER BY r.fetched_at, c.report_id, c.line_no) = 1),
categories AS (
  SELECT row_number() OVER (ORDER BY mutual_fund_category) AS category_id, mutual_fund_category
  FROM (SELECT DISTINCT mutual_fund_category FROM stage)),
scheme_first AS (
  SELECT * FROM stage
  QUALIFY row_number() OVER (PARTITION BY scheme_code
                             ORDER BY record_date, fetched_at, report_id, line_no) = 1),
schemes AS (
  SELECT row_number() OVER (ORDER BY s.scheme_code) AS scheme_id, c.category_id,
         s.mutual_fund_name, s.scheme_code, s.scheme_name
  FROM scheme_first s JOIN categories c ON s.mutual_fund_category = c.mutual_fund_category)"""

_FUND_CTES = "WITH" + ",".join([_LINES_SQL, _PARSED_SQL, _CLEAN_SQL, _STAGE_SQL])

REPORT_LINES_SQL = "WITH" + _LINES_SQL + "\nSELECT * FROM lines"

PARSE_REPORT_SQL = "WITH" + ",".join([_LINES_SQL, _PARSED_SQL]) + """
SELECT report_id, line_no, category, fund, scheme_code_text, scheme_name, isin_growth,
       isin_reinvest, nav_text, repurchase_text, sale_text, date_text FROM parsed"""

CLEAN_RECORDS_SQL = "WITH" + ",".join([_LINES_SQL, _PARSED_SQL, _CLEAN_SQL]) + "\nSELECT * FROM cleaned"

LOAD_STAGE_SQL = _FUND_CTES + """
SELECT mutual_fund_category, mutual_fund_name, scheme_code, scheme_name, isin_div_payout_growth,
       isin_div_reinvestment, net_asset_value, repurchase_price, sale_price, record_date
FROM stage"""

DIM_CATEGORY_SQL = _FUND_CTES + "\nSELECT * FROM categories"

DIM_SCHEME_SQL = _FUND_CTES + "\nSELECT * FROM schemes"

FACT_SQL = _FUND_CTES + """
SELECT sc.scheme_id, c.category_id, s.isin_div_payout_growth, s.isin_div_reinvestment,
       s.net_asset_value, s.repurchase_price, s.sale_price, s.record_date
FROM stage s JOIN schemes sc ON s.scheme_code = sc.scheme_code
JOIN categories c ON s.mutual_fund_category = c.mutual_fund_category"""

SCHEME_NAME_CONFLICTS_SQL = _FUND_CTES + """
SELECT scheme_name, count(DISTINCT scheme_code) AS n_codes,
       CAST(length(scheme_name) AS INTEGER) AS name_length
FROM stage WHERE scheme_name IS NOT NULL GROUP BY scheme_name
HAVING count(DISTINCT scheme_code) > 1 OR length(scheme_name) > 50"""

REPORT_DATE_LABEL_SQL = """
SELECT report_id, strftime(CAST(fetched_at AS DATE) - 1, '%d-%b-%Y') AS requested_label,
       coalesce(report_date = CAST(fetched_at AS DATE) - 1, false) AS label_matches
FROM nav_reports"""


def landed_reports(spark: SparkSession, glob: str) -> DataFrame:
    """Report files as the reports table: one row per file, whole text as ``body``,
    ``report_id`` from the digits of the file name and ``fetched_at`` from the file's
    modification time (when it landed)."""
    from tableworks.sources.files import read_report_lines

    files = read_report_lines(spark, glob)
    return files.select(
        F.regexp_extract(F.regexp_extract("path", r"[^/]*$", 0), r"([0-9]+)", 1).cast("long").alias("report_id"),
        F.lit(None).cast("date").alias("report_date"),
        F.col("modified").cast("timestamp_ntz").alias("fetched_at"),
        "body",
    )


def rejected_records_report(spark: SparkSession, root: str) -> DataFrame:
    """Records set aside because their scheme code is missing or not a whole number,
    with the raw code text and scheme name, per report and line."""
    parsed = parse_reports(report_lines(_reports(spark, root)))
    return parsed.filter(parse_integer(F.col("scheme_code_text"), "bigint").isNull()).select(
        "report_id", "line_no", "scheme_code_text", "scheme_name"
    )


REJECTED_RECORDS_SQL = "WITH" + ",".join([_LINES_SQL, _PARSED_SQL, _CLEAN_SQL]) + """
SELECT p.report_id, p.line_no, p.scheme_code_text, p.scheme_name
FROM parsed p JOIN cleaned c ON p.report_id = c.report_id AND p.line_no = c.line_no
WHERE c.scheme_code IS NULL"""

SCHEME_PERFORMANCE_SQL = f"""
WITH stage AS ({LOAD_STAGE_SQL}),
c AS (SELECT scheme_code, arg_min(mutual_fund_category, record_date) AS category FROM stage GROUP BY scheme_code),
p AS (SELECT scheme_code, record_date AS d, CAST(net_asset_value AS DOUBLE) AS v FROM stage
      WHERE net_asset_value > 0 AND record_date <> DATE '1970-01-01'),
w AS (SELECT *, v / lag(v) OVER o - 1 AS change, 1 - v / max(v) OVER o AS fall
      FROM p WINDOW o AS (PARTITION BY scheme_code ORDER BY d)),
s AS (SELECT scheme_code, min(d) AS first_date, max(d) AS last_date, count(*) AS n_prices,
             arg_max(v, d) / arg_min(v, d) - 1 AS total_return, stddev_samp(change) AS volatility, max(fall) AS max_drawdown
      FROM w GROUP BY scheme_code HAVING count(*) > 1)
SELECT scheme_code, category AS mutual_fund_category, first_date, last_date, n_prices, total_return, volatility, max_drawdown,
       CAST(rank() OVER (PARTITION BY category ORDER BY total_return DESC) AS INTEGER) AS category_rank
FROM s JOIN c USING (scheme_code)"""
