"""Dashboard views over the published feedback tables.

Counts, drill-downs and theme summaries. Every view is a filter plus a partial and
final aggregate, so the work happens map-side before the shuffle and a hot
customer or module only costs one combined row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vocalyst.functions.calendar import utc_month
from vocalyst.functions.sales import customer_type, round_half_even
from vocalyst.functions.text import has_email, has_iban, has_phone, ustrip
from vocalyst.operators.ordinal import with_rank_by_count
from vocalyst.plans.sales import typed_lines
from vocalyst.sources.tables import read_table

BUG_CATEGORY = "Bug/Performance"
MISSING_REPORT = "Kein Report gefunden."
REPORT_KINDS = ("epics", "sales")
TOP_THEMES = 5
QUOTES_PER_THEME = 3

# Example drill-down values used when a caller does not pick one.
DEFAULT_CUSTOMER = "Stadt Nordhafen"
DEFAULT_MODULE = "Karten"


# Published feedback tables and the dimension each dashboard groups by.
FEEDBACK_TABLES = {"tickets": ("ticket_extracts", "module"), "surveys": ("backlog_items", "customer")}


def feedback_table(spark: SparkSession, tables_dir: str, kind: str) -> tuple[DataFrame, str]:
    """The published table of ``kind`` (tickets or surveys) and its drill-down dimension."""
    name, dimension = FEEDBACK_TABLES[kind]
    return read_table(spark, tables_dir, name), dimension


def counts_by(df: DataFrame, dimension: str) -> DataFrame:
    """Rows per value of ``dimension`` (null is a group), ranked by count descending."""
    counts = df.groupBy(dimension).agg(F.count(F.lit(1)).alias("n"))
    return with_rank_by_count(counts, "n", [dimension])


def drill_down(df: DataFrame, dimension: str, value: str | None, drop: list[str]) -> DataFrame:
    """All rows whose ``dimension`` equals ``value`` exactly, without ``drop`` columns.

    The value is bound as a literal, never pasted into SQL text, so quotes and
    backslashes select like any other character. No value selects nothing.
    """
    if value is None or value == "":
        return df.where(F.lit(False)).drop(*drop)
    return df.where(F.col(dimension) == F.lit(value)).drop(*drop)


def dimension_values(df: DataFrame, dimension: str) -> DataFrame:
    """Distinct non-null, non-empty values most frequent first."""
    present = df.where(F.col(dimension).isNotNull() & (F.col(dimension) != ""))
    return counts_by(present, dimension)


def _nonempty(c: str) -> Column:
    return F.when(F.col(c) != "", F.col(c))


def themes(backlog: DataFrame, k: int = TOP_THEMES, quotes: int = QUOTES_PER_THEME) -> DataFrame:
    """The k largest categories with item count, affected customers and example quotes.

    Quotes come from distinct (theme, text) pairs limited per theme with a window
    that Spark pre-limits map-side, so a large theme never gathers in one task.
    """
    stats = backlog.groupBy(F.col("category").alias("theme")).agg(
        F.count(F.lit(1)).alias("n_items"),
        F.count_distinct(_nonempty("customer")).alias("n_customers"),
    )
    top = stats.orderBy(F.col("n_items").desc(), "theme").limit(k)
    pairs = backlog.where(F.col("text").isNotNull()).select(F.col("category").alias("theme"), "text").distinct()
    w = Window.partitionBy("theme").orderBy("text")
    picked = (
        pairs.withColumn("_q", F.row_number().over(w))
        .where(F.col("_q") <= quotes)
        .groupBy("theme")
        .agg(F.array_sort(F.collect_list(F.struct("_q", "text"))).alias("_qs"))
        .select("theme", F.transform("_qs", lambda x: x["text"]).alias("quotes"))
    )
    # ``top`` holds at most k rows.
    ranked = top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("n_items").desc(), "theme")).cast("bigint")
    )
    return ranked.join(picked, "theme", "left").select(
        "theme", "n_items", "n_customers",
        F.coalesce("quotes", F.array().cast("array<string>")).alias("quotes"), "rank",
    )


def feedback_by_type(backlog: DataFrame) -> DataFrame:
    """Feedback rows and distinct non-empty customers per customer type and category."""
    return backlog.groupBy(customer_type("customer").alias("customer_type"), "category").agg(
        F.count(F.lit(1)).alias("n_items"),
        F.count_distinct(_nonempty("customer")).alias("n_customers"),
    )


def icp_beside_feedback(lines: DataFrame, backlog: DataFrame) -> DataFrame:
    """Per customer type: contract volume and discount beside feedback and bug counts."""
    typed = typed_lines(lines).where(F.col("article").isNotNull())
    contract = typed.groupBy("customer_type").agg(
        round_half_even(F.sum("revenue"), 2).cast("double").alias("net_volume"),
        round_half_even(F.sum("discount_pct") / F.count(F.lit(1)), 2).cast("double").alias("avg_discount_pct"),
        F.count(F.lit(1)).alias("n_lines"),
    )
    feedback = backlog.groupBy(customer_type("customer").alias("customer_type")).agg(
        F.count(F.lit(1)).alias("n_feedback"),
        F.count(F.when(F.col("category") == BUG_CATEGORY, 1)).alias("n_bug"),
    )
    # Both sides have one row per customer type, a fixed label set.
    return contract.join(feedback, "customer_type", "full").select(
        "customer_type", "net_volume", "avg_discount_pct",
        F.coalesce("n_lines", F.lit(0)).cast("bigint").alias("n_lines"),
        F.coalesce("n_feedback", F.lit(0)).cast("bigint").alias("n_feedback"),
        F.coalesce("n_bug", F.lit(0)).cast("bigint").alias("n_bug"),
    )


def latest_per_kind(reports: DataFrame, kinds: tuple[str, ...] = REPORT_KINDS,
                    missing: str = MISSING_REPORT) -> DataFrame:
    """The newest report of each kind (ties to the greater id), or a notice when absent."""
    latest = reports.groupBy("kind").agg(
        F.max_by(F.struct("report_id", "created_at", "markdown"), F.struct("created_at", "report_id")).alias("r")
    )
    wanted = reports.sparkSession.createDataFrame([(k,) for k in kinds], "kind string")
    return wanted.join(latest, "kind", "left").select(
        "kind",
        F.col("r.report_id").alias("report_id"),
        F.col("r.created_at").alias("created_at"),
        F.coalesce(F.col("r.markdown"), F.lit(missing)).alias("markdown"),
    )


def residual_pii(backlog: DataFrame) -> DataFrame:
    """Rows whose text still holds an e-mail address, phone-like number or IBAN."""
    text = F.col("text")
    kinds = F.filter(
        F.array(
            F.when(has_email(text), F.lit("email")),
            F.when(has_phone(text), F.lit("phone")),
            F.when(has_iban(text), F.lit("iban")),
        ),
        lambda k: k.isNotNull(),
    )
    return (
        backlog.where(text.isNotNull())
        .select("row_no", "customer", "text", kinds.alias("kinds"))
        .where(F.size("kinds") > 0)
    )


# --- jobs over a folder of input tables ------------------------------------------------


def backlog_counts_by_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published survey feedback per customer, largest first."""
    return counts_by(read_table(spark, tables_dir, "backlog_items"), "customer")


def extract_counts_by_module(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published ticket extracts per product module, largest first."""
    return counts_by(read_table(spark, tables_dir, "ticket_extracts"), "module")


def backlog_drill_down(spark: SparkSession, tables_dir: str, value: str | None = DEFAULT_CUSTOMER) -> DataFrame:
    """All published survey feedback of one customer (exact match)."""
    df = read_table(spark, tables_dir, "backlog_items").select("row_no", "customer", "category", "text", "source")
    return drill_down(df, "customer", value, drop=["category"])


def ticket_drill_down(spark: SparkSession, tables_dir: str, value: str | None = DEFAULT_MODULE) -> DataFrame:
    """All published ticket extracts of one module (exact match)."""
    df = read_table(spark, tables_dir, "ticket_extracts").select("row_no", "module", "file_name", "category", "text")
    return drill_down(df, "module", value, drop=["module", "category"])


def drill_down_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer values offered for drill-down, most frequent first."""
    return dimension_values(read_table(spark, tables_dir, "backlog_items"), "customer")


def top_themes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five largest feedback categories with customers affected and example quotes."""
    return themes(read_table(spark, tables_dir, "backlog_items"))


def feedback_by_customer_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published feedback per customer type and category."""
    return feedback_by_type(read_table(spark, tables_dir, "backlog_items"))


def icp_with_feedback(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contract volume and discount per customer type beside feedback and bug counts."""
    return icp_beside_feedback(
        read_table(spark, tables_dir, "contract_lines"), read_table(spark, tables_dir, "backlog_items")
    )


def latest_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest theme and sales report, or a notice when one is missing."""
    return latest_per_kind(read_table(spark, tables_dir, "reports"))


def residual_pii_in_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published backlog rows whose text still holds personal data."""
    return residual_pii(read_table(spark, tables_dir, "backlog_items"))



# --- additional views -------------------------------------------------------------------

THEMES_PER_MODULE = 3


def module_themes(extracts: DataFrame, per_module: int = THEMES_PER_MODULE) -> DataFrame:
    """Per product module, its most mentioned themes among the ticket extracts.

    A theme is the first two words of an extract (article and subject, as in the
    epic report). Per module the themes are ranked by mentions, ties by theme;
    the window is pre-limited before its shuffle, so a large module stays cheap.
    """
    themed = extracts.select(
        "module", F.regexp_extract(F.col("text"), r"^(\S+\s+\S+)", 1).alias("theme")
    ).where(F.col("theme") != "")
    counted = themed.groupBy("module", "theme").agg(F.count(F.lit(1)).alias("mentions"))
    w = Window.partitionBy("module").orderBy(F.col("mentions").desc(), "theme")
    return counted.withColumn("rank", F.row_number().over(w).cast("bigint")).where(F.col("rank") <= per_module)


def account_health(lines: DataFrame, backlog: DataFrame) -> DataFrame:
    """Customers with both contracts and feedback: volume and discount beside feedback and bugs.

    All contract lines of a customer count, with or without an article group.
    Names are matched after Unicode stripping and lower-casing. Each side is
    aggregated to one row per name before the join, so a customer with a large
    share of all rows costs one row on each side.
    """
    def key(c: str) -> Column:
        return F.lower(ustrip(c))

    typed = typed_lines(lines, keep=["kunde"]).where(F.col("kunde").isNotNull())
    contract = typed.groupBy(key("kunde").alias("customer")).agg(
        F.count(F.lit(1)).alias("n_lines"),
        round_half_even(F.sum("revenue"), 2).cast("double").alias("net_volume"),
        round_half_even(F.sum("discount_pct") / F.count(F.lit(1)), 2).cast("double").alias("avg_discount_pct"),
    )
    feedback = backlog.where(F.col("customer").isNotNull()).groupBy(key("customer").alias("customer")).agg(
        F.count(F.lit(1)).alias("n_feedback"),
        F.count(F.when(F.col("category") == BUG_CATEGORY, 1)).alias("n_bug"),
    )
    joined = contract.join(feedback, "customer").where(F.col("customer") != "")
    return joined.select("customer", "n_lines", "net_volume", "avg_discount_pct", "n_feedback", "n_bug")


def module_problem_themes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product module, its most mentioned problem themes among ticket extracts."""
    return module_themes(read_table(spark, tables_dir, "ticket_extracts"))


def customer_account_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers in both contracts and feedback: account value beside complaints."""
    return account_health(read_table(spark, tables_dir, "contract_lines"), read_table(spark, tables_dir, "backlog_items"))


def ticket_path(module: Column, file_name: Column) -> Column:
    """The ticket file path of an extract: folder and file name, or the name alone at the root."""
    return F.when(module == F.lit("Hauptordner"), file_name).otherwise(F.concat(module, F.lit("/"), file_name))


def problem_trend(extracts: DataFrame, files: DataFrame) -> DataFrame:
    """Published extracts per module and month of their ticket file (UTC), to see a module improve.

    The extracts are joined to their files by path (one row per path on the file
    side); extracts without a file are counted under a null month.
    """
    dated = files.select("path", utc_month("modified_at").alias("month"))
    keyed = extracts.select("module", ticket_path(F.col("module"), F.col("file_name")).alias("path"), "text")
    joined = keyed.join(dated, "path", "left")
    return joined.groupBy("module", "month").agg(
        F.count(F.lit(1)).alias("n_extracts"),
        F.count("text").alias("n_with_text"),
    )


def module_problem_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published ticket extracts per module and month of the ticket file."""
    return problem_trend(read_table(spark, tables_dir, "ticket_extracts"), read_table(spark, tables_dir, "ticket_files"))
