"""Data quality audits of the till feed: dropped rows, refunds, duplicates and late arrivals."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.days import landed_day, month_of
from tillbook.functions.money import (
    cents_to_decimal,
    zero_if_null,
    safe_divide,
    sum_money,
)
from tillbook.operators.curation import get_known_category_ids
from tillbook.operators.joins import lookup_join
from tillbook.operators.typed_rows import (
    GUEST_ACCOUNT,
    parse_amounts,
    parse_transactions,
)
from tillbook.schemas import RECORD_FIELDS
from tillbook.workspace import materialize_with_metrics


def _month() -> Column:
    return month_of("transaction_date").alias("month")


def _total(amount: Column, name: str) -> Column:
    return zero_if_null(amount).cast("double").alias(name)


def find_unmatched_categories(
    transactions: DataFrame, dimension: DataFrame
) -> DataFrame:
    """Summarize the rows and amounts that the dimension join silently drops, by category ID."""
    unmatched = lookup_join(
        transactions, get_known_category_ids(dimension), ["category_id"], "left_anti"
    )
    return (
        parse_transactions(unmatched)
        .groupBy("category_id")
        .agg(
            F.count("*").alias("dropped_rows"),
            F.count("transaction_id").alias("dropped_transactions"),
            sum_money().cast("double").alias("dropped_amount"),
            F.min("transaction_date").alias("first_day"),
            F.max("transaction_date").alias("last_day"),
        )
    )


def profile_columns(transactions: DataFrame) -> DataFrame:
    """Profile each field's nulls, blanks, exact cardinality and top value count in one scan."""
    field_name = F.coalesce(
        *[F.when(F.grouping(name) == 0, name) for name in RECORD_FIELDS]
    )
    value_counts = transactions.groupingSets(
        [[name] for name in RECORD_FIELDS], *RECORD_FIELDS
    ).agg(field_name.alias("field"), F.count("*").alias("rows"))
    dtypes = dict(transactions.dtypes)

    def build_profile(name: str) -> Column:
        value = F.col(name)
        row_count = F.when(F.col("field") == name, F.col("rows"))
        is_blank = F.trim(value) == "" if dtypes[name] == "string" else F.lit(False)
        return F.struct(
            F.lit(name).alias("column_name"),
            zero_if_null(F.sum(row_count)).alias("total_rows"),
            zero_if_null(F.sum(F.when(value.isNull(), row_count))).alias("null_rows"),
            zero_if_null(F.sum(F.when(is_blank, row_count))).alias("blank_rows"),
            F.count(value).alias("distinct_values"),
            zero_if_null(F.max(F.when(value.isNotNull(), row_count))).alias(
                "top_value_rows"
            ),
        )

    profiles = value_counts.agg(
        F.array(*map(build_profile, RECORD_FIELDS)).alias("profiles")
    )
    return profiles.select(F.inline("profiles"))


def compute_resend_inflation(transactions: DataFrame) -> DataFrame:
    """Measure how duplicates inflate monthly category totals. Null-ID rows are never duplicates."""
    records = parse_transactions(
        transactions.groupBy(*RECORD_FIELDS).agg(F.count("*").alias("copies"))
    )
    copy_count = F.col("copies")
    deduped_count = F.col("genuine")
    amount = F.col("money")
    partial_aggs = (
        records.withColumn(
            "genuine", F.when(F.col("transaction_id").isNull(), copy_count).otherwise(1)
        )
        .groupBy(_month(), "category_id", copy_count, deduped_count)
        .agg(F.count("*").alias("records"), sum_money().alias("money"))
    )
    return partial_aggs.groupBy("month", "category_id").agg(
        F.sum(F.col("records") * copy_count).alias("all_rows"),
        _total(F.sum(amount * copy_count), "all_amount"),
        F.sum(F.col("records") * deduped_count).alias("clean_rows"),
        _total(F.sum(amount * deduped_count), "clean_amount"),
        _total(F.sum(amount * (copy_count - deduped_count)), "inflation"),
    )


def find_double_charges(
    transactions: DataFrame, guest_id: str = GUEST_ACCOUNT
) -> DataFrame:
    """Find purchases charged to the same customer on the same day under multiple transaction IDs.

    A plain count first finds the few purchases with multiple rows; only their IDs are compared.
    """
    purchase_keys = ["customer_id", "transaction_date", "category_id", "cents"]
    charges = (
        parse_transactions(
            transactions, "transaction_id", "category_id", "transaction_date"
        )
        .filter((F.col("customer_id") != guest_id) & (F.col("cents") > 0))
        .select(*purchase_keys, "transaction_id")
    )
    duplicate_keys = (
        charges.groupBy(*purchase_keys).count().filter(F.col("count") > 1).drop("count")
    )
    return (
        lookup_join(
            charges,
            materialize_with_metrics(duplicate_keys, "repeated"),
            purchase_keys,
            "left_semi",
        )
        .distinct()
        .groupBy(*purchase_keys)
        .agg(
            F.count("*").alias("charges"),
            F.min("transaction_id").alias("first_transaction_id"),
        )
        .filter(F.col("charges") > 1)
        .select(
            "customer_id",
            "transaction_date",
            "category_id",
            cents_to_decimal().alias("amount"),
            "charges",
            "first_transaction_id",
            (cents_to_decimal() * (F.col("charges") - 1))
            .cast("double")
            .alias("overcharge"),
        )
    )


def find_customer_id_variants(transactions: DataFrame) -> DataFrame:
    """Find IDs that differ from an `account_id` in the feed only by case or surrounding spaces.

    Analyses compare IDs verbatim, so each variant splits a customer's history. The canonical
    `account_id` is the spelling with the most rows, with ties broken by code point order.
    """
    customer_id = F.col("customer_id")
    normalized_id_window = Window.partitionBy(F.upper(F.trim(customer_id))).orderBy(
        F.desc("row_count"), customer_id
    )
    return (
        parse_amounts(transactions, "customer_id")
        .groupBy(customer_id)
        .agg(F.count("*").alias("row_count"), _total(sum_money(), "total_amount"))
        .withColumn("account_id", F.first(customer_id).over(normalized_id_window))
        .filter(customer_id != F.col("account_id"))
        .select(customer_id, "account_id", "row_count", "total_amount")
    )


def compute_refund_rates(transactions: DataFrame) -> DataFrame:
    """Compute gross sales and refunds by month and category; curated totals show only the net."""
    cents = F.col("cents")
    return (
        parse_transactions(transactions, "transaction_date", "category_id")
        .groupBy(_month(), "category_id")
        .agg(
            F.count_if(cents > 0).alias("purchases"),
            F.count_if(cents < 0).alias("refunds"),
            _total(sum_money(F.when(cents > 0, cents)), "gross_sales"),
            _total(sum_money(F.when(cents < 0, -cents)), "refunded"),
        )
        .withColumn("refund_rate", safe_divide("refunded", "gross_sales"))
    )


def compute_arrival_delays(transactions: DataFrame) -> DataFrame:
    """Compute the cumulative share of each month's rows by days from transaction to landing."""
    delay_days = F.datediff(landed_day(), "transaction_date").alias("delay_days")
    delay_counts = (
        parse_transactions(transactions, "transaction_date")
        .groupBy(_month(), delay_days)
        .agg(F.count("*").alias("row_count"))
    )
    month_window = Window.partitionBy("month")
    cumulative_rows = F.sum("row_count").over(month_window.orderBy("delay_days"))
    return delay_counts.withColumn(
        "cumulative_share",
        safe_divide(cumulative_rows, F.sum("row_count").over(month_window)),
    )


def compute_restatements(transactions: DataFrame) -> DataFrame:
    """Compute how rows that arrived after month end changed the monthly category totals."""
    is_late = landed_day() > F.last_day("transaction_date")
    cents = F.col("cents")
    return (
        parse_transactions(transactions, "transaction_date")
        .groupBy(_month(), "category_id")
        .agg(
            _total(sum_money(F.when(~is_late, cents)), "reported_amount"),
            _total(sum_money(F.when(is_late, cents)), "late_amount"),
            _total(sum_money(), "final_amount"),
            F.count_if(is_late).alias("late_rows"),
            F.max("landed_at").alias("last_landed_at"),
        )
        .filter(F.col("late_rows") > 0)
    )
