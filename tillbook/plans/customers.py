"""Customer-level analyses. IDs are compared verbatim, and the guest account counts as a customer.

The guest account holds a large share of all rows. To mitigate that skew, every analysis first
pre-aggregates each customer by day, month or category, or splits the account across partitions.
"""

from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillbook.functions.days import (
    DayRange,
    day_block,
    count_distinct_days_in_block,
    month_of,
)
from tillbook.functions.expressions import prepend_hash_key
from tillbook.functions.money import (
    cents_to_decimal,
    zero_if_null,
    safe_divide,
    sum_money,
)
from tillbook.operators.components import connected_components
from tillbook.operators.joins import choose_join_strategy, lookup_join
from tillbook.operators.ranking import (
    compute_cumulative_distribution,
    top_n_per_group,
    discrete_quantile,
)
from tillbook.operators.running import RangePartitionedGroups
from tillbook.operators.typed_rows import (
    parse_amounts,
    parse_transactions,
    parse_transactions_until,
)
from tillbook.workspace import materialize, materialize_with_metrics

_VISIT_KEYS = ("customer_id", "transaction_date")
_ACTIVITY_WINDOWS = (1, 7, 30)


def _customer_date_window() -> WindowSpec:
    return Window.partitionBy(prepend_hash_key("customer_id")).orderBy(
        "transaction_date"
    )


def get_shopping_days(transactions: DataFrame) -> DataFrame:
    """Return the distinct pairs of customer ID and transaction date."""
    return (
        parse_transactions(transactions, *_VISIT_KEYS).select(*_VISIT_KEYS).distinct()
    )


def summarize_customers(transactions: DataFrame) -> DataFrame:
    """Summarize each customer's lifetime totals, active days and favourite category."""
    # Grouping sets aggregate each customer by day block and by category in a single scan.
    customer_id = F.col("customer_id")
    category_id = F.col("category_id")
    is_block_group = F.grouping("block") == 0
    partial_aggs = (
        parse_transactions(transactions, "customer_id")
        .withColumn("block", day_block())
        .groupingSets(
            [[customer_id, "block"], [customer_id, category_id]],
            customer_id,
            "block",
            category_id,
        )
        .agg(
            F.count("*").alias("rows"),
            F.min("transaction_date").alias("first_day"),
            F.max("transaction_date").alias("last_day"),
            F.when(is_block_group, F.count("transaction_id")).alias("ids"),
            F.when(is_block_group, sum_money()).alias("spent"),
            F.when(is_block_group, count_distinct_days_in_block()).alias("days"),
        )
    )
    # Encode (row count desc, ID asc) as one number; a struct would force a sort-based aggregate.
    category_sort_key = category_id - F.col("rows").cast("decimal(16,0)") * Decimal(
        2**64
    )
    return partial_aggs.groupBy("customer_id").agg(
        F.sum("ids").alias("transaction_count"),
        F.sum("spent").cast("double").alias("total_amount"),
        F.min("first_day").alias("first_day"),
        F.max("last_day").alias("last_day"),
        F.sum("days").alias("active_days"),
        F.count(category_id).alias("categories"),
        F.min_by(category_id, category_sort_key).alias("favourite_category_id"),
    )


def compute_rfm_scores(transactions: DataFrame, as_of: date) -> DataFrame:
    """Score recency, frequency and spend from 1 to 5 by the share of customers who rank lower.

    A customer moves up a quintile only by strictly exceeding its cutoff, so four exact cutoffs
    per metric replace a global ranking of customers.
    """
    block_aggs = (
        parse_transactions_until(transactions, as_of, "customer_id")
        .groupBy("customer_id", day_block())
        .agg(
            F.max("transaction_date").alias("last_day"),
            count_distinct_days_in_block().alias("days"),
            sum_money().alias("spent"),
        )
    )
    customers = block_aggs.groupBy("customer_id").agg(
        F.datediff(F.lit(as_of), F.max("last_day")).alias("recency_days"),
        F.sum("days").alias("frequency"),
        zero_if_null(F.sum("spent")).alias("monetary"),
    )
    customers = materialize(customers, "customers")
    metrics = {
        "r_score": -F.col("recency_days"),
        "f_score": F.col("frequency"),
        "m_score": F.col("monetary"),
    }
    metric_values = customers.withColumns(metrics).unpivot(
        [], list(metrics), "score", "merit"
    )
    quintiles = F.array(*[discrete_quantile("merit", k, 5) for k in range(1, 5)])
    cutoffs = dict(
        compute_cumulative_distribution(metric_values, "score", "merit")
        .groupBy("score")
        .agg(quintiles)
        .collect()
    )
    scores = {
        name: sum(
            ((metric > cutoff).cast("int") for cutoff in cutoffs.get(name, [])),
            F.lit(1),
        )
        for name, metric in metrics.items()
    }
    return customers.withColumns(scores).withColumn(
        "monetary", F.col("monetary").cast("double")
    )


def compute_cohort_retention(transactions: DataFrame) -> DataFrame:
    """Compute monthly retention and sales for customer cohorts, defined by first active month."""
    customer_window = Window.partitionBy(prepend_hash_key("customer_id"))
    monthly_spend = (
        parse_transactions(transactions, *_VISIT_KEYS)
        .groupBy("customer_id", month_of("transaction_date").alias("month"))
        .agg(sum_money().alias("spent"))
        .withColumn("cohort_month", F.min("month").over(customer_window))
    )
    months_since = (
        F.months_between("month", "cohort_month").cast("int").alias("months_since")
    )
    cohort_activity = monthly_spend.groupBy("cohort_month", months_since).agg(
        F.count("*").alias("active_customers"),
        zero_if_null(F.sum("spent")).cast("double").alias("sales"),
    )
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return cohort_activity.select(
        "cohort_month",
        "months_since",
        "active_customers",
        cohort_size.alias("cohort_size"),
        safe_divide("active_customers", cohort_size).alias("retention"),
        "sales",
    )


def compute_running_spend(transactions: DataFrame) -> DataFrame:
    """Add the customer's running spend and days since their last visit to dated transactions."""
    parsed = parse_transactions(transactions, *_VISIT_KEYS).select(
        *_VISIT_KEYS,
        "transaction_id",
        "amount",
        "cents",
        F.unix_date("transaction_date").alias("day"),
    )
    customer_groups = RangePartitionedGroups(
        parsed, "customer_id", ["day", "transaction_id"], transactions.count()
    )
    running = customer_groups.running_totals(
        {"rows": F.lit(1), "amount": cents_to_decimal(zero_if_null("cents"))}
    )

    prior_days_window = customer_groups.window.orderBy("day").rangeBetween(
        Window.unboundedPreceding, -1
    )
    running = running.withColumn(
        "previous_day", F.max("transaction_date").over(prior_days_window)
    )
    if customer_groups.has_slices:
        # The window cannot cross range partitions, so look up the prior date for split customers.
        visits = customer_groups.sliced_rows().select(*_VISIT_KEYS).distinct()
        visits = visits.withColumn(
            "looked_up", F.lag("transaction_date").over(_customer_date_window())
        )
        running = lookup_join(
            running, materialize_with_metrics(visits, "days"), _VISIT_KEYS, "left"
        )
        running = running.withColumn(
            "previous_day", F.coalesce("looked_up", "previous_day")
        )
    return running.select(
        *_VISIT_KEYS,
        "transaction_id",
        "amount",
        "running_rows",
        F.col("running_amount").cast("double"),
        F.datediff("transaction_date", "previous_day").alias("days_since_previous"),
    )


def find_top_customers_per_category(transactions: DataFrame, n: int = 10) -> DataFrame:
    """Return each category's top `n` spenders and their share of all sales, including anonymous."""
    customer_spend = (
        parse_amounts(transactions, "category_id")
        .groupBy("category_id", "customer_id")
        .agg(zero_if_null(sum_money()).alias("spend"))
    )
    category_totals = customer_spend.groupBy("category_id").agg(
        F.sum("spend").alias("category_total")
    )

    # Rank anonymous sales last instead of filtering first, so ranking and totals share one scan.
    is_anonymous = F.col("customer_id").isNull()
    # Doubles compare much faster than wide decimals, so use the decimal only as a tiebreaker.
    spend_order = [F.col("spend").cast("double").desc(), F.desc("spend")]
    order_by = [is_anonymous, *spend_order, F.asc("customer_id")]
    top_customers = top_n_per_group(
        customer_spend, ["category_id"], order_by, n, "spend_rank"
    ).filter(~is_anonymous)
    return top_customers.join(category_totals, "category_id").select(
        "category_id",
        "spend_rank",
        "customer_id",
        F.col("spend").cast("double"),
        safe_divide("spend", "category_total").alias("share"),
    )


def count_rolling_active_customers(
    transactions: DataFrame, date_range: DayRange
) -> DataFrame:
    """Compute exact daily, weekly and monthly active and new customer counts for each date.

    On each date, a customer is counted only via their latest visit. A visit stays the latest until
    the next one, so visits can be aggregated by date and gap, which avoids a distinct count.
    """
    max_window_days = max(_ACTIVITY_WINDOWS)
    visit_date = F.col("transaction_date")
    days_to_next_visit = F.datediff(
        F.lead(visit_date).over(_customer_date_window()), visit_date
    )
    visits = get_shopping_days(transactions).select(
        visit_date,
        F.least(days_to_next_visit, F.lit(max_window_days)).alias("latest_for"),
        F.lag(visit_date).over(_customer_date_window()).isNull().alias("is_first"),
    )
    visit_counts = (
        visits.filter(date_range.reaching_back(max_window_days).holds())
        .groupBy(*visits.columns)
        .count()
    )

    def count_customers(condition: Column, name: str) -> Column:
        return F.sum(F.when(condition, F.col("count"))).alias(name)

    age = F.col("age")
    active_counts = (
        visit_counts.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.col("latest_for") - 1))
        )
        .groupBy(F.date_add(visit_date, age).alias("transaction_date"))
        .agg(
            *[
                count_customers(age < window_days, f"active_{window_days}d")
                for window_days in _ACTIVITY_WINDOWS
            ],
            count_customers((age == 0) & F.col("is_first"), "new_customers"),
        )
    )
    calendar = date_range.calendar(transactions.sparkSession)
    return calendar.join(active_counts, "transaction_date", "left").fillna(0)


def find_linked_accounts(transactions: DataFrame) -> DataFrame:
    """Group accounts into connected components linked by shared transaction IDs.

    Each account is linked to its transaction's smallest account ID, which avoids all-pairs edges.
    """
    transaction_accounts = transactions.select("transaction_id", "customer_id").filter(
        F.col("customer_id") != ""
    )
    shared_transactions = (
        transaction_accounts.filter(F.col("transaction_id") != "")
        .groupBy("transaction_id")
        .agg(
            F.min("customer_id").alias("smallest"),
            F.max("customer_id").alias("largest"),
        )
        .filter(F.col("smallest") < F.col("largest"))
        .drop("largest")
    )
    edges = lookup_join(
        transaction_accounts,
        materialize_with_metrics(shared_transactions, "rebooked"),
        ["transaction_id"],
    )
    components = materialize_with_metrics(
        connected_components(edges, "customer_id", "smallest"), "groups"
    )
    component_sizes = components.rows.groupBy("component").count()
    components_with_size = choose_join_strategy(components)(
        components.rows, component_sizes, ["component"]
    )

    accounts = transaction_accounts.select("customer_id").distinct()
    return accounts.join(
        components_with_size, F.col("customer_id") == F.col("node"), "left"
    ).select(
        "customer_id",
        F.coalesce("component", "customer_id").alias("group_id"),
        F.coalesce("count", F.lit(1)).alias("group_size"),
    )
