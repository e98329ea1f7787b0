"""Named queries that run the reports, audits and analyses against a dataset directory."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.functions.days import PUBLISHED_DAYS
from tillbook.operators import curation, versions
from tillbook.plans import (
    amounts,
    baskets,
    customers,
    dimension_history,
    feed_audit,
    raw_files,
    reconciliation,
    sales,
    sketches,
    trends,
)
from tillbook.sources import statements
from tillbook.sources.dataset import Dataset


def enrich_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each transaction with its category name and description."""
    dataset = Dataset(spark, data_dir)
    return curation.enrich(dataset.transactions, dataset.dimension)


def daily_category_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the curated till feed: exact totals and counts per day and category."""
    return Dataset(spark, data_dir).curated


def corrected_category_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the curated totals after deduplicating resent records and applying corrections."""
    dataset = Dataset(spark, data_dir)
    return curation.curate(
        versions.apply_corrections(dataset.transactions), dataset.dimension
    )


def curated_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten curated rows."""
    return curation.preview(Dataset(spark, data_dir).curated)


def top_five_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five best-selling categories in the published date range."""
    return sales.top_categories(Dataset(spark, data_dir).published)


def top_category_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each published month's best-selling category and its share of monthly sales."""
    return sales.find_top_category_per_month(Dataset(spark, data_dir).published)


def category_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank categories by published sales, with sales shares and the mean transaction amount."""
    return sales.build_scorecard(Dataset(spark, data_dir).published)


def month_over_month_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each category's month-over-month growth and its rank within the month."""
    return sales.compute_monthly_growth(Dataset(spark, data_dir).curated)


def weekday_sales_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each category's average daily sales, pivoted by weekday."""
    return sales.compute_weekday_averages(
        Dataset(spark, data_dir).published, PUBLISHED_DAYS
    )


def partition_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the published table's declared daily partitions and identify the empty ones."""
    return sales.build_partition_calendar(
        Dataset(spark, data_dir).published, PUBLISHED_DAYS
    )


def _read_curated_with_lookback(spark: SparkSession, data_dir: str) -> DataFrame:
    return Dataset(spark, data_dir).curated_in(
        PUBLISHED_DAYS.reaching_back(trends.TRAILING_DAYS)
    )


def moving_category_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled daily series per category with moving averages and year-to-date sales."""
    return trends.compute_moving_averages(
        _read_curated_with_lookback(spark, data_dir), PUBLISHED_DAYS
    )


def daily_sales_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect spikes and drops in daily category sales relative to the previous four weeks."""
    return trends.detect_sales_anomalies(
        _read_curated_with_lookback(spark, data_dir), PUBLISHED_DAYS
    )


def category_sales_trend_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend to each category's daily sales."""
    return trends.fit_linear_trends(Dataset(spark, data_dir).published, PUBLISHED_DAYS)


def category_amount_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact mean, dispersion and percentiles of each category's amounts."""
    return amounts.compute_amount_statistics(Dataset(spark, data_dir).transactions)


def amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unusually high purchase amounts per category, such as cents sent as whole units."""
    return amounts.find_outliers(Dataset(spark, data_dir).transactions)


def largest_transactions_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three largest transactions per category and month."""
    return amounts.find_largest_per_month(Dataset(spark, data_dir).transactions)


def clipped_average_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each category's average purchase amount after iteratively removing outliers."""
    return amounts.compute_clipped_averages(Dataset(spark, data_dir).transactions)


def customer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a lifetime summary for each customer."""
    return customers.summarize_customers(Dataset(spark, data_dir).transactions)


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score recency, frequency and spend from 1 to 5, as of the last published date."""
    return customers.compute_rfm_scores(
        Dataset(spark, data_dir).transactions, PUBLISHED_DAYS.last
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention and sales over time for each monthly cohort of new customers."""
    return customers.compute_cohort_retention(Dataset(spark, data_dir).transactions)


def customer_running_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the customer's running spend and days since their last visit to each transaction."""
    return customers.compute_running_spend(Dataset(spark, data_dir).transactions)


def top_customers_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's top ten customers by spend and their share of its sales."""
    return customers.find_top_customers_per_category(
        Dataset(spark, data_dir).transactions
    )


def rolling_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact daily, weekly and monthly active customer counts for each published date."""
    return customers.count_rolling_active_customers(
        Dataset(spark, data_dir).transactions, PUBLISHED_DAYS
    )


def linked_customer_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts that are linked by shared transaction IDs."""
    return customers.find_linked_accounts(Dataset(spark, data_dir).transactions)


def category_pair_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute support, confidence and lift for category pairs bought on the same day."""
    return baskets.compute_pair_affinity(Dataset(spark, data_dir).transactions)


def frequent_category_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of two or more categories bought on the same day."""
    return baskets.find_frequent_category_sets(Dataset(spark, data_dir).transactions)


def category_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank categories by PageRank over transitions between consecutive shopping days."""
    return baskets.rank_categories_by_flow(Dataset(spark, data_dir).transactions)


def unmatched_category_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the transactions and amounts dropped by the dimension join."""
    dataset = Dataset(spark, data_dir)
    return feed_audit.find_unmatched_categories(dataset.transactions, dataset.dimension)


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, blanks, cardinality and skew for the feed's five fields."""
    return feed_audit.profile_columns(Dataset(spark, data_dir).transactions)


def resend_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much resent records inflate the monthly category totals."""
    return feed_audit.compute_resend_inflation(Dataset(spark, data_dir).transactions)


def suspected_double_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find purchases charged more than once under different transaction IDs."""
    return feed_audit.find_double_charges(Dataset(spark, data_dir).transactions)


def customer_id_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find case and whitespace variants of customer IDs, with their canonical IDs and sales."""
    return feed_audit.find_customer_id_variants(Dataset(spark, data_dir).transactions)


def monthly_refund_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute refunds as a share of each category's monthly gross sales."""
    return feed_audit.compute_refund_rates(Dataset(spark, data_dir).transactions)


def arrival_delay_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each month's completeness by arrival delay, to size the refresh lookback window."""
    return feed_audit.compute_arrival_delays(Dataset(spark, data_dir).transactions)


def month_end_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how rows that arrived after month end changed the monthly category totals."""
    return feed_audit.compute_restatements(Dataset(spark, data_dir).transactions)


def run_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile all raw lines of a curation run, from input counts to curated rows."""
    dataset = Dataset(spark, data_dir)
    return reconciliation.reconcile_raw_lines(dataset.lines, dataset.dimension)


def raw_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each raw file with its size, malformed line count and date range."""
    return raw_files.build_file_inventory(Dataset(spark, data_dir).lines)


def infer_raw_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer fields and types from all raw lines and report when each variant arrived."""
    return raw_files.infer_field_types(Dataset(spark, data_dir).lines)


def duplicate_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files re-uploaded under another path, which a full refresh would double-count."""
    return raw_files.find_duplicate_files(Dataset(spark, data_dir).lines)


def overlapping_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files that duplicate lines from an earlier file, such as partial re-uploads."""
    return raw_files.find_overlapping_files(Dataset(spark, data_dir).lines)


def dimension_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the dimension for duplicate keys, name collisions and join fan-out."""
    dataset = Dataset(spark, data_dir)
    return dimension_history.audit_dimension_keys(
        dataset.dimension, dataset.transactions
    )


def sales_by_name_at_the_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly sales by the category name in effect on the transaction date."""
    dataset = Dataset(spark, data_dir)
    return dimension_history.compute_point_in_time_sales(
        dataset.transactions, dataset.dimension, dataset.category_loads
    )


def fetched_dimension_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find categories added, removed or renamed between consecutive fetches."""
    return dimension_history.diff_consecutive_fetches(
        Dataset(spark, data_dir).statement_pages
    )


def statement_result_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the schema of each fetched warehouse result from its column metadata."""
    return statements.extract_result_schemas(Dataset(spark, data_dir).statement_pages)


def decode_declared_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode all fields of each fetched record using its page's column metadata."""
    return statements.decode_fields(Dataset(spark, data_dir).statement_pages)


def decode_statement_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the warehouse's tagged records into typed dimension rows."""
    return statements.decode_records(Dataset(spark, data_dir).statement_pages)


def approx_monthly_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers per month and category."""
    return sketches.estimate_monthly_customers(Dataset(spark, data_dir).transactions)


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of amounts per month and category."""
    return sketches.estimate_amount_quantiles(Dataset(spark, data_dir).transactions)


def approx_heavy_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy-hitter accounts in the feed."""
    return sketches.find_heavy_hitters(Dataset(spark, data_dir).transactions)


def approx_category_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the customer overlap between each pair of categories."""
    dataset = Dataset(spark, data_dir)
    return sketches.estimate_customer_overlap(dataset.transactions, dataset.dimension)
