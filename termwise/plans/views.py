"""Spark SQL definitions of the staging models, needed because a catalog can only persist views as SQL."""

from __future__ import annotations

from termwise.functions.columns import literal
from termwise.functions.dates import utc_date_sql


def build_staging_query(model_name: str, raw_query: str, timezone: str) -> str:
    """Return the SQL query for a staging model, given the query for its raw feed."""

    def local_date_sql(timestamp_col: str) -> str:
        return utc_date_sql(f"from_utc_timestamp({timestamp_col}, {literal(timezone)})")

    queries = {
        "stage_subscriptions": f"""
            SELECT *, {local_date_sql("current_term_start")} AS current_term_start_date,
                   {local_date_sql("current_term_end")} AS current_term_end_date, {local_date_sql("updated_at")} AS updated_date
            FROM (SELECT subscription_id, customer_id, plan_id, lower(status) AS status,
                         current_term_start, current_term_end, mrr, max(updated_at) AS updated_at
                  FROM raw WHERE subscription_id IS NOT NULL GROUP BY ALL)""",
        "stage_transactions": f"""
            SELECT transaction_id, latest.customer_id, latest.transaction_date AS transaction_timestamp,
                   {local_date_sql("latest.transaction_date")} AS transaction_date, latest.amount, 'purchase' AS type
            FROM (SELECT transaction_id, max(struct(transaction_date, amount, customer_id)) AS latest
                  FROM raw WHERE lower(type) = 'purchase' GROUP BY ALL)""",
        "stage_marketing_spend": """
            SELECT date AS spend_date, campaign, highest.*
            FROM (SELECT date, campaign, max(struct(cost, clicks, impressions)) AS highest FROM raw GROUP BY ALL)""",
        "stage_events": f"""
            SELECT DISTINCT event_timestamp, user_id, lower(event_name) AS event_name,
                   lower(nullif(utm_source, '')) AS utm_source, lower(nullif(utm_medium, '')) AS utm_medium,
                   lower(nullif(utm_campaign, '')) AS utm_campaign, {local_date_sql("event_timestamp")} AS event_date
            FROM raw""",
        "stage_support_tickets": """
            SELECT ticket_id, customer_id, opened_at, first_reply_at, resolved_at,
                   lower(priority) AS priority, lower(topic) AS topic, updated_at
            FROM raw""",
        "stage_sales_opportunities": """
            SELECT opportunity_id, customer_id, owner, lower(stage) AS stage, amount, changed_at FROM raw""",
    }
    return f"WITH raw AS ({raw_query}) {queries[model_name]}"
