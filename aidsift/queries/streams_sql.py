"""DuckDB reference SQL for the streaming jobs' results after all input has been processed."""

from aidsift.queries.shared_sql import build_statement
from aidsift.queries.text_sql import top_words_sql

CLEANED_INBOX = build_statement(
    """
    SELECT deliveries.*, cleaned_message FROM deliveries JOIN arrived_cleaned USING (message)"""
)

HOURLY_GENRE_COUNTS = build_statement("""
    SELECT date_trunc('hour', make_timestamp(epoch_us(coalesce(sent_at, received_at))))
            AS hour_start, genre, count(*) AS message_count
    FROM deliveries WHERE message IS NOT NULL AND genre IS NOT NULL GROUP BY ALL""")

DAILY_TOP_WORDS = top_words_sql(
    """SELECT make_timestamp(epoch_us(received_at))::DATE AS received_date, cleaned_message
    FROM deliveries JOIN arrived_cleaned USING (message)""",
    "received_date",
)

CURRENT_LABELS = build_statement("""
    SELECT id, cat_seq, labels, len(labels)::INT AS label_sum FROM latest_labels""")

LIVE_STORE = build_statement("""
    SELECT msg_seq, id, labels, label_sum, cleaned_message
    FROM store_rows JOIN stored_cleaned USING (message)""")

DAILY_FLAG_COUNTS = build_statement("""
    SELECT make_timestamp(epoch_us(logged_at))::DATE AS log_date, model, label,
        count(*) FILTER (score > 0.5) AS flagged, count(*) AS calls, flagged / calls AS share
    FROM call_scores GROUP BY log_date, model, label HAVING flagged > 0""")

LIVE_CONFUSION = build_statement("SELECT * FROM confusion_counts")
