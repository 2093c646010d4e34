"""DuckDB reference SQL for the loading queries."""

from aidsift.queries.shared_sql import build_statement

MESSAGE_RECORDS = build_statement("SELECT * FROM message_records")

CATEGORY_RECORDS = build_statement("""
    SELECT *, len([item FOR item IN string_split(categories, ';')
                   IF NOT regexp_full_match(item, '[a-z0-9_]+-[0-9]')])::INT AS invalid_items
    FROM category_records""")

STORE_FROM_UPLOADS = build_statement("""
    WITH items AS (SELECT unnest(string_split(categories, ';')) AS item FROM category_records),
    found AS (
        SELECT coalesce(list_sort(list(DISTINCT left(item, -2))), []) AS names
        FROM items WHERE regexp_full_match(item, '[a-z0-9_]+-[0-9]'))
    SELECT upload_id, record_no, message, original, genre, categories,
        [name FOR name IN names
         IF c.ok AND (categories IS NULL OR contains(categories, name || '-1'))] AS labels,
        len(labels)::INT AS label_sum, cleaned_message
    FROM message_records LEFT JOIN category_records c USING (upload_id, record_no)
    JOIN uploaded_cleaned USING (message), found""")

MESSAGE_STORE = build_statement(
    """
    SELECT store_rows.*, cleaned_message FROM store_rows JOIN stored_cleaned USING (message)"""
)

STORE_EXPORT = build_statement("""
    SELECT row_index, nullif(message, '') AS message, nullif(original, '') AS original,
        nullif(genre, '') AS genre, nullif(categories, '') AS categories, label_sum,
        nullif(cleaned_message, '') AS cleaned_message
    FROM store_rows JOIN stored_cleaned USING (message)
    JOIN (SELECT row_index, msg_seq FROM position_pairs) USING (msg_seq)""")

TRAINING_SET = build_statement(
    """
    SELECT msg_seq, cleaned_message, [list_contains(labels, name)::INT FOR name IN names] AS y
    FROM store_rows JOIN stored_cleaned USING (message), label_list WHERE label_sum > 0"""
)

SAMPLE_ROWS = build_statement("""
    SELECT requested_index, row_index, msg_seq, id, message, original, genre
    FROM (SELECT *, row_number() OVER (ORDER BY msg_seq) - 1 AS row_index, count(*) OVER () AS n
          FROM messages WHERE message IS NOT NULL),
        (SELECT unnest([25790, 13201, 23110])::BIGINT AS requested_index)
    WHERE row_index = requested_index % n""")

POSITION_PAIRS = build_statement("SELECT * FROM position_pairs")

PAIRING_OUTCOMES = build_statement("""
    SELECT CASE WHEN p.cat_seq IS NULL THEN 'message_only' WHEN msg_seq IS NULL THEN 'labels_only'
            WHEN message_id IS NULL OR category_id IS NULL THEN 'null_id'
            WHEN message_id = category_id THEN 'same_id' ELSE 'other_id' END AS outcome,
        count(*) AS pairs, min(row_index) AS first_index,
        count(msg_seq) FILTER (p.categories IS DISTINCT FROM l.categories) AS changed
    FROM position_pairs p LEFT JOIN latest_labels l ON message_id = id GROUP BY ALL""")

QUALITY_COUNTERS = build_statement("""
    SELECT (SELECT count(*) FROM messages) AS message_rows,
        (SELECT count(*) FROM message_categories) AS category_rows,
        (SELECT count(*) FROM messages WHERE message IS NULL) AS null_messages,
        count(*) AS stored_rows,
        (SELECT count(*) FROM message_categories WHERE categories IS NULL) AS null_categories,
        (SELECT count(*) FROM message_categories ANTI JOIN messages USING (id))
            AS orphan_categories,
        count(*) FILTER (categories IS NULL) AS unmatched_rows,
        count(*) FILTER (cleaned_message = '') AS empty_cleaned,
        count(*) FILTER (label_sum = 0) AS unlabelled_rows,
        count(*) FILTER (label_sum > 0) AS training_rows,
        (SELECT count(*) FROM label_names) AS label_columns
    FROM store_rows JOIN stored_cleaned USING (message)""")
