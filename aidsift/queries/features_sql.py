"""DuckDB reference SQL for the feature queries."""

from aidsift.queries.shared_sql import build_statement

VOCABULARY = build_statement("SELECT * FROM top_vocabulary")

VOCABULARY_BY_MAX_DF = build_statement("""
    SELECT max_df_percent, term,
        (row_number() OVER (PARTITION BY max_df_percent ORDER BY term) - 1)::INT AS term_index,
        total_count, doc_count
    FROM (
        SELECT * FROM term_totals, (SELECT unnest([50, 75, 100]) AS max_df_percent)
        WHERE doc_count * 100 <= max_df_percent * (SELECT count(message) FROM messages)
        QUALIFY row_number() OVER (
            PARTITION BY max_df_percent ORDER BY total_count DESC, term) <= 5000)""")

TERM_FREQUENCIES = build_statement(
    """
    SELECT msg_seq, term,
        term_count / sqrt(sum(term_count ** 2) OVER (PARTITION BY msg_seq)) AS weight
    FROM text_of_row JOIN stored_terms USING (text_no) JOIN top_vocabulary USING (term)"""
)

TFIDF_WEIGHTS = build_statement("""
    SELECT msg_seq, term, idf,
        term_count * idf / sqrt(sum((term_count * idf) ** 2) OVER (PARTITION BY msg_seq)) AS weight
    FROM text_of_row JOIN stored_terms USING (text_no) JOIN (
        SELECT term, ln((1 + (SELECT count(message) FROM messages)) / (1 + doc_count)) + 1 AS idf
        FROM top_vocabulary) USING (term)""")

FEATURE_MATRIX = build_statement(
    """
    SELECT msg_seq, feature_index, value FROM text_of_row JOIN stored_features USING (text_no)"""
)

INBOX_FEATURES = build_statement("""
    SELECT inbox_id, feature_index, value
    FROM deliveries d JOIN arrived_texts t ON coalesce(d.message, '') = t.message
    JOIN arrived_features USING (text_no)""")
