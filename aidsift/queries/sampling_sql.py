"""DuckDB reference SQL for the sampling queries that involve no randomness."""

from aidsift.queries.shared_sql import build_statement

FOLDS = build_statement("""
    SELECT msg_seq, row_number() OVER (ORDER BY msg_seq) - 1 AS row_index,
        (ntile(2) OVER (ORDER BY msg_seq) - 1)::INT AS fold
    FROM store_rows WHERE label_sum > 0""")

CLASS_WEIGHTS = build_statement("SELECT * FROM label_classes")

SAMPLE_WEIGHTS = build_statement(
    """
    SELECT msg_seq, product(weight) AS weight
    FROM label_matrix JOIN label_classes USING (label, y) WHERE label_sum > 0 GROUP BY ALL"""
)
