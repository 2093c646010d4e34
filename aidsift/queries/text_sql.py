"""DuckDB reference SQL for the text queries."""

from aidsift.queries.shared_sql import build_statement


def top_words_sql(source_sql: str, *group_cols: str) -> str:
    """Build a query for the 200 most frequent words in ``cleaned_message`` per group."""
    group_sql = "".join(f"{name}, " for name in group_cols)
    return build_statement(f"""
        SELECT *, row_number() OVER (
            PARTITION BY {group_sql} true ORDER BY occurrences DESC, word)::INT AS word_rank
        FROM (
            SELECT {group_sql} word, count(*) AS occurrences
            FROM (SELECT {group_sql} unnest(string_split(cleaned_message, ' ')) AS word FROM ({source_sql}))
            WHERE regexp_matches(word, '[a-z]') GROUP BY ALL)
        QUALIFY word_rank <= 200""")


NORMALIZED_TEXT = build_statement("""
    SELECT msg_seq, cleaned FROM messages JOIN stored_texts USING (message)""")

STEM_TABLE = build_statement("""
    SELECT word, stem, count(*) AS occurrences
    FROM text_of_row JOIN stored_words USING (text_no) JOIN stored_stems USING (word)
    GROUP BY ALL""")

STEMMED_TEXT = build_statement("""
    SELECT msg_seq, cleaned_message,
        len(regexp_extract_all(cleaned_message, '[^ ]+'))::INT AS word_count
    FROM messages JOIN stored_cleaned USING (message)""")

LEMMA_TOKENS = build_statement("""
    SELECT msg_seq, coalesce(list(token ORDER BY place) FILTER (token IS NOT NULL), []) AS tokens,
        (count(*) FILTER (token != raw))::INT AS changed
    FROM text_of_row LEFT JOIN stored_tokens USING (text_no) GROUP BY msg_seq""")

SENTENCE_TAGS = build_statement("""
    SELECT msg_seq, sentence_no, sentence, first_token, tag
    FROM text_of_row JOIN stored_sentences USING (text_no)""")

STARTING_VERBS = build_statement("""
    SELECT msg_seq, starting_verb, starting_verb::INT::DOUBLE AS feature
    FROM text_of_row JOIN stored_verbs USING (text_no)""")

TERM_COUNTS = build_statement(
    """
    SELECT msg_seq, term, term_count FROM text_of_row JOIN stored_terms USING (text_no)"""
)

TOP_WORDS = top_words_sql("SELECT * FROM messages JOIN stored_cleaned USING (message)")

TOP_WORDS_BY_LABEL = top_words_sql(
    "SELECT unnest(labels) AS label, * FROM store_rows JOIN stored_cleaned USING (message)",
    "label",
)
