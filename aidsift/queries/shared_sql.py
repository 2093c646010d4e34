"""Common table expressions (CTEs) shared by the DuckDB reference SQL.

The CTEs favor readability over performance. They use the same replacement, suffix and null-value
lookup tables as the Spark jobs, so those tables are tested separately against literal examples.
"""

import re
from collections.abc import Mapping

from aidsift.functions import cleaning, csv_text, stemming


def build_statement(query: str) -> str:
    """Prefix ``query`` with the CTEs it depends on, directly or transitively."""
    required_ctes, searched_sql = [], query
    for name, body in reversed(_CTES.items()):
        if re.search(rf"\b{name}\b", searched_sql):
            required_ctes.append(f"{name} AS MATERIALIZED ({body})")
            searched_sql += f" {body}"
    return (
        f"WITH {', '.join(reversed(required_ctes))} SELECT * FROM ({query})"
        if required_ctes
        else query
    )


def _text(value: str) -> str:
    return "'" + value.replace("'", "''") + "'"


def _sql_string_list(values) -> str:
    return ", ".join(map(_text, sorted(values)))


def _normalize_sql(message_expr: str) -> str:
    control_chars = " || ".join(f"chr({code})" for code in range(32))
    punctuation = _text("".join(c for c in map(chr, range(33, 127)) if not c.isalnum()))
    printable = f"translate({message_expr}, {control_chars}, {punctuation})"
    # DuckDB lowercases one code point at a time, so the dotted capital I needs special handling.
    lowercased = f"lower(replace({printable}, chr(304), 'i' || chr(775)))"
    words = rf"string_split_regex({lowercased}, '[\pZ\x85]')"
    filtered_words = f"list_filter({words}, lambda w: length(w) >= 3 AND NOT list_contains(stops, w))"
    text = rf"""regexp_replace(
        coalesce(array_to_string({filtered_words}, ' '), ''), '[^a-z0-9^,!./''+\-:;<=]', ' ', 'g')"""
    for old, new in cleaning.REPLACEMENTS:
        if old == cleaning.THOUSANDS_PATTERN:
            text = rf"regexp_replace({text}, '([0-9])k', '\1000', 'g')"
        else:
            text = f"replace({text}, {_text(old)}, {_text(new)})"
    return f"trim(regexp_replace({text}, ' +', ' ', 'g'))"


def _suffix_step_sql(replacements: Mapping[str, str], region: str) -> str:
    """Build the SQL for one suffix replacement step.

    Only the longest matching suffix is considered, even if its replacement condition fails.
    """
    cases = []
    for suffix in sorted(replacements, key=len, reverse=True):
        base = f"left(w, -{len(suffix)})"
        condition = f"length({base}) >= {'r2' if suffix == 'ative' else region}"
        if suffix in stemming.REQUIRED_PRECEDING_LETTERS:
            condition += f" AND regexp_matches({base}, '[{stemming.REQUIRED_PRECEDING_LETTERS[suffix]}]$')"
        cases.append(
            f"WHEN w LIKE '%{suffix}' THEN if({condition}, {base} || '{replacements[suffix]}', w)"
        )
    return f"CASE {' '.join(cases)} ELSE w END"


def _stemming_sql(words_query: str) -> str:
    short_syllable_pattern = "'([^aeiouy][aeiouy][^aeiouywxY]|^[aeiouy][^aeiouy])$'"
    base = "regexp_replace(w, '(ed|ing)(ly)?$', '')"
    singular = """CASE
        WHEN w LIKE '%sses' OR regexp_matches(w, '..ie[sd]$') THEN left(w, -2)
        WHEN regexp_matches(w, 'ie[sd]$|[aeiouy].*[^us]s$') THEN left(w, -1)
        ELSE w END"""
    steps = (
        f"""CASE
        WHEN regexp_matches(w, 'eed(ly)?$') THEN
            if(length(regexp_replace(w, 'eed(ly)?$', '')) >= r1,
               regexp_replace(w, 'd(ly)?$', ''), w)
        WHEN NOT regexp_matches(w, '[aeiouy].*(ed|ing)(ly)?$') THEN w
        WHEN regexp_matches({base}, '(at|bl|iz)$') THEN {base} || 'e'
        WHEN regexp_matches({base}, '(bb|dd|ff|gg|mm|nn|pp|rr|tt)$') THEN left({base}, -1)
        WHEN length({base}) <= r1 AND regexp_matches({base}, {short_syllable_pattern}) THEN {base} || 'e'
        ELSE {base} END""",
        r"regexp_replace(w, '(.[^aeiouy])[yY]$', '\1i')",
        _suffix_step_sql(stemming.COMPOUND_SUFFIXES, "r1"),
        _suffix_step_sql(stemming.DERIVATIONAL_SUFFIXES, "r1"),
        _suffix_step_sql(stemming.RESIDUAL_SUFFIXES, "r2"),
        f"""CASE
        WHEN regexp_matches(w, '(e|ll)$') AND length(w) > r2 THEN left(w, -1)
        WHEN w LIKE '%e' AND length(w) > r1 AND NOT regexp_matches(left(w, -1), {short_syllable_pattern})
            THEN left(w, -1)
        ELSE w END""",
    )
    query = rf"""
        SELECT * REPLACE ({singular} AS w), {singular} AS singular FROM (
            SELECT word, regexp_replace(word, '(^|[aeiouy])y', '\1Y', 'g') AS w,
                length(regexp_extract(w, '^(gener|commun|arsen|.*?[aeiouy][^aeiouy]|.*)')) AS r1,
                r1 + length(regexp_extract(w[r1 + 1:], '^(.*?[aeiouy][^aeiouy]|.*)')) AS r2
            FROM ({words_query}))"""
    for step in steps:
        query = f"SELECT DISTINCT * REPLACE ({step} AS w) FROM ({query})"
    irregular_cases = " ".join(
        f"WHEN word = '{word}' THEN '{stem}'"
        for word, stem in stemming.IRREGULAR_STEMS.items()
    )
    return f"""
        SELECT word, CASE {irregular_cases}
            WHEN length(word) <= 2 OR word IN ({_sql_string_list(stemming.INVARIANT_WORDS)}) THEN word
            WHEN singular IN ({_sql_string_list(stemming.INVARIANT_SINGULARS)}) THEN singular
            ELSE replace(w, 'Y', 'y') END AS stem
        FROM ({query})"""


def _build_text_ctes(source: str, messages_query: str) -> dict[str, str]:
    """Build the CTEs that preprocess each distinct ``message``, named ``<source>_<step>``."""
    token_pattern = "'[a-z0-9]+|[!^+=:;<-]'"
    lemma_expr = r"regexp_replace(lower(lemma), '^[\s\pZ]+|[\s\pZ]+$', '', 'g')"
    steps = {
        "texts": f"""
            SELECT row_number() OVER () AS text_no, message, {_normalize_sql("message")} AS cleaned
            FROM (SELECT DISTINCT message FROM ({messages_query}) WHERE message IS NOT NULL),
                (SELECT coalesce(list(word), []) AS stops FROM stop_words)""",
        "words": f"""
            SELECT text_no, unnest(words) AS word, generate_subscripts(words, 1) AS place
            FROM (SELECT *, string_split(cleaned, ' ') AS words FROM {source}_texts)
            WHERE cleaned != ''""",
        "stems": _stemming_sql(f"SELECT DISTINCT word FROM {source}_words"),
        "cleaned": f"""
            SELECT text_no, message, coalesce(stemmed, '') AS cleaned_message
            FROM {source}_texts LEFT JOIN (
                SELECT text_no, string_agg(stem, ' ' ORDER BY place) AS stemmed
                FROM {source}_words JOIN {source}_stems USING (word) GROUP BY ALL
            ) USING (text_no)""",
        "tokens": f"""
            SELECT text_no, place, raw, coalesce({lemma_expr}, raw) AS token FROM (
                SELECT text_no, unnest(raws) AS raw, generate_subscripts(raws, 1) AS place
                FROM (SELECT *, regexp_extract_all(cleaned_message, {token_pattern}) AS raws
                      FROM {source}_cleaned)
            ) LEFT JOIN lemmas ON raw = word""",
        "sentences": f"""
            SELECT text_no, sentence, coalesce({lemma_expr}, raw) AS first_token, tag,
                row_number() OVER (PARTITION BY text_no ORDER BY place)::INT AS sentence_no
            FROM (
                SELECT text_no, trim(unnest(pieces)) AS sentence,
                    regexp_extract(sentence, {token_pattern}) AS raw,
                    generate_subscripts(pieces, 1) AS place
                FROM (SELECT *, string_split(cleaned_message, '!') AS pieces FROM {source}_cleaned)
            ) LEFT JOIN lemmas ON raw = lemmas.word
            LEFT JOIN word_tags ON coalesce({lemma_expr}, raw) = word_tags.word
            WHERE sentence != ''""",
        "verbs": f"""
            SELECT text_no, text_no IN (
                SELECT text_no FROM {source}_sentences WHERE tag IN ('VB', 'VBP')) AS starting_verb
            FROM {source}_texts""",
        "terms": f"""
            SELECT text_no, term, count(*) AS term_count FROM (
                SELECT text_no, token AS term FROM {source}_tokens
                UNION ALL
                SELECT text_no,
                    token || ' ' || lead(token) OVER (PARTITION BY text_no ORDER BY place)
                FROM {source}_tokens
            ) WHERE term IS NOT NULL GROUP BY ALL""",
    }
    return {f"{source}_{step}": body for step, body in steps.items()}


def _features(source: str) -> str:
    return f"""
        SELECT text_no, term_index AS feature_index,
            0.5 * term_count / sqrt(sum(term_count ** 2) OVER (PARTITION BY text_no)) AS value
        FROM {source}_terms JOIN top_vocabulary USING (term)
        UNION ALL
        SELECT text_no, (SELECT count(*)::INT FROM top_vocabulary), starting_verb::INT::DOUBLE
        FROM {source}_verbs"""


def _csv_records_sql(file_column: str, *text_fields: str) -> str:
    quoted_pattern = '"(?:[^"]|"")*"'
    unquote_expr = """if(f LIKE '"%"', replace(f[2:-2], '""', '"'), f)"""
    field_columns = ", ".join(
        f"if(ok, fields[{i}], NULL) AS {field}"
        for i, field in enumerate(text_fields, 2)
    )
    return rf"""
        SELECT upload_id, record_no, ok, if(ok, try_cast(fields[1] AS BIGINT), NULL) AS id, {field_columns}
        FROM (
            SELECT upload_id, record_no,
                [{unquote_expr}
                 FOR f IN regexp_extract_all(record || ',', '({quoted_pattern}|[^,]*),', 1)] AS raw,
                [if(f IN ({_sql_string_list(csv_text.NULL_VALUES)}), NULL, f) FOR f IN raw] AS fields,
                len(fields) <= {len(text_fields) + 1} AND (fields[1] IS NULL
                    OR regexp_full_match(fields[1], '-?[0-9]+')
                    AND try_cast(fields[1] AS BIGINT) IS NOT NULL) AS ok
            FROM (
                SELECT upload_id, unnest(lines) AS record,
                    generate_subscripts(lines, 1) - 1 AS record_no
                FROM (
                    SELECT upload_id, list_filter(regexp_extract_all(
                        regexp_replace({file_column}, '^\x{{FEFF}}', '') || chr(10),
                        '((?:"[^"]*"|[^"\n])*?)\r?\n', 1), lambda line: line != '') AS lines
                    FROM csv_uploads))
            WHERE record_no > 0)"""


def _names(digit_pattern: str) -> str:
    item_filter = f"regexp_full_match(item, '[a-z0-9_]+-{digit_pattern}')"
    names_expr = (
        f"[left(item, -2) FOR item IN string_split(categories, ';') IF {item_filter}]"
    )
    return f"coalesce(list_sort(list_distinct({names_expr})), [])"


_CTES = {
    "label_rows": f"SELECT *, {_names('1')} AS labels FROM message_categories",
    "label_names": f"SELECT DISTINCT unnest({_names('[0-9]')}) AS label FROM message_categories",
    "label_list": "SELECT coalesce(list(label ORDER BY label), []) AS names FROM label_names",
    "latest_labels": """
        SELECT * FROM label_rows WHERE id IS NOT NULL AND categories IS NOT NULL
        QUALIFY cat_seq = max(cat_seq) OVER (PARTITION BY id)""",
    "store_rows": """
        SELECT messages.*, categories, coalesce(labels, []) AS labels,
            coalesce(len(labels), 0)::INT AS label_sum
        FROM messages LEFT JOIN latest_labels USING (id) WHERE message IS NOT NULL""",
    "label_matrix": """
        SELECT msg_seq, genre, label_sum, label, list_contains(labels, label)::INT AS y
        FROM store_rows, label_names""",
    "label_carriers": """
        SELECT label, count(*) FILTER (y = 1) AS carriers, count(y) AS all_rows
        FROM label_names LEFT JOIN label_matrix USING (label) GROUP BY ALL""",
    "label_classes": """
        SELECT *,
            sum(class_rows) OVER same_label / (class_rows * count(*) OVER same_label) AS weight
        FROM (SELECT label, y, count(*) AS class_rows FROM label_matrix
              WHERE label_sum > 0 GROUP BY ALL)
        WINDOW same_label AS (PARTITION BY label)""",
    "position_pairs": """
        SELECT row_index, msg_seq, m.id AS message_id, message, cat_seq, c.id AS category_id,
            categories
        FROM (SELECT *, row_number() OVER (ORDER BY msg_seq) - 1 AS row_index FROM messages) m
        FULL JOIN (SELECT *, row_number() OVER (ORDER BY cat_seq) - 1 AS row_index
                   FROM message_categories) c USING (row_index)""",
    "message_records": _csv_records_sql("messages_csv", "message", "original", "genre"),
    "category_records": _csv_records_sql("categories_csv", "categories"),
    "deliveries": "SELECT DISTINCT * FROM inbox",
    **_build_text_ctes("stored", "SELECT message FROM messages"),
    **_build_text_ctes("arrived", "SELECT coalesce(message, '') AS message FROM inbox"),
    **_build_text_ctes("uploaded", "SELECT message FROM message_records"),
    "text_of_row": "SELECT msg_seq, text_no FROM messages JOIN stored_texts USING (message)",
    "term_totals": """
        SELECT term, sum(term_count)::BIGINT AS total_count, count(*) AS doc_count
        FROM text_of_row JOIN stored_terms USING (text_no) GROUP BY ALL""",
    "top_vocabulary": """
        SELECT term, (row_number() OVER (ORDER BY term) - 1)::INT AS term_index, total_count,
            doc_count
        FROM (SELECT * FROM term_totals ORDER BY total_count DESC, term LIMIT 5000)""",
    "stored_features": _features("stored"),
    "arrived_features": _features("arrived"),
    "answered_calls": "SELECT DISTINCT * FROM prediction_log WHERE scores IS NOT NULL",
    "call_scores": """
        SELECT log_id, logged_at, model, id, label, coalesce(list_max(
            [e.score FOR e IN scores IF e.label = label AND NOT isnan(e.score)]), 0) AS score
        FROM answered_calls, label_names""",
    "labelled_cells": """
        SELECT log_id, label, model, list_contains(labels, label)::INT AS y_true, score,
            (score > 0.5)::INT AS y_pred, id
        FROM call_scores JOIN latest_labels USING (id)""",
    "confusion_counts": """
        SELECT model, label,
            count(*) FILTER (y_true = 0 AND y_pred = 0) AS tn,
            count(*) FILTER (y_true = 0 AND y_pred = 1) AS fp,
            count(*) FILTER (y_true = 1 AND y_pred = 0) AS fn,
            count(*) FILTER (y_true = 1 AND y_pred = 1) AS tp
        FROM labelled_cells GROUP BY ALL""",
}
