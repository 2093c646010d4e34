"""DuckDB reference SQL for the label queries."""

from aidsift.queries.shared_sql import build_statement

_PERCENTAGE = "round_even(10000 * carriers / nullif(all_rows, 0), 0) / 10000 * 100"

VOCABULARY = build_statement("""
    SELECT label, 'Cat_' || label AS column_name,
        (row_number() OVER (ORDER BY label) - 1)::INT AS label_index,
        (count(*) OVER ())::INT AS label_total
    FROM label_names""")

ITEM_PROFILE = build_statement("""
    SELECT item, left(item, -2) AS name, right(item, 2) AS suffix,
        regexp_full_match(item, '[a-z0-9_]+-[0-9]') AS valid, count(*) AS occurrences,
        count(DISTINCT cat_seq) AS row_count, min(cat_seq) AS first_cat_seq
    FROM (SELECT cat_seq, unnest(string_split(categories, ';')) AS item FROM message_categories)
    GROUP BY item""")

MULTI_HOT = build_statement("""
    SELECT cat_seq, id, [list_contains(labels, name)::INT FOR name IN names] AS flags,
        len(labels)::INT AS label_sum
    FROM label_rows, label_list""")

LOOSE_MULTI_HOT = build_statement("""
    SELECT cat_seq, id,
        [coalesce(contains(categories, name || '-1'), true)::INT FOR name IN names] AS flags,
        coalesce(list_sum(flags), 0)::INT AS label_sum
    FROM message_categories, label_list""")

SUBSTRING_DRIFT = build_statement("""
    SELECT label, count(*) FILTER (list_contains(labels, label)) AS exact_rows,
        count(*) FILTER (contains(categories, label || '-1')) AS substring_rows,
        substring_rows + count(*) FILTER (categories IS NULL) AS loose_rows,
        loose_rows - exact_rows AS extra_rows
    FROM label_rows, label_names GROUP BY label""")

CONFLICTS = build_statement("""
    SELECT id, versions, len(sets) AS label_sets,
        [name FOR name IN list_sort(list_distinct(flatten(sets)))
         IF len([one FOR one IN sets IF list_contains(one, name)]) < len(sets)] AS disputed,
        latest_cat_seq
    FROM (
        SELECT id, count(*) AS versions, list(DISTINCT labels) AS sets,
            max(cat_seq) AS latest_cat_seq
        FROM label_rows WHERE id IS NOT NULL AND categories IS NOT NULL GROUP BY id)
    WHERE len(sets) > 1""")

LONG_MATRIX = build_statement("SELECT msg_seq, label, y FROM label_matrix")

PERCENTAGES = build_statement(f"""
    SELECT label, carriers, {_PERCENTAGE} AS percentage,
        row_number() OVER (ORDER BY carriers DESC, label) = 1 AS largest
    FROM label_carriers""")

COVERAGE = build_statement("""
    SELECT count(*) AS stored_rows, count(*) FILTER (label_sum = 0) AS unlabelled,
        count(*) FILTER (label_sum = 1) AS single_label,
        count(*) FILTER (label_sum > 1) AS multi_label,
        unlabelled / nullif(stored_rows, 0) AS unlabelled_share,
        single_label / nullif(stored_rows, 0) AS single_share,
        min(label_sum) FILTER (label_sum > 1) AS min_labels,
        max(label_sum) FILTER (label_sum > 1) AS max_labels
    FROM store_rows""")

LABEL_COUNT_HISTOGRAM = build_statement("""
    SELECT label_sum, count(*) AS row_count FROM store_rows GROUP BY ALL""")

SET_FREQUENCIES = build_statement("""
    SELECT coalesce(array_to_string(labels, ';'), '') AS label_set, label_sum,
        count(*) AS row_count, count(*) / (SELECT count(*) FROM store_rows) AS share
    FROM store_rows GROUP BY labels, label_sum""")

COOCCURRENCE = build_statement(
    """
    SELECT label_a, label_b, together, together / a.carriers AS share_of_a,
        share_of_a / (b.carriers / b.all_rows) AS lift
    FROM (
        SELECT a.label AS label_a, b.label AS label_b, count(*) AS together
        FROM label_matrix a JOIN label_matrix b USING (msg_seq)
        WHERE a.y = 1 AND b.y = 1 AND a.label != b.label GROUP BY ALL)
    JOIN label_carriers a ON label_a = a.label JOIN label_carriers b ON label_b = b.label"""
)

SHARES_BY_GENRE = build_statement("""
    SELECT genre, label, count(*) AS genre_rows, sum(y)::BIGINT AS carriers, avg(y) AS share
    FROM label_matrix WHERE genre IS NOT NULL GROUP BY ALL""")

GENRE_COUNTS = build_statement("""
    SELECT genre, count(*) AS row_count FROM messages
    WHERE message IS NOT NULL AND genre IS NOT NULL GROUP BY ALL""")

OVERVIEW_SERIES = build_statement(
    f"""
    SELECT 'genre' AS chart, genre AS bucket, count(*)::DOUBLE AS amount
    FROM store_rows WHERE genre IS NOT NULL GROUP BY genre
    UNION ALL
    SELECT 'label_percentage', 'Cat_' || label, {_PERCENTAGE} FROM label_carriers WHERE all_rows > 0
    UNION ALL
    SELECT 'label_count', label_sum::VARCHAR, count(*) FROM store_rows GROUP BY label_sum"""
)
