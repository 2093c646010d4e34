"""DuckDB reference SQL for the evaluation queries."""

from aidsift.queries.shared_sql import build_statement

_METRICS = """
    coalesce(sum(y_true * y_pred) / nullif(sum(y_pred), 0), 0) AS precision,
    coalesce(sum(y_true * y_pred) / nullif(sum(y_true), 0), 0) AS recall,
    coalesce(2 * sum(y_true * y_pred) / nullif(sum(y_true + y_pred), 0), 0) AS f1"""
_SUPPORT = "sum(y_true)::BIGINT AS support"
_BY_LABEL = (
    f"SELECT model, label, {_METRICS}, {_SUPPORT} FROM labelled_cells GROUP BY ALL"
)
_BY_CALL = (
    f"SELECT model, log_id, {_METRICS}, {_SUPPORT} FROM labelled_cells GROUP BY ALL"
)
_MACRO_AVERAGES = "avg(precision), avg(recall), avg(f1), sum(support)::BIGINT"

PREDICTION_CELLS = build_statement("SELECT * EXCLUDE (id) FROM labelled_cells")

CONFUSION = build_statement("""
    SELECT *, (tn + tp) / (tn + fp + fn + tp) AS accuracy FROM confusion_counts""")

METRICS_BY_LABEL = build_statement(_BY_LABEL)

AVERAGES = build_statement(f"""
    SELECT model, 'micro' AS average, {_METRICS}, {_SUPPORT} FROM labelled_cells GROUP BY model
    UNION ALL
    SELECT model, 'macro', {_MACRO_AVERAGES} FROM ({_BY_LABEL}) GROUP BY model
    UNION ALL
    SELECT model, 'weighted', sum(precision * support) / greatest(sum(support), 1),
        sum(recall * support) / greatest(sum(support), 1),
        sum(f1 * support) / greatest(sum(support), 1), sum(support)::BIGINT
    FROM ({_BY_LABEL}) GROUP BY model
    UNION ALL
    SELECT model, 'samples', {_MACRO_AVERAGES} FROM ({_BY_CALL}) GROUP BY model""")

EXACT_MATCH_RANKING = build_statement("""
    SELECT *, row_number() OVER (ORDER BY score DESC, model) = 1 AS best FROM (
        SELECT model, count(*) AS calls, count(*) FILTER (all_right) AS exact_calls,
            exact_calls / calls AS score
        FROM (SELECT model, log_id, bool_and(y_true = y_pred) AS all_right
              FROM labelled_cells GROUP BY ALL)
        GROUP BY model)""")

METRIC_CHOICE = build_statement(f"""
    SELECT model, label, carriers / greatest(all_rows, 1) AS share,
        if(share >= 0.5, 'precision', 'recall') AS metric,
        if(share >= 0.5, precision, recall) AS metric_value, f1
    FROM ({_BY_LABEL}) JOIN label_carriers USING (label)""")

F1_BY_LABEL_FREQUENCY = build_statement(f"""
    SELECT model, label, carriers,
        (SELECT count(*) + 1 FROM label_carriers o WHERE o.carriers > c.carriers)::INT
            AS count_rank, f1
    FROM ({_BY_LABEL}) JOIN label_carriers c USING (label)""")

QUALITY_BY_GENRE = build_statement(f"""
    SELECT model, genre, count(DISTINCT log_id) AS calls, {_METRICS}
    FROM labelled_cells JOIN (
        SELECT id, genre FROM messages QUALIFY msg_seq = min(msg_seq) OVER (PARTITION BY id)
    ) USING (id)
    WHERE genre IS NOT NULL GROUP BY ALL""")

ROC_CURVES = build_statement("""
    SELECT DISTINCT model, label, score AS threshold,
        (sum(y_true) OVER at_least)::BIGINT AS tp, (sum(1 - y_true) OVER at_least)::BIGINT AS fp,
        tp / nullif(sum(y_true) OVER whole, 0) AS tpr,
        fp / nullif(sum(1 - y_true) OVER whole, 0) AS fpr
    FROM labelled_cells
    WINDOW whole AS (PARTITION BY model, label),
        at_least AS (PARTITION BY model, label ORDER BY score DESC)""")

ROC_AUC = build_statement("""
    SELECT model, label, sum(y_true)::BIGINT AS positives, sum(1 - y_true)::BIGINT AS negatives,
        (sum(y_true * mean_rank) - positives * (positives + 1) / 2)
            / nullif(positives * negatives, 0) AS auc
    FROM (
        SELECT *, rank() OVER (PARTITION BY model, label ORDER BY score)
            + (count(*) OVER (PARTITION BY model, label, score) - 1) / 2 AS mean_rank
        FROM labelled_cells)
    GROUP BY model, label""")

DISPLAYED_RESULTS = build_statement("""
    SELECT log_id,
        coalesce(list(title ORDER BY label) FILTER (score > 0.5), []) AS flagged,
        coalesce(list(title ORDER BY label) FILTER (score <= 0.5), []) AS unflagged
    FROM answered_calls LEFT JOIN call_scores USING (log_id) LEFT JOIN (
        SELECT label, array_to_string([upper(run[1]) || run[2:] FOR run IN
            regexp_extract_all('cat ' || replace(label, '_', ' '), '[a-z]+|.')], '') AS title
        FROM label_names) USING (label)
    GROUP BY log_id""")
