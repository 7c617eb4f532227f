"""DuckDB reference SQL for the only query in ``learning`` with an exact expected result."""

from samewise.queries import common_sql as sql

_SCORES_BY_FOLD = sql.evaluation_metrics(
    sql.links(sql.PAPER_TOKENS, 0.6),
    sql.gold("paper_gold"),
    settings="(SELECT unnest(['train', 'test']) AS fold), (SELECT range::INT AS threshold_pct FROM range(1, 61))",
    accepts="distance < threshold_pct / 100",
    covers="fold = if(md5(a)[1] IN ('0', '1', '2', '3'), 'test', 'train')",
)

BEST_THRESHOLD_SCORES = f"""
    WITH by_fold AS MATERIALIZED {_SCORES_BY_FOLD}
    SELECT * FROM by_fold WHERE threshold_pct = (
        SELECT threshold_pct FROM by_fold WHERE fold = 'train'
        ORDER BY 2 * true_positives / greatest(predicted + actual, 1) DESC, threshold_pct LIMIT 1)"""
