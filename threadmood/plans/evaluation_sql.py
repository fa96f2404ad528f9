"""DuckDB SQL equivalents of the queries in :mod:`threadmood.plans.evaluation`."""

from threadmood.plans.shared_sql import PIPELINE_CTES

_WITH_PREDICTIONS = f"""{PIPELINE_CTES},
rated AS (
    SELECT *,
        CASE target WHEN 'djt' THEN labeldjt WHEN 'dem' THEN labeldem ELSE labelgop END AS rating
    FROM examples JOIN probabilities USING (body) WHERE target IN ('djt', 'dem', 'gop')),
all_predictions AS (
    SELECT target, month, unnest(['pos', 'neg']) AS polarity, unnest([pos, neg]) AS flag,
        unnest([pos_probability, neg_probability]) AS probability,
        coalesce(rating = unnest(['1', '-1']), false)::INT AS label
    FROM rated),
predictions AS (SELECT * FROM all_predictions WHERE target = 'djt')"""

_CONFUSION_COUNTS = """
    count(*) FILTER (flag = 1 AND label = 1) AS tp,
    count(*) FILTER (flag = 1 AND label = 0) AS fp,
    count(*) FILTER (flag = 0 AND label = 1) AS fn,
    count(*) FILTER (flag = 0 AND label = 0) AS tn"""

SAVED_MODEL_AUC = f"""WITH {_WITH_PREDICTIONS},
ranked AS (
    SELECT *, (rank() OVER rising + count(*) OVER rising) / 2 AS mean_rank FROM all_predictions
    WINDOW rising AS (PARTITION BY target, polarity ORDER BY round(probability, 10)))
SELECT target, polarity, count(label) AS examples, count(*) FILTER (label = 1) AS positives,
    (sum(mean_rank * label) - positives * (positives + 1) / 2)
        / nullif(positives * (count(label) - positives), 0) AS auc
FROM (SELECT target, unnest(['pos', 'neg']) AS polarity FROM saved_models)
LEFT JOIN ranked USING (target, polarity)
WHERE target IN ('djt', 'dem', 'gop') GROUP BY target, polarity"""

LABELS_VERSUS_MODEL_BY_MONTH = f"""WITH {_WITH_PREDICTIONS}
SELECT polarity, month, {_CONFUSION_COUNTS}, avg(label) AS label_share, avg(flag) AS flag_share
FROM predictions GROUP BY polarity, month"""

PROBABILITY_CALIBRATION = f"""WITH {_WITH_PREDICTIONS}
SELECT polarity, least(floor(10 * probability), 9)::INT AS bin, count(*) AS examples,
    avg(probability) AS mean_probability, avg(label) AS label_rate,
    avg((probability - label) ** 2) AS brier
FROM predictions GROUP BY polarity, bin"""

THRESHOLD_SWEEP = f"""WITH {_WITH_PREDICTIONS},
grid AS (
    SELECT polarity, unnest(range(1, 100))::INT AS threshold_pct
    FROM (SELECT unnest(['pos', 'neg']) AS polarity FROM saved_models WHERE target = 'djt')),
confusion AS (
    SELECT polarity, threshold_pct, {_CONFUSION_COUNTS}
    FROM (
        SELECT grid.*, label, (probability > threshold_pct / 100)::INT AS flag
        FROM grid LEFT JOIN predictions USING (polarity))
    GROUP BY polarity, threshold_pct),
corpus AS (
    SELECT polarity, threshold_pct, avg((probability > threshold_pct / 100)::INT) AS corpus_share
    FROM grid LEFT JOIN (
        SELECT unnest(['pos', 'neg']) AS polarity,
            unnest([pos_probability, neg_probability]) AS probability
        FROM scored) USING (polarity)
    GROUP BY polarity, threshold_pct)
SELECT confusion.*, tp / nullif(tp + fp, 0) AS precision, tp / nullif(tp + fn, 0) AS recall,
    corpus_share
FROM confusion JOIN corpus USING (polarity, threshold_pct)"""
