"""DuckDB reference queries for :mod:`lotwatch.plans.diagnostics`."""

from lotwatch.operators.features import FEATURES
from lotwatch.plans.inputs_sql import WITH_STAGES

_COLUMNS = [*FEATURES, "label"]

# ``ranked`` has one row per building and column, with the value's rank; ties get their average rank.
_WITH_RANKS = f"""{WITH_STAGES},
names AS (SELECT unnest({_COLUMNS}) AS feature, unnest(range({len(_COLUMNS)})) AS position),
long AS (
    SELECT building, label, unnest({_COLUMNS}) AS feature,
        unnest([{", ".join(_COLUMNS)}]::DOUBLE[]) AS value
    FROM features),
ranked AS MATERIALIZED (
    SELECT *, rank() OVER (PARTITION BY feature ORDER BY value)
        + (count(*) OVER (PARTITION BY feature, value) - 1) / 2 AS place
    FROM long)"""

# ROC AUC computed with the Mann-Whitney rank-sum formula.
_AUC = "(sum(place * label) - sum(label) * (sum(label) + 1) / 2) / nullif(sum(label) * sum(1 - label), 0)"

CLASS_BALANCE = (
    f"{WITH_STAGES} SELECT label, count(*) AS buildings FROM features GROUP BY label"
)

LABEL_INDEX = f"""{WITH_STAGES}
SELECT building, label, if(avg(label) OVER () > 0.5, 1 - label, label) AS indexed_label
FROM features"""

ROC_AUC = f"""{_WITH_RANKS}
SELECT count(*) FILTER (label = 1) AS positives, count(*) FILTER (label = 0) AS negatives,
    {_AUC} AS auc
FROM ranked WHERE feature = 'fine_avg'"""

ROC_CURVE = f"""{WITH_STAGES},
thresholds AS (SELECT DISTINCT violations_count AS threshold FROM features)
SELECT threshold,
    count(*) FILTER (violations_count >= threshold AND label = 1) AS true_pos,
    count(*) FILTER (violations_count >= threshold AND label = 0) AS false_pos,
    true_pos / nullif(sum(label), 0) AS true_pos_rate,
    false_pos / nullif(sum(1 - label), 0) AS false_pos_rate,
    true_pos / (true_pos + false_pos) AS flag_precision
FROM thresholds, features GROUP BY threshold"""

CONFUSION_MATRIX = f"""{WITH_STAGES},
cells AS (
    SELECT unnest([0, 0, 1, 1])::DOUBLE AS label, unnest([0, 1, 0, 1])::DOUBLE AS prediction),
predicted AS (SELECT building, label, (fine_avg > 300)::DOUBLE AS prediction FROM features)
SELECT label, prediction, count(building) AS buildings
FROM cells LEFT JOIN predicted USING (label, prediction) GROUP BY 1, 2"""

FEATURE_AUC = f"""{_WITH_RANKS}
SELECT feature, {_AUC} AS auc
FROM names LEFT JOIN ranked USING (feature) WHERE feature != 'label' GROUP BY feature"""

FEATURE_PROFILE = f"""{_WITH_RANKS}
SELECT label, feature, count(*) AS buildings, count(*) FILTER (value = 0) AS zero_count,
    avg(value) AS mean_value, stddev_samp(value) AS std_value,
    min(value) AS min_value, max(value) AS max_value
FROM long WHERE feature != 'label' GROUP BY label, feature"""

FEATURE_CORRELATIONS = f"""{_WITH_RANKS},
pairs AS (
    SELECT a.feature AS column_a, b.feature AS column_b
    FROM names a JOIN names b ON a.position < b.position),
found AS (
    SELECT a.feature AS column_a, b.feature AS column_b, corr(a.place, b.place) AS correlation
    FROM ranked a JOIN ranked b USING (building) GROUP BY 1, 2
    HAVING min(a.value) < max(a.value) AND min(b.value) < max(b.value))
SELECT * FROM pairs LEFT JOIN found USING (column_a, column_b)"""
