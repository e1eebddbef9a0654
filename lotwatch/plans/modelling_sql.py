"""DuckDB reference query for the training set in :mod:`lotwatch.plans.modelling`, which involves no randomness."""

from lotwatch.plans.inputs_sql import WITH_STAGES

TRAINING_SET = f"""{WITH_STAGES}
SELECT building AS id,
    [building_lat, building_lng, violations_count, fine_sum, fine_avg, fine_min, fine_max,
        calls_count, rating_avg, rating_min, rating_max, crimes_count]::DOUBLE[] AS features,
    label
FROM features"""
