"""DuckDB reference queries for the jobs in ``tracking``."""

from darlake.plans.inputs_sql import histogram_cte

_METRICS_CTE = """
metrics AS (
    SELECT * REPLACE (if(isnan(r2_score), NULL, r2_score) AS r2_score, if(isnan(mae), NULL, mae) AS mae,
                      if(isnan(rmse), NULL, rmse) AS rmse)
    FROM model_metrics
)"""

REGRESSION_METRICS = """
SELECT run_id, count(*) AS nb_rows,
       if(min(prix_reel) < max(prix_reel), 1 - avg(error * error) / var_pop(prix_reel), NULL) AS r2_score,
       avg(abs(error)) AS mae, sqrt(avg(error * error)) AS rmse, 100 * avg(abs(error / nullif(prix_reel, 0))) AS mape
FROM (SELECT *, prix_reel - prix_predit AS error FROM predictions) GROUP BY run_id
"""

PREDICTION_ERRORS = """
SELECT prediction_id, run_id, prix_reel, round_even(prix_predit, 0) AS prix_predit, round_even(error, 0) AS erreur,
       round_even(1000 * error / nullif(prix_reel, 0), 0) / 10 AS erreur_pct
FROM (SELECT *, prix_reel - prix_predit AS error FROM predictions)
"""

RESIDUAL_SUMMARY = f"""
WITH series AS (
    SELECT modele, 15 AS bins, prix_reel - prix_predit AS value FROM predictions JOIN model_metrics USING (run_id)
),
{histogram_cte("modele")}
SELECT * RENAME (series_mean AS residual_mean, series_std AS residual_std) FROM histogram
"""

MODEL_QUALITY_TREND = f"""
WITH {_METRICS_CTE}
SELECT run_id, modele, run_at, r2_score, mae,
       lag(r2_score) OVER (PARTITION BY modele ORDER BY run_at, run_id) AS previous_r2,
       coalesce(r2_score < previous_r2, false) AS r2_dropped,
       coalesce(r2_score > 0.85, false) AS meets_r2, coalesce(mae < 150000, false) AS meets_mae
FROM metrics
"""

EXPORT_RUN_REPORTS = f"""
WITH {_METRICS_CTE},
epochs AS (
    SELECT run_id, epoch, n_trees, round_even(if(isnan(accuracy), NULL, accuracy) * 10000, 0) / 10000 AS accuracy,
           round_even(if(isnan(loss), NULL, loss) * 100, 0) / 100 AS loss
    FROM model_epochs QUALIFY epoch_id = max(epoch_id) OVER (PARTITION BY run_id, epoch)
),
curves AS (
    SELECT run_id, list(struct_pack(epoch, n_trees, accuracy, loss) ORDER BY epoch) AS curve FROM epochs GROUP BY run_id
),
predicted AS (SELECT run_id, count(*) AS nb FROM predictions GROUP BY run_id)
SELECT run_id, if(run_at IS NULL, 'FAILED', 'SUCCESS') AS status, modele, mode_entrainement, r2_score, mae, rmse,
       coalesce(len(curve), 0)::INT AS n_epochs, coalesce(curve, []) AS epoch_log, coalesce(nb, 0) AS nb_predictions
FROM metrics FULL JOIN curves USING (run_id) LEFT JOIN predicted USING (run_id)
"""

TRACKING_DATABASE_APPEND = f"""
WITH {_METRICS_CTE},
logged AS (
    SELECT run_id, modele, r2_score FROM metrics
    UNION ALL BY NAME SELECT run_id, epoch_id FROM model_epochs
    UNION ALL BY NAME SELECT run_id, prediction_id, ville, prix_predit FROM predictions
)
SELECT run_id, max(modele) AS modele, max(r2_score) AS r2_score, count(epoch_id) AS epoch_rows,
       count(prediction_id) AS prediction_rows, count(DISTINCT ville) AS nb_villes,
       sum(prix_predit) AS prix_predit_total
FROM logged GROUP BY run_id
"""
