-- uses: model_scorecard, model_reach
WITH measured AS (SELECT * FROM model_scorecard JOIN model_reach USING (model_name)),
cells AS (
    UNPIVOT measured ON "precision", recall, f1, ndcg, success_rate, catalog_coverage, diversity, novelty
    INTO NAME metric VALUE value
)
SELECT
    metric,
    model_name AS best_model,
    value AS best_value,
    lead(model_name) OVER standings AS second_model,
    lead(value) OVER standings AS second_value,
    100 * if(round(value, 9) = round(second_value, 9), 0, value - second_value) / nullif(second_value, 0)
        AS lead_percent
FROM cells
WINDOW standings AS (PARTITION BY metric ORDER BY round(value, 9) DESC, model_name)
QUALIFY row_number() OVER standings = 1
