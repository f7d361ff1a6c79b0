WITH RECURSIVE family AS (
    SELECT 'dtmi:example:estate:Asset;1' AS model, 0 AS steps
    UNION
    SELECT model_id, steps + 1
    FROM family JOIN twin_models ON list_contains(parents, model)
    WHERE steps < (SELECT count(*) FROM twin_models)
)
SELECT twin_id, model, min(steps) AS distance FROM twins JOIN family USING (model) GROUP BY ALL
