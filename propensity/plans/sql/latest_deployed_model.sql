-- The registry row with the greatest deployed_at; ties go to the smallest version.
SELECT model_id, model_version, deployed_at FROM model_registry
WHERE deployed_at IS NOT NULL
ORDER BY deployed_at DESC, model_version ASC LIMIT 1
