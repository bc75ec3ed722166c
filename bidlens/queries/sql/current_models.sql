-- Each target's model that was published last.
SELECT *
FROM saved_models
QUALIFY row_number() OVER (PARTITION BY target ORDER BY publishedAt DESC, modelId DESC) = 1
