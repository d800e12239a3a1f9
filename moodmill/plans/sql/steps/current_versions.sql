current_versions AS (
    FROM model_versions
    QUALIFY row_number() OVER (
        PARTITION BY model, feature_bits, batch_size ORDER BY saved_at DESC, model_id DESC
    ) = 1
)
