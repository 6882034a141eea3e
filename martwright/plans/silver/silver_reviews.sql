SELECT * EXCLUDE (ingestion_date, batch_id, fields, failed_columns, failed_rules, is_valid)
FROM screened_reviews
WHERE is_valid
QUALIFY 1 = row_number() OVER (
    PARTITION BY review_id, order_id
    ORDER BY ingestion_date DESC, batch_id DESC, review_score DESC, review_comment_title DESC,
             review_comment_message DESC, review_creation_date DESC,
             review_answer_timestamp DESC, ingestion_timestamp DESC
)
