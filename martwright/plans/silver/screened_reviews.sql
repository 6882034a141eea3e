-- Every bronze review with its typed values and the reasons, if any, to refuse it.
SELECT review_id, order_id, score AS review_score, review_comment_title, review_comment_message,
       created AS review_creation_date, answered AS review_answer_timestamp,
       ingestion_timestamp, ingestion_date, batch_id, fields,
       list_filter([
           if(fields[3] IS NOT NULL AND score IS NULL, 'review_score', NULL),
           if(fields[6] IS NOT NULL AND created IS NULL, 'review_creation_date', NULL),
           if(fields[7] IS NOT NULL AND answered IS NULL, 'review_answer_timestamp', NULL)
       ], lambda name: name IS NOT NULL) AS failed_columns,
       list_filter([
           if(order_id IS NOT NULL, NULL, 'order_id'),
           if(score IS NOT NULL, NULL, 'review_score')
       ], lambda name: name IS NOT NULL) AS failed_rules,
       len(failed_columns) + len(failed_rules) = 0 AS is_valid
FROM (
    SELECT review_id, order_id, review_comment_title, review_comment_message,
           ingestion_timestamp, ingestion_date, batch_id,
           [review_id, order_id, review_score, review_comment_title, review_comment_message,
            review_creation_date, review_answer_timestamp] AS fields,
           parse_int(review_score) AS score,
           parse_time(review_creation_date) AS created,
           parse_time(review_answer_timestamp) AS answered
    FROM bronze_order_reviews
)
