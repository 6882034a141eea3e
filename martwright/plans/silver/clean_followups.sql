WITH reordered AS (
    SELECT *, CASE WHEN regexp_full_match(sent_at, '\d\d\.\d\d\.\d{4} \d\d:\d\d')
        THEN regexp_replace(sent_at, '(..).(..).(....) (.*)', '\3-\2-\1 \4:00') END AS usual_form
    FROM review_followups
), parsed AS (
    SELECT *, parse_time(usual_form) AS sent FROM reordered
)
SELECT followup_id, order_id, sent AS sent_at, message, ingestion_timestamp
FROM parsed p
WHERE order_id IS NOT NULL AND (p.sent_at IS NULL OR sent IS NOT NULL)
QUALIFY 1 = row_number() OVER (
    PARTITION BY followup_id
    ORDER BY ingestion_date DESC, batch_id DESC, order_id DESC, sent DESC, message DESC,
             ingestion_timestamp DESC
)
