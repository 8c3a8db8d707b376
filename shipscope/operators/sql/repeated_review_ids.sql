SELECT review_id, order_id, review_score, review_creation_date, review_answer_timestamp FROM order_reviews
WHERE review_id IN (SELECT review_id FROM order_reviews WHERE review_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
