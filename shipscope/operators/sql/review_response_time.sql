SELECT review_score, count(*)::BIGINT AS reviews,
  avg((epoch_us(review_answer_timestamp) - epoch_us(review_creation_date)) // 3600000000)::DOUBLE AS avg_response_hours
FROM (SELECT DISTINCT * FROM order_reviews) GROUP BY 1
