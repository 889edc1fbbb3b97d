SELECT * FROM training_pages QUALIFY page_id = max(page_id) OVER (PARTITION BY as_of_date, state, path)
